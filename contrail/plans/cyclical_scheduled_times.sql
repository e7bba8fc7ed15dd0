-- Scheduled departure and arrival clocks as points on a circle.
SELECT record_id, (CAST(round(CAST(CAST(cos((CAST(round(CAST(CAST(2 * pi() * (CASE WHEN regexp_full_match(lpad(CRSDepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) END) / 1439.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS xCRSDepTime, (CAST(round(CAST(CAST(sin((CAST(round(CAST(CAST(2 * pi() * (CASE WHEN regexp_full_match(lpad(CRSDepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) END) / 1439.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS yCRSDepTime, (CAST(round(CAST(CAST(cos((CAST(round(CAST(CAST(2 * pi() * (CASE WHEN regexp_full_match(lpad(CRSArrTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) END) / 1439.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS xCRSArrTime, (CAST(round(CAST(CAST(sin((CAST(round(CAST(CAST(2 * pi() * (CASE WHEN regexp_full_match(lpad(CRSArrTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) END) / 1439.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS yCRSArrTime
FROM flight_records
WHERE (CASE WHEN regexp_full_match(lpad(CRSDepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSDepTime, 4, '0'), 3, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(lpad(CRSArrTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(CRSArrTime, 4, '0'), 3, 2) AS INTEGER) END) IS NOT NULL
