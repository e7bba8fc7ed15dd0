-- Departure clock as a point on a circle, valid clocks only.
SELECT record_id, lpad(DepTime, 4, '0') AS DepTime, (CAST(round(CAST(CAST(cos((CAST(round(CAST(CAST(2 * pi() * (CASE WHEN regexp_full_match(lpad(DepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) END) / 1439.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS xDepTime, (CAST(round(CAST(CAST(sin((CAST(round(CAST(CAST(2 * pi() * (CASE WHEN regexp_full_match(lpad(DepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) END) / 1439.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS yDepTime
FROM flight_records
WHERE (CASE WHEN regexp_full_match(lpad(DepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) END) IS NOT NULL
