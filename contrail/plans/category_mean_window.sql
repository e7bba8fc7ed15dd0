-- Each training row with the mean training label of its origin.
WITH prepared AS (
SELECT record_id, DayofWeek, UniqueCarrier, FlightNum, TailNum, CRSElapsedTime,
       ArrDelay AS label, DepDelay, Origin, Dest, Distance, TaxiOut,
       (CAST(round(CAST(CAST(cos((CAST(round(CAST(CAST(2 * pi() * (CASE WHEN regexp_full_match(lpad(DepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) END) / 1439.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS xDepTime,
       (CAST(round(CAST(CAST(sin((CAST(round(CAST(CAST(2 * pi() * (CASE WHEN regexp_full_match(lpad(DepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) END) / 1439.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS yDepTime,
       (CAST(round(CAST(CAST(cos((CAST(round(CAST(CAST(2 * pi() * (CAST(dayofyear(CASE WHEN regexp_full_match(lpad(Month, 2, '0'), '[0-9]{2}') AND regexp_full_match(lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0'), '[0-9]{2}') THEN TRY_CAST('2002-' || lpad(Month, 2, '0') || '-' || lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0') AS DATE) END) - 1 AS INTEGER)) / 364.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS xDayofYear,
       (CAST(round(CAST(CAST(sin((CAST(round(CAST(CAST(2 * pi() * (CAST(dayofyear(CASE WHEN regexp_full_match(lpad(Month, 2, '0'), '[0-9]{2}') AND regexp_full_match(lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0'), '[0-9]{2}') THEN TRY_CAST('2002-' || lpad(Month, 2, '0') || '-' || lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0') AS DATE) END) - 1 AS INTEGER)) / 364.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS yDayofYear
FROM flight_records
WHERE ArrDelay IS NOT NULL AND ArrDelay BETWEEN -20 AND 80 AND Cancelled = 0 AND Month IS NOT NULL AND DayofMonth IS NOT NULL AND DayofWeek IS NOT NULL AND DepTime IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND TailNum IS NOT NULL AND CRSElapsedTime IS NOT NULL AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND Distance IS NOT NULL
  AND (CASE WHEN regexp_full_match(lpad(DepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(lpad(Month, 2, '0'), '[0-9]{2}') AND regexp_full_match(lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0'), '[0-9]{2}') THEN TRY_CAST('2002-' || lpad(Month, 2, '0') || '-' || lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0') AS DATE) END) IS NOT NULL
), tagged AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 6000 THEN 'Training' WHEN CAST(('0x' || substr(md5('1:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 8000 THEN 'Test' ELSE 'Validation' END AS sample FROM prepared)
SELECT record_id, Origin, label, (CAST(round(CAST(CAST(avg(label) OVER (PARTITION BY Origin) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS OriginEncoded
FROM tagged WHERE sample = 'Training'
