-- Rows left after each cleaning and time step.
SELECT 1 AS position, 'input' AS step, CAST(count(*) FILTER (WHERE COALESCE(TRUE, FALSE)) AS BIGINT) AS rows FROM flight_records
UNION ALL
SELECT 2 AS position, 'labelled' AS step, CAST(count(*) FILTER (WHERE COALESCE(TRUE, FALSE) AND COALESCE(ArrDelay IS NOT NULL, FALSE)) AS BIGINT) AS rows FROM flight_records
UNION ALL
SELECT 3 AS position, 'operated' AS step, CAST(count(*) FILTER (WHERE COALESCE(TRUE, FALSE) AND COALESCE(ArrDelay IS NOT NULL, FALSE) AND COALESCE(Cancelled = 0, FALSE)) AS BIGINT) AS rows FROM flight_records
UNION ALL
SELECT 4 AS position, 'in_range' AS step, CAST(count(*) FILTER (WHERE COALESCE(TRUE, FALSE) AND COALESCE(ArrDelay IS NOT NULL, FALSE) AND COALESCE(Cancelled = 0, FALSE) AND COALESCE(ArrDelay BETWEEN -20 AND 80, FALSE)) AS BIGINT) AS rows FROM flight_records
UNION ALL
SELECT 5 AS position, 'complete' AS step, CAST(count(*) FILTER (WHERE COALESCE(TRUE, FALSE) AND COALESCE(ArrDelay IS NOT NULL, FALSE) AND COALESCE(Cancelled = 0, FALSE) AND COALESCE(ArrDelay BETWEEN -20 AND 80, FALSE) AND COALESCE(Month IS NOT NULL AND DayofMonth IS NOT NULL AND DayofWeek IS NOT NULL AND DepTime IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND TailNum IS NOT NULL AND CRSElapsedTime IS NOT NULL AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND Distance IS NOT NULL, FALSE)) AS BIGINT) AS rows FROM flight_records
UNION ALL
SELECT 6 AS position, 'valid_clock' AS step, CAST(count(*) FILTER (WHERE COALESCE(TRUE, FALSE) AND COALESCE(ArrDelay IS NOT NULL, FALSE) AND COALESCE(Cancelled = 0, FALSE) AND COALESCE(ArrDelay BETWEEN -20 AND 80, FALSE) AND COALESCE(Month IS NOT NULL AND DayofMonth IS NOT NULL AND DayofWeek IS NOT NULL AND DepTime IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND TailNum IS NOT NULL AND CRSElapsedTime IS NOT NULL AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND Distance IS NOT NULL, FALSE) AND COALESCE((CASE WHEN regexp_full_match(lpad(DepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) END) IS NOT NULL, FALSE)) AS BIGINT) AS rows FROM flight_records
UNION ALL
SELECT 7 AS position, 'valid_date' AS step, CAST(count(*) FILTER (WHERE COALESCE(TRUE, FALSE) AND COALESCE(ArrDelay IS NOT NULL, FALSE) AND COALESCE(Cancelled = 0, FALSE) AND COALESCE(ArrDelay BETWEEN -20 AND 80, FALSE) AND COALESCE(Month IS NOT NULL AND DayofMonth IS NOT NULL AND DayofWeek IS NOT NULL AND DepTime IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND TailNum IS NOT NULL AND CRSElapsedTime IS NOT NULL AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND Distance IS NOT NULL, FALSE) AND COALESCE((CASE WHEN regexp_full_match(lpad(DepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) END) IS NOT NULL, FALSE) AND COALESCE((CASE WHEN regexp_full_match(lpad(Month, 2, '0'), '[0-9]{2}') AND regexp_full_match(lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0'), '[0-9]{2}') THEN TRY_CAST('2002-' || lpad(Month, 2, '0') || '-' || lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0') AS DATE) END) IS NOT NULL, FALSE)) AS BIGINT) AS rows FROM flight_records
