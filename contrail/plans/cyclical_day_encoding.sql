-- Day of year as a point on a circle, valid dates only.
SELECT record_id, CAST(dayofyear(CASE WHEN regexp_full_match(lpad(Month, 2, '0'), '[0-9]{2}') AND regexp_full_match(lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0'), '[0-9]{2}') THEN TRY_CAST('2002-' || lpad(Month, 2, '0') || '-' || lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0') AS DATE) END) - 1 AS INTEGER) AS DayofYear, (CAST(round(CAST(CAST(cos((CAST(round(CAST(CAST(2 * pi() * (CAST(dayofyear(CASE WHEN regexp_full_match(lpad(Month, 2, '0'), '[0-9]{2}') AND regexp_full_match(lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0'), '[0-9]{2}') THEN TRY_CAST('2002-' || lpad(Month, 2, '0') || '-' || lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0') AS DATE) END) - 1 AS INTEGER)) / 364.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS xDayofYear, (CAST(round(CAST(CAST(sin((CAST(round(CAST(CAST(2 * pi() * (CAST(dayofyear(CASE WHEN regexp_full_match(lpad(Month, 2, '0'), '[0-9]{2}') AND regexp_full_match(lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0'), '[0-9]{2}') THEN TRY_CAST('2002-' || lpad(Month, 2, '0') || '-' || lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0') AS DATE) END) - 1 AS INTEGER)) / 364.0 AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) + 0.0) AS yDayofYear
FROM flight_records
WHERE (CASE WHEN regexp_full_match(lpad(Month, 2, '0'), '[0-9]{2}') AND regexp_full_match(lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0'), '[0-9]{2}') THEN TRY_CAST('2002-' || lpad(Month, 2, '0') || '-' || lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0') AS DATE) END) IS NOT NULL
