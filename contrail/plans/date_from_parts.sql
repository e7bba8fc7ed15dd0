-- The flight date in the year 2002, null when it does not exist.
SELECT record_id, CASE WHEN regexp_full_match(lpad(Month, 2, '0'), '[0-9]{2}') AND regexp_full_match(lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0'), '[0-9]{2}') THEN TRY_CAST('2002-' || lpad(Month, 2, '0') || '-' || lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0') AS DATE) END AS Date FROM flight_records
