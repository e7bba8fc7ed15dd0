-- Flights with a valid departure clock and date.
SELECT * FROM flight_records WHERE (CASE WHEN regexp_full_match(lpad(DepTime, 4, '0'), '[0-9]{4}') AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN TRY_CAST(substr(lpad(DepTime, 4, '0'), 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(lpad(DepTime, 4, '0'), 3, 2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(lpad(Month, 2, '0'), '[0-9]{2}') AND regexp_full_match(lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0'), '[0-9]{2}') THEN TRY_CAST('2002-' || lpad(Month, 2, '0') || '-' || lpad(CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END, 2, '0') AS DATE) END) IS NOT NULL
