-- 29 February folded onto 28 February.
SELECT record_id, Month, CASE WHEN TRY_CAST(Month AS INTEGER) = 2 AND TRY_CAST(DayofMonth AS INTEGER) = 29 THEN '28' ELSE DayofMonth END AS DayofMonth FROM flight_records
