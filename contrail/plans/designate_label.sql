-- The flight history with ArrDelay named label.
SELECT * RENAME (ArrDelay AS label) FROM flight_records
