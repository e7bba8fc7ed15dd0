-- Flights with a known arrival delay.
SELECT * FROM flight_records WHERE ArrDelay IS NOT NULL
