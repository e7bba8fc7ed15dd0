-- Flights that operated, without the flag.
SELECT * EXCLUDE (Cancelled) FROM flight_records WHERE Cancelled = 0
