-- Flights with an arrival delay from -20 to 80 minutes.
SELECT * FROM flight_records WHERE ArrDelay BETWEEN -20 AND 80
