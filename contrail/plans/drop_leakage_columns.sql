-- The flight history without the twelve leaking or unused columns.
SELECT record_id, Month, DayofMonth, DayofWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut, Cancelled
FROM flight_records
