-- The cleaning stage: labelled, operated, in-range, complete flights.
SELECT record_id, Month, DayofMonth, DayofWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut
FROM flight_records
WHERE ArrDelay IS NOT NULL AND ArrDelay BETWEEN -20 AND 80 AND Cancelled = 0 AND Month IS NOT NULL AND DayofMonth IS NOT NULL AND DayofWeek IS NOT NULL AND DepTime IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND TailNum IS NOT NULL AND CRSElapsedTime IS NOT NULL AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND Distance IS NOT NULL
