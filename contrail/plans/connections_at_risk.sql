-- Onward flights within reach of each arriving flight, and those that left too soon.
WITH departure AS (SELECT DISTINCT ON (flight_id) * FROM departures),
arrival AS (SELECT DISTINCT ON (flight_id) * FROM arrivals WHERE ArrDelay IS NOT NULL),
incoming AS (
  SELECT flight_id, Dest, arrived_at, arrived_at - to_minutes(arrival.ArrDelay) AS due
  FROM departure JOIN arrival USING (flight_id) WHERE Dest IS NOT NULL),
onward AS (
  SELECT flight_id, Origin, departed_at, departed_at - to_minutes(DepDelay) AS due
  FROM departure WHERE Origin IS NOT NULL AND DepDelay IS NOT NULL)
SELECT i.flight_id, i.Dest, i.arrived_at, count(o.flight_id) AS connections,
       count(CASE WHEN o.departed_at < i.arrived_at + to_minutes(45) THEN 1 END) AS at_risk
FROM incoming i LEFT JOIN onward o
  ON o.Origin = i.Dest AND o.flight_id <> i.flight_id AND o.due BETWEEN i.due + to_minutes(45) AND i.due + to_minutes(180)
GROUP BY ALL
