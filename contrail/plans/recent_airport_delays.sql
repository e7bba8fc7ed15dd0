WITH flown AS (
    SELECT DISTINCT ON (flight_id) flight_id, departed_at, Origin, Dest FROM departures
), landed AS (
    SELECT DISTINCT ON (a.flight_id) a.flight_id, f.Dest AS airport, a.arrived_at, a.reported_at, a.ArrDelay
    FROM arrivals a JOIN flown f ON f.flight_id = a.flight_id
    WHERE a.ArrDelay IS NOT NULL
)
SELECT f.flight_id, f.departed_at, count(l.flight_id) AS arrivals, avg(l.ArrDelay) AS mean_delay
FROM flown f LEFT JOIN landed l
    ON l.airport = f.Origin
    AND l.arrived_at > f.departed_at - INTERVAL 3 HOUR
    AND l.arrived_at <= f.departed_at
    AND l.reported_at <= f.departed_at
GROUP BY f.flight_id, f.departed_at
