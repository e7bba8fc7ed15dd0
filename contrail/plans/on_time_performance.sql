WITH flights AS (
    SELECT DISTINCT ON (record_id) *,
        CASE WHEN regexp_full_match(Year, '[0-9]{1,4}') THEN TRY_CAST(Year AS INTEGER) END AS y,
        CASE WHEN regexp_full_match(Month, '[0-9]{1,4}') THEN TRY_CAST(Month AS INTEGER) END AS m
    FROM flight_records
)
SELECT
    y AS year,
    CASE WHEN m BETWEEN 1 AND 12 THEN m END AS month,
    upper(trim(UniqueCarrier, ' ')) AS carrier,
    count(*) AS flights,
    count(*) FILTER (Cancelled = 1) AS cancelled,
    count(*) FILTER (Diverted = '1') AS diverted,
    count(ArrDelay) AS arrived,
    count(*) FILTER (ArrDelay < 15) / nullif(count(ArrDelay), 0) AS on_time,
    coalesce(sum(TRY_CAST(CarrierDelay AS BIGINT)) FILTER (regexp_full_match(CarrierDelay, '[0-9]{1,9}')), 0)::BIGINT AS carrier_minutes,
    coalesce(sum(TRY_CAST(WeatherDelay AS BIGINT)) FILTER (regexp_full_match(WeatherDelay, '[0-9]{1,9}')), 0)::BIGINT AS weather_minutes,
    coalesce(sum(TRY_CAST(NASDelay AS BIGINT)) FILTER (regexp_full_match(NASDelay, '[0-9]{1,9}')), 0)::BIGINT AS nas_minutes,
    coalesce(sum(TRY_CAST(SecurityDelay AS BIGINT)) FILTER (regexp_full_match(SecurityDelay, '[0-9]{1,9}')), 0)::BIGINT AS security_minutes,
    coalesce(sum(TRY_CAST(LateAircraftDelay AS BIGINT)) FILTER (regexp_full_match(LateAircraftDelay, '[0-9]{1,9}')), 0)::BIGINT AS late_aircraft_minutes
FROM flights
GROUP BY 1, 2, 3
