WITH departures AS (
    SELECT route_id, coalesce(lower(trim(direction, ' ')), 'unknown') AS heading,
        departure_time::DATE AS service_date, epoch_us(departure_time) AS micros,
        (micros - lag(micros) OVER (PARTITION BY route_id, heading, service_date ORDER BY micros)) / 1e6 AS headway
    FROM {current_trips}
    WHERE lower(trim(status, ' ')) IN ('completed', 'in_progress')
        AND route_id <> {zero_uuid} AND departure_time IS NOT NULL
)
SELECT route_id, heading AS direction, service_date, count(*) AS departures, avg(headway) AS mean_headway_seconds,
    max(headway) AS max_headway_seconds, count(*) FILTER (headway <= 120) AS bunched_departures
FROM departures GROUP BY ALL
