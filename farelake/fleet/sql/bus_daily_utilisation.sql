WITH runs AS (SELECT *, departure_time::DATE AS service_date FROM {timed_runs} WHERE bus_id <> {zero_uuid}),
moments AS (SELECT DISTINCT bus_id, service_date, unnest([departure_time, arrival_time]) AS moment FROM runs),
stretches AS (
    SELECT bus_id, service_date,
        date_diff('microsecond', moment, lead(moment) OVER (PARTITION BY bus_id, service_date ORDER BY moment))
            AS micros,
        EXISTS (
            SELECT 1 FROM runs
            WHERE runs.bus_id = moments.bus_id AND runs.service_date = moments.service_date
                AND departure_time <= moment AND moment < arrival_time
        ) AS covered
    FROM moments
),
clock AS (
    SELECT bus_id, service_date, sum(if(covered, micros, 0)) / 3.6e9 AS service_hours,
        sum(if(covered, 0, micros)) / 3.6e9 AS idle_hours
    FROM stretches GROUP BY ALL
)
SELECT bus_id, service_date, count(*) AS completed_trips, service_hours, idle_hours,
    coalesce(sum(distance_covered) FILTER (distance_covered > 0 AND isfinite(distance_covered)), 0) AS distance_km,
    count(DISTINCT nullif(driver_id, {zero_uuid})) AS drivers
FROM runs JOIN clock USING (bus_id, service_date) GROUP BY ALL
