WITH runs AS (SELECT route_id, departure_time, arrival_time FROM {timed_runs} WHERE route_id <> {zero_uuid}),
days AS (
    SELECT route_id, timezone('Africa/Kampala', timezone('UTC', unnest([departure_time, arrival_time])))::DATE AS day
    FROM runs
),
moments AS (
    SELECT route_id, departure_time AS peak_time FROM runs
    UNION SELECT route_id, timezone('UTC', timezone('Africa/Kampala', day::TIMESTAMP)) FROM days
)
SELECT route_id, timezone('Africa/Kampala', timezone('UTC', peak_time))::DATE AS service_date,
    count(*) AS peak_vehicles, peak_time
FROM moments JOIN runs USING (route_id)
WHERE departure_time <= peak_time AND peak_time < arrival_time
GROUP BY route_id, peak_time
QUALIFY row_number() OVER (PARTITION BY route_id, service_date ORDER BY peak_vehicles DESC, peak_time) = 1
