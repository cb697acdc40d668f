SELECT route_id, coalesce(lower(trim(direction, ' ')), 'unknown') AS direction,
    hour(timezone('Africa/Kampala', timezone('UTC', departure_time)))::INTEGER AS local_hour, count(*) AS trip_count,
    quantile_cont(took, 0.5) AS p50_minutes, quantile_cont(took, 0.9) AS p90_minutes
FROM (SELECT *, date_diff('microsecond', departure_time, arrival_time) / 6e7 AS took FROM {timed_runs})
WHERE route_id <> {zero_uuid} GROUP BY ALL
