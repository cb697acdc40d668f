SELECT a.id AS first_trip_id, b.id AS second_trip_id, bus_id,
    date_diff('microsecond', b.departure_time, least(a.arrival_time, b.arrival_time)) / 1e6 AS overlap_seconds
FROM {timed_runs} AS a JOIN {timed_runs} AS b USING (bus_id)
WHERE bus_id <> {zero_uuid} AND (a.departure_time, a.id) < (b.departure_time, b.id)
    AND b.departure_time < a.arrival_time
