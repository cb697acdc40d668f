WITH swept AS (
    SELECT *, max(arrival_time) OVER (
        PARTITION BY driver_id ORDER BY departure_time, id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
    ) AS free_from, departure_time >= coalesce(free_from + INTERVAL 8 HOUR, '-infinity') AS starts
    FROM {timed_runs} WHERE driver_id <> {zero_uuid}
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY driver_id ORDER BY departure_time, id) AS duty_no,
        if(starts, 0, greatest(date_diff('microsecond', free_from, departure_time), 0)) AS pause
    FROM swept
)
SELECT driver_id, duty_no, min(departure_time) AS started_at, max(arrival_time) AS ended_at, count(*) AS trips,
    (date_diff('microsecond', started_at, ended_at) - sum(pause)) / 3.6e9 AS driving_hours,
    max(pause) / 3.6e9 AS longest_break_hours, driving_hours > 9 AS over_limit
FROM numbered GROUP BY driver_id, duty_no
