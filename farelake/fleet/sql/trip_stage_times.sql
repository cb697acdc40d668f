WITH lists AS (
    SELECT route_id,
        [stage FOR stage IN from_json(try_cast(stage_ids AS JSON), '["VARCHAR"]') IF stage IS NOT NULL] AS listed
    FROM {current_routes} WHERE deleted_at IS NULL
),
runs AS (
    SELECT id AS trip_id, departure_time, arrival_time,
        CASE lower(trim(direction, ' ')) WHEN 'outbound' THEN listed WHEN 'inbound' THEN list_reverse(listed) END
            AS stages
    FROM {timed_runs} JOIN lists USING (route_id)
),
taps AS (
    SELECT trip_id, onboard_stage_id AS stage_id, onboarded_at AS tapped FROM {rides}
    UNION ALL SELECT trip_id, alight_stage_id, alighted_at FROM {rides}
),
stops AS (
    SELECT trip_id, stop_no, stages[stop_no] AS stage_id, stop_no IN (1, len(stages)) AS is_end,
        date_diff('microsecond', departure_time, CASE stop_no
            WHEN 1 THEN departure_time
            WHEN len(stages) THEN arrival_time
            ELSE (
                SELECT min(tapped) FROM taps WHERE taps.trip_id = run.trip_id
                    AND list_position(stages, taps.stage_id) = stop_no
                    AND tapped BETWEEN departure_time AND arrival_time
            )
        END) / 1e6 AS known
    FROM (SELECT *, generate_subscripts(stages, 1)::INTEGER AS stop_no FROM runs WHERE len(stages) > 1) AS run
),
fixed AS (FROM stops WHERE known IS NOT NULL)
SELECT here.trip_id, here.stop_no, here.stage_id,
    coalesce(here.known, a.known + (b.known - a.known) * (here.stop_no - a.stop_no) / (b.stop_no - a.stop_no))
        AS elapsed_seconds,
    CASE WHEN here.is_end THEN 'trip' WHEN here.known IS NULL THEN 'interpolated' ELSE 'tap' END AS basis
FROM stops AS here
ASOF JOIN fixed AS a ON a.trip_id = here.trip_id AND a.stop_no <= here.stop_no
ASOF JOIN fixed AS b ON b.trip_id = here.trip_id AND b.stop_no >= here.stop_no
