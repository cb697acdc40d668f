WITH lists AS (
    SELECT route_id,
        [stage FOR stage IN from_json(try_cast(stage_ids AS JSON), '["VARCHAR"]') IF stage IS NOT NULL] AS stages
    FROM {current_routes} WHERE deleted_at IS NULL
),
segments AS (SELECT *, unnest(range(1, len(stages)))::INTEGER AS segment_no FROM lists),
spans AS (
    SELECT route_id, list_position(stages, onboard_stage_id) AS a, list_position(stages, alight_stage_id) AS b
    FROM {rides} JOIN {current_trips} AS trip ON trip.id = trip_id JOIN lists USING (route_id)
)
SELECT route_id, segment_no, stages[segment_no] AS from_stage_id, stages[segment_no + 1] AS to_stage_id,
    count(*) FILTER (a <= segment_no AND segment_no < b) AS forward_passengers,
    count(*) FILTER (b <= segment_no AND segment_no < a) AS backward_passengers
FROM segments LEFT JOIN spans USING (route_id) GROUP BY ALL
