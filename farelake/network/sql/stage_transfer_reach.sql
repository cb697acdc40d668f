WITH RECURSIVE serves AS (
    SELECT DISTINCT * FROM (
        SELECT route_id, unnest([onboard_stage_id, alight_stage_id]) AS stage_id
        FROM {rides} JOIN {current_trips} AS trip ON trip.id = trip_id
    ) WHERE route_id <> {zero_uuid} AND stage_id <> {zero_uuid}
),
meets AS (SELECT DISTINCT x.route_id AS a, y.route_id AS b FROM serves AS x JOIN serves AS y USING (stage_id)),
chains(first_route, last_route, changes) USING KEY (first_route, last_route) AS (
    SELECT DISTINCT route_id, route_id, 0 FROM serves
    UNION ALL
    SELECT DISTINCT chains.first_route, b, chains.changes + 1
    FROM chains JOIN meets ON a = chains.last_route
    ANTI JOIN recurring.chains AS known ON known.first_route = chains.first_route AND known.last_route = b
),
pairs AS (
    SELECT here.stage_id, min(changes) AS transfers
    FROM chains JOIN serves AS here ON here.route_id = first_route JOIN serves AS there ON there.route_id = last_route
    WHERE here.stage_id <> there.stage_id GROUP BY here.stage_id, there.stage_id
)
SELECT stage_id, transfers, count(*) AS reachable_stages FROM pairs GROUP BY ALL
