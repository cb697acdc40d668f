WITH pointers AS (
    SELECT 'boarding_trip' AS link, trip_id AS id, trip_id IN (SELECT id FROM raw_trips) AS known, false AS deleted
    FROM {current_boarding_records}
    UNION ALL
    SELECT 'boarding_payment', payment_txn_id, payment_txn_id IN (SELECT id FROM raw_payment_transactions), false
    FROM {current_boarding_records}
    UNION ALL
    SELECT 'trip_route', route_id, route_id IN (SELECT route_id FROM raw_routes),
        route_id NOT IN (SELECT route_id FROM {route_context})
    FROM {current_trips}
    UNION ALL SELECT 'trip_bus', bus_id, bus_id IN (SELECT id FROM raw_buses), false FROM {current_trips}
),
judged AS (
    SELECT link, CASE
        WHEN id IS NULL THEN 'null' WHEN id = {zero_uuid} THEN 'zero'
        WHEN NOT known THEN 'dangling' WHEN deleted THEN 'deleted' ELSE 'matched'
    END AS outcome
    FROM pointers
)
SELECT link, count(outcome) AS total_rows,
    count(*) FILTER (outcome = 'null') AS null_refs,
    count(*) FILTER (outcome = 'zero') AS zero_refs,
    count(*) FILTER (outcome = 'dangling') AS dangling_refs,
    count(*) FILTER (outcome = 'deleted') AS deleted_refs,
    count(*) FILTER (outcome = 'matched') AS matched_refs
FROM (VALUES ('boarding_trip'), ('boarding_payment'), ('trip_route'), ('trip_bus')) AS links(link)
LEFT JOIN judged USING (link)
GROUP BY link
