WITH labelled AS (
    SELECT * REPLACE (coalesce(lower(trim(deployment_type, ' ')), 'unknown') AS deployment_type),
        coalesce(lower(trim(status, ' ')), 'unknown') AS route_status
    FROM {current_routes}
)
SELECT route_id AS route_join_id, route_id, route_code, name AS route_name, start_stage_name, end_stage_name,
    distance_km, fare_amount, max_fare, price_km, city_id, destination_city_id, number_of_stages,
    route_status, deployment_type, franchise_id
FROM labelled WHERE deleted_at IS NULL
