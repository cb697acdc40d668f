SELECT * EXCLUDE (direction, billing_method),
    coalesce(lower(trim(COLUMNS('^(direction|billing_method)$'), ' ')), 'unknown') AS '\1',
    coalesce(lower(trim(status, ' ')), 'unknown') AS trip_status,
    coalesce(created_at, updated_at, version_ts)::DATE AS trip_date,
    id AS trip_id,
    passenger_count AS recorded_passenger_count
FROM {current_trips}
