SELECT trip_id, bus_id, route_id, driver_id, conductor_id, departure_time, arrival_time, trip_date, trip_status,
    recorded_passenger_count, total_passengers_carried, start_mileage, end_mileage, distance_covered,
    direction, billing_method, franchise_id, created_at, updated_at, version_ts
FROM {labelled_trips}
