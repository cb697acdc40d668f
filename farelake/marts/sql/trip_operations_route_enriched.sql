SELECT trip_id, trip_date, franchise_id, route_id, route_code, route_name, start_stage_name, end_stage_name,
    bus_id, driver_id, conductor_id, departure_time, arrival_time, trip_status, direction, billing_method,
    recorded_passenger_count, total_passengers_carried, calculated_passenger_count,
    successful_payment_transactions, linked_trip_revenue, start_mileage, end_mileage, distance_covered
FROM {trip_facts}
