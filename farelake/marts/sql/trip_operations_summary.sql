SELECT trip_id, trip_date, route_id, bus_id, driver_id, conductor_id, franchise_id, departure_time, arrival_time,
    trip_status, direction, billing_method, recorded_passenger_count, total_passengers_carried,
    calculated_passenger_count, first_boarding_time, last_boarding_time, successful_payment_transactions,
    linked_trip_revenue, start_mileage, end_mileage, distance_covered
FROM {trip_facts}
