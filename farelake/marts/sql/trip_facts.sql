SELECT trip.*, route_code, route_name, start_stage_name, end_stage_name, first_boarding_time, last_boarding_time,
    coalesce(carried.passenger_count, 0) AS calculated_passenger_count,
    coalesce(carried.successful_payment_transactions, 0) AS successful_payment_transactions,
    coalesce(carried.linked_trip_revenue, 0) AS linked_trip_revenue
FROM {labelled_trips} AS trip
LEFT JOIN {trip_passenger_revenue_summary} AS carried USING (trip_id)
LEFT JOIN {route_context} USING (route_id)
