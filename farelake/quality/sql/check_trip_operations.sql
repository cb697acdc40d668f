SELECT 'trip_operations_summary' AS check_name, count(trip.id) AS trip_rows,
    coalesce(sum(carried.passenger_count), 0)::BIGINT AS total_passengers,
    coalesce(sum(carried.linked_trip_revenue), 0)::DECIMAL(28, 2) AS linked_trip_revenue
FROM {current_trips} AS trip LEFT JOIN {trip_passenger_revenue_summary} AS carried ON carried.trip_id = trip.id
