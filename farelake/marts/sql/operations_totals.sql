SELECT grouping(route_id) = 0 AS per_route, trip_date, franchise_id, route_id, route_code, route_name,
    count(trip_id) AS total_trips,
    count(trip_id) FILTER (trip_status = 'completed') AS completed_trips,
    count(trip_id) FILTER (trip_status = 'in_progress') AS in_progress_trips,
    sum(calculated_passenger_count)::BIGINT AS total_passengers,
    sum(successful_payment_transactions)::BIGINT AS successful_payment_transactions,
    sum(linked_trip_revenue)::DECIMAL(28, 2) AS linked_trip_revenue,
    round_even(total_passengers / total_trips * 100, 0) / 100 AS avg_passengers_per_trip
FROM {trip_facts}
GROUP BY trip_date, franchise_id, GROUPING SETS ((), (route_id, route_code, route_name))
