SELECT 'raw.boarding_records' AS object_name, count(*) AS row_count, NULL::DECIMAL(38, 2) AS amount
FROM raw_boarding_records
UNION ALL SELECT 'raw.payment_transactions', count(*), NULL FROM raw_payment_transactions
UNION ALL SELECT 'raw.trips', count(*), NULL FROM raw_trips
UNION ALL SELECT 'raw.routes', count(*), NULL FROM raw_routes
UNION ALL SELECT 'marts.trip_passenger_summary', count(*), NULL FROM {trip_passenger_summary}
UNION ALL SELECT 'marts.payment_status_summary', count(*), coalesce(sum(total_amount), 0) FROM {payment_status_summary}
UNION ALL SELECT 'marts.daily_revenue', count(*), coalesce(sum(total_revenue), 0) FROM {daily_revenue}
UNION ALL SELECT 'marts.revenue_by_type', count(*), coalesce(sum(total_revenue), 0) FROM {revenue_by_type}
UNION ALL SELECT 'marts.revenue_by_franchise', count(*), coalesce(sum(total_revenue), 0) FROM {revenue_by_franchise}
UNION ALL SELECT 'marts.route_context', count(*), NULL FROM {route_context}
UNION ALL SELECT 'marts.trip_context', count(*), NULL FROM {trip_context}
UNION ALL SELECT 'marts.trip_revenue_summary', count(*), coalesce(sum(linked_trip_revenue), 0)
FROM {trip_revenue_summary}
UNION ALL SELECT 'marts.trip_passenger_revenue_summary', count(*), coalesce(sum(linked_trip_revenue), 0)
FROM {trip_passenger_revenue_summary}
UNION ALL SELECT 'marts.trip_operations_summary', count(*), coalesce(sum(linked_trip_revenue), 0)
FROM {trip_operations_summary}
UNION ALL SELECT 'marts.daily_operations_summary', count(*), coalesce(sum(linked_trip_revenue), 0)
FROM {daily_operations_summary}
UNION ALL SELECT 'marts.trip_operations_route_enriched', count(*), coalesce(sum(linked_trip_revenue), 0)
FROM {trip_operations_route_enriched}
UNION ALL SELECT 'marts.route_performance_summary', count(*), coalesce(sum(linked_trip_revenue), 0)
FROM {route_performance_summary}
