SELECT 'trip_passenger_summary' AS mart_name, count(*) AS row_count FROM {trip_passenger_summary}
UNION ALL SELECT 'payment_status_summary', count(*) FROM {payment_status_summary}
UNION ALL SELECT 'daily_revenue', count(*) FROM {daily_revenue}
UNION ALL SELECT 'revenue_by_type', count(*) FROM {revenue_by_type}
UNION ALL SELECT 'revenue_by_franchise', count(*) FROM {revenue_by_franchise}
UNION ALL SELECT 'route_context', count(*) FROM {route_context}
UNION ALL SELECT 'trip_context', count(*) FROM {trip_context}
UNION ALL SELECT 'trip_revenue_summary', count(*) FROM {trip_revenue_summary}
UNION ALL SELECT 'trip_passenger_revenue_summary', count(*) FROM {trip_passenger_revenue_summary}
UNION ALL SELECT 'trip_operations_summary', count(*) FROM {trip_operations_summary}
UNION ALL SELECT 'daily_operations_summary', count(*) FROM {daily_operations_summary}
UNION ALL SELECT 'trip_operations_route_enriched', count(*) FROM {trip_operations_route_enriched}
UNION ALL SELECT 'route_performance_summary', count(*) FROM {route_performance_summary}
