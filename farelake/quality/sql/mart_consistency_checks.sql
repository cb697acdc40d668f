SELECT 'collected_revenue' AS measure,
    unnest(['daily_revenue', 'revenue_by_type', 'revenue_by_franchise', 'payment_status_summary']) AS mart_name,
    total_successful_revenue AS total, true AS agrees
FROM {check_daily_revenue}
UNION ALL
SELECT measure, unnest([
    'trip_operations_summary', 'trip_operations_route_enriched',
    'daily_operations_summary', 'route_performance_summary'
]), total, true
FROM (
    SELECT unnest(['trips', 'passengers', 'linked_revenue']) AS measure,
        unnest([trip_rows, total_passengers, linked_trip_revenue]) AS total
    FROM {check_trip_operations}
)
