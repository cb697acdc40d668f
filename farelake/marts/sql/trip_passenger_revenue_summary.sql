SELECT * REPLACE (
    coalesce(successful_payment_transactions, 0) AS successful_payment_transactions,
    coalesce(linked_trip_revenue, 0) AS linked_trip_revenue
)
FROM {trip_passenger_summary} LEFT JOIN {trip_revenue_summary} USING (trip_id)
