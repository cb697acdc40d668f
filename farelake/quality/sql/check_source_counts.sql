SELECT 'source_boarding_records' AS check_name, count(*) AS records FROM boarding_records
UNION ALL SELECT 'source_payment_transactions', count(*) FROM payment_transactions
UNION ALL SELECT 'source_trips', count(*) FROM trips
UNION ALL SELECT 'source_routes', count(*) FROM routes
UNION ALL SELECT 'source_buses', count(*) FROM buses
