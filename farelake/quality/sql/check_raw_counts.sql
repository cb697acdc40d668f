SELECT 'raw_boarding_records' AS check_name, count(*) AS records FROM {current_boarding_records}
UNION ALL SELECT 'raw_payment_transactions', count(*) FROM {current_payment_transactions}
UNION ALL SELECT 'raw_trips', count(*) FROM {current_trips}
UNION ALL SELECT 'raw_routes', count(*) FROM {current_routes}
