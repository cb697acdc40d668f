WITH raw_boarding_records AS {boarding_records_after_load},
raw_payment_transactions AS {payment_transactions_after_load},
raw_trips AS {trips_after_load},
raw_routes AS (SELECT * FROM raw_routes UNION ALL BY NAME SELECT route_id FROM routes)
SELECT check_name, payment_status, transaction_count AS records, NULL::BIGINT AS total_passengers,
    total_amount AS amount
FROM {check_payment_status}
UNION ALL SELECT check_name, NULL, records, NULL, NULL FROM {check_raw_counts}
UNION ALL SELECT check_name, NULL, trip_rows, total_passengers, linked_trip_revenue FROM {check_trip_operations}
UNION ALL SELECT check_name, NULL, NULL, NULL, total_successful_revenue FROM {check_daily_revenue}
