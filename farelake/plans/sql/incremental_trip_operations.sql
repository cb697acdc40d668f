WITH raw_boarding_records AS {boarding_records_after_load},
raw_payment_transactions AS {payment_transactions_after_load},
raw_trips AS {trips_after_load}
SELECT * FROM {trip_operations_summary}
