-- Each record as JSON. Amounts go in as text, since a JSON number would lose digits.
SELECT 'boarding_records' AS table_name, id, to_json(record) AS document FROM {current_boarding_records} AS record
UNION ALL SELECT 'payment_transactions', id, to_json(record)
FROM (SELECT * REPLACE (amount::VARCHAR AS amount) FROM {current_payment_transactions}) AS record
UNION ALL SELECT 'trips', id, to_json(record) FROM {current_trips} AS record
