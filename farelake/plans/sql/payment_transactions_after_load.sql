SELECT * FROM raw_payment_transactions
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(load_seq), 0) + 1 FROM raw_payment_transactions) AS load_seq
FROM {extract_payment_transactions}
