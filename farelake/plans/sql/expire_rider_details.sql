WITH stored AS (
    SELECT 'raw_boarding_records' AS table_name, * FROM raw_boarding_records
    UNION ALL BY NAME SELECT 'raw_payment_transactions' AS table_name, * FROM raw_payment_transactions
),
judged AS (
    SELECT *, bool_or(created_at >= TIMESTAMP '2026-04-18 09:00:00' OR updated_at >= TIMESTAMP '2026-04-18 09:00:00')
        OVER (PARTITION BY table_name, id) AS kept
    FROM stored
)
SELECT table_name, id, load_seq, count(*) AS copies, if(kept, user_id, NULL) AS user_id,
    if(kept, passenger_name, NULL) AS passenger_name
FROM judged GROUP BY ALL
