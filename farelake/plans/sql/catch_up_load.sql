-- Source rows that are not stored as they are, unless the stored row is the later version.
WITH differing AS (
    SELECT 'boarding_records' AS table_name, id, coalesce(updated_at, created_at) AS version
    FROM (FROM boarding_records EXCEPT SELECT * EXCLUDE (load_seq) FROM {current_boarding_records})
    UNION ALL SELECT 'payment_transactions', id, coalesce(updated_at, created_at, TIMESTAMP '2026-05-18 09:00:00')
    FROM (FROM payment_transactions EXCEPT SELECT * EXCLUDE (version_ts, load_seq) FROM {current_payment_transactions})
    UNION ALL SELECT 'trips', id, coalesce(updated_at, created_at, TIMESTAMP '2026-05-18 09:00:00')
    FROM (FROM trips EXCEPT SELECT * EXCLUDE (version_ts, load_seq) FROM {current_trips})
),
stored AS (
    SELECT 'boarding_records' AS table_name, id, coalesce(updated_at, created_at) AS stored_version
    FROM {current_boarding_records}
    UNION ALL SELECT 'payment_transactions', id, version_ts FROM {current_payment_transactions}
    UNION ALL SELECT 'trips', id, version_ts FROM {current_trips}
)
SELECT table_name, id AS record_id, version
FROM differing LEFT JOIN stored USING (table_name, id)
WHERE stored_version IS NULL OR version >= stored_version
