WITH stored AS (
    SELECT 'boarding_records' AS table_name, id, unnest([created_at, updated_at]) AS moment
    FROM raw_boarding_records
    UNION ALL SELECT 'payment_transactions', id, unnest([created_at, updated_at]) FROM raw_payment_transactions
    UNION ALL SELECT 'trips', id, unnest([created_at, updated_at]) FROM raw_trips
),
offered AS (
    SELECT 'boarding_records' AS table_name, id, greatest(created_at, updated_at) AS moment FROM boarding_records
    UNION ALL SELECT 'payment_transactions', id, greatest(created_at, updated_at) FROM payment_transactions
    UNION ALL SELECT 'trips', id, greatest(created_at, updated_at) FROM trips
),
cutoffs AS (
    SELECT table_name, count(DISTINCT id) AS old_keys, coalesce(
        max(moment) FILTER (moment <= TIMESTAMP '2026-05-18 09:00:00') - INTERVAL 48 HOUR, TIMESTAMP '2026-03-22'
    ) AS cutoff
    FROM (VALUES ('boarding_records'), ('payment_transactions'), ('trips')) AS names(table_name)
    LEFT JOIN stored USING (table_name)
    GROUP BY table_name
)
SELECT c.table_name, cutoff, count(o.id) AS rows_loaded, count(o.id) - count(s.id) AS new_keys,
    old_keys + new_keys AS current_records
FROM cutoffs AS c
LEFT JOIN offered AS o
    ON o.table_name = c.table_name AND (moment > cutoff OR moment = cutoff AND c.table_name = 'trips')
LEFT JOIN (SELECT DISTINCT table_name, id FROM stored) AS s ON s.table_name = o.table_name AND s.id = o.id
GROUP BY c.table_name, cutoff, old_keys
