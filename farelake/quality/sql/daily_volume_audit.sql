WITH stored AS (
    SELECT 'raw_boarding_records' AS table_name, id, coalesce(latest.created_at, latest.updated_at)::DATE AS day
    FROM {current_boarding_records} AS latest JOIN raw_boarding_records USING (id)
    UNION ALL SELECT 'raw_payment_transactions', id, coalesce(latest.created_at, latest.updated_at)::DATE
    FROM {current_payment_transactions} AS latest JOIN raw_payment_transactions USING (id)
    UNION ALL SELECT 'raw_trips', id, coalesce(latest.created_at, latest.updated_at)::DATE
    FROM {current_trips} AS latest JOIN raw_trips USING (id)
),
days AS (
    SELECT table_name, day, count(DISTINCT id) AS ids, count(*) AS versions
    FROM stored WHERE day < DATE '2026-05-18' GROUP BY ALL
),
due AS (
    SELECT table_name, min(day) + unnest(range(DATE '2026-05-18' - min(day)))::INTEGER AS created_on
    FROM days GROUP BY table_name
),
usual AS (
    SELECT table_name, created_on, median(ids) AS usual_records, median(versions) AS usual_rows
    FROM (
        FROM due JOIN days USING (table_name) WHERE day < created_on AND (created_on - day) % 7 = 0
        QUALIFY row_number() OVER (PARTITION BY table_name, created_on ORDER BY day DESC) <= 4
    )
    GROUP BY ALL
)
SELECT table_name, created_on, coalesce(ids, 0) AS records, coalesce(versions, 0) AS stored_rows,
    usual_records, usual_rows,
    CASE
        WHEN ids IS NULL THEN 'missing'
        WHEN usual_records IS NULL THEN 'new'
        WHEN ids < usual_records / 2 THEN 'low'
        WHEN ids > usual_records * 2 THEN 'high'
        WHEN versions / ids >= usual_rows / usual_records + 0.75 THEN 'doubled'
        ELSE 'normal'
    END AS verdict
FROM due LEFT JOIN (SELECT * RENAME (day AS created_on) FROM days) USING (table_name, created_on)
LEFT JOIN usual USING (table_name, created_on)
