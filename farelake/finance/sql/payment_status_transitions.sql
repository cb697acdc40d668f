WITH runs AS (
    SELECT id, version_ts, load_seq, coalesce(lower(trim(status, ' ')), '') AS label
    FROM raw_payment_transactions
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY id ORDER BY version_ts, load_seq)
),
moves AS (
    SELECT label AS from_status, lead(label) OVER timeline AS to_status,
        date_diff('microsecond', version_ts, lead(version_ts) OVER timeline) / 1e6 AS took
    FROM runs WINDOW timeline AS (PARTITION BY id ORDER BY version_ts, load_seq)
)
SELECT from_status, to_status, count(*) AS transitions, avg(took) AS mean_seconds, max(took) AS max_seconds
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
