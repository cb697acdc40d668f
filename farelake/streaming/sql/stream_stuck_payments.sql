WITH waits AS (
    SELECT started.id AS payment_id, pending_since, min(other.version_ts) AS resolved_at
    FROM (
        SELECT id, min(version_ts) AS pending_since FROM raw_payment_transactions
        WHERE lower(trim(status, ' ')) = 'pending' GROUP BY id
    ) AS started
    LEFT JOIN raw_payment_transactions AS other ON other.id = started.id AND other.version_ts >= pending_since
        AND lower(trim(other.status, ' ')) IS DISTINCT FROM 'pending'
    GROUP BY ALL
),
ended AS (
    SELECT *, coalesce(resolved_at, (SELECT max(version_ts) FROM raw_payment_transactions)) AS wait_end FROM waits
)
SELECT * EXCLUDE (wait_end), date_diff('microsecond', pending_since, wait_end) / 1e6 AS wait_seconds
FROM ended WHERE wait_seconds > 1800
