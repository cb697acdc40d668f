WITH seen AS (
    SELECT id, lower(trim(status, ' ')) AS outcome,
        coalesce(upper(trim(payment_method, ' ')), 'UNKNOWN') AS payment_method,
        time_bucket(INTERVAL 15 MINUTE, version_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM raw_payment_transactions WHERE outcome IN ('failed', 'successful')
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, payment_method,
    count(DISTINCT id) FILTER (outcome = 'failed') AS failed_payments,
    count(DISTINCT id) FILTER (outcome = 'successful') AS successful_payments,
    failed_payments / (failed_payments + successful_payments) AS failure_rate
FROM seen GROUP BY window_start, payment_method
