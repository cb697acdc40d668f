WITH failures AS (
    SELECT *, (
        SELECT date_diff('microsecond', failure.created_at, min(retry.created_at)) / 1e6
        FROM {collected_payments} AS retry
        WHERE retry.user_id = failure.user_id AND retry.created_at > failure.created_at
            AND retry.created_at <= failure.created_at + INTERVAL 1800 SECOND
    ) AS delay
    FROM {current_payment_transactions} AS failure
    WHERE lower(trim(status, ' ')) = 'failed' AND user_id <> {zero_uuid} AND created_at IS NOT NULL
)
SELECT created_at::DATE AS payment_date, coalesce(upper(trim(payment_method, ' ')), 'UNKNOWN') AS payment_method,
    count(*) AS failed_payments, count(delay) AS recovered_payments, avg(delay) AS mean_recovery_seconds,
    coalesce(sum(amount) FILTER (delay IS NULL), 0)::DECIMAL(28, 2) AS lost_amount
FROM failures GROUP BY ALL
