SELECT id AS payment_id, lag(id) OVER charges AS previous_payment_id, user_id, amount,
    date_diff('microsecond', lag(created_at) OVER charges, created_at) / 1e6 AS gap_seconds
FROM {collected_payments}
WHERE user_id <> {zero_uuid} AND reference_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL
WINDOW charges AS (PARTITION BY user_id, reference_id, amount ORDER BY created_at, id)
QUALIFY gap_seconds <= 300
