SELECT
    id,
    coalesce(amount, 0) AS amount,
    coalesce(created_at, updated_at, version_ts) AS paid_at,
    paid_at::DATE AS revenue_date,
    nullif(franchise_id, {zero_uuid}) AS franchise_id,
    coalesce(currency, 'UGX') AS currency,
    coalesce(upper(trim(payment_method, ' ')), 'UNKNOWN') AS payment_method,
    CASE WHEN pass_id <> {zero_uuid} THEN 'pass' WHEN ticket_id <> {zero_uuid} THEN 'ticket' ELSE 'wallet' END
        AS revenue_type
FROM {collected_payments}
