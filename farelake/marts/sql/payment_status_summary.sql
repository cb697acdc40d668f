SELECT coalesce(lower(trim(status, ' ')), '') AS payment_status,
    count(*) AS transaction_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM {current_payment_transactions} GROUP BY ALL
