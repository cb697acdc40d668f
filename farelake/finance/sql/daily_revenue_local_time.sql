SELECT franchise_id, timezone('Africa/Kampala', timezone('UTC', paid_at))::DATE AS revenue_date,
    currency, payment_method, revenue_type,
    count(*) AS successful_transactions, sum(amount)::DECIMAL(28, 2) AS total_revenue
FROM {revenue_lines} GROUP BY ALL
