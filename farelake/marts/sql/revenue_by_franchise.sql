SELECT franchise_id, count(*) AS successful_transactions, sum(amount)::DECIMAL(28, 2) AS total_revenue
FROM {revenue_lines} GROUP BY ALL
