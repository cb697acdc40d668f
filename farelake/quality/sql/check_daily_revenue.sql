SELECT 'daily_revenue' AS check_name, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_successful_revenue
FROM {collected_payments}
