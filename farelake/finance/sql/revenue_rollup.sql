SELECT (3 - bit_count(grouping(revenue_month, franchise_id, revenue_type)))::INTEGER AS depth,
    currency, revenue_month, franchise_id, revenue_type,
    count(*) AS successful_transactions, sum(amount)::DECIMAL(28, 2) AS total_revenue
FROM (SELECT *, date_trunc('month', revenue_date)::DATE AS revenue_month FROM {revenue_lines})
GROUP BY currency, ROLLUP (revenue_month, franchise_id, revenue_type)
