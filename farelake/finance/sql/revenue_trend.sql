WITH days AS (SELECT franchise_id, currency, revenue_date, sum(amount) AS amount FROM {revenue_lines} GROUP BY ALL),
past AS (
    SELECT today.* EXCLUDE (amount), today.revenue_date - other.revenue_date AS age, other.amount
    FROM days AS today JOIN days AS other
        ON other.franchise_id IS NOT DISTINCT FROM today.franchise_id
        AND other.currency = today.currency AND other.revenue_date <= today.revenue_date
)
SELECT franchise_id, currency, revenue_date,
    sum(if(age = 0, amount, 0))::DECIMAL(28, 2) AS total_revenue,
    sum(if(age < 7, amount, 0))::DECIMAL(28, 2) AS revenue_7d,
    sum(if(age = 7, amount, 0))::DECIMAL(28, 2) AS week_ago_revenue,
    sum(if(age < day(revenue_date), amount, 0))::DECIMAL(28, 2) AS month_to_date
FROM past GROUP BY ALL
