WITH sales AS (
    SELECT *, (SELECT count(*) FROM {rides} WHERE payment_txn_id = sale.id) AS uses
    FROM {revenue_lines} AS sale WHERE revenue_type = 'pass'
)
SELECT date_trunc('month', revenue_date)::DATE AS sale_month, franchise_id, currency,
    count(*) AS passes_sold, count(*) FILTER (uses = 0) AS unused_passes, sum(uses)::BIGINT AS rides,
    sum(amount)::DECIMAL(28, 2) AS pass_revenue, pass_revenue::DOUBLE / nullif(rides, 0) AS revenue_per_ride
FROM sales GROUP BY sale_month, franchise_id, currency
