WITH at_close AS (
    WITH raw_payment_transactions AS (
        SELECT * FROM raw_payment_transactions WHERE version_ts < TIMESTAMP '2026-05-01'
    )
    SELECT * FROM {revenue_lines}
)
SELECT revenue_date, franchise_id, currency,
    count(*) FILTER (closed) AS closed_transactions,
    count(*) FILTER (NOT closed) AS current_transactions,
    sum(if(closed, amount, 0))::DECIMAL(28, 2) AS closed_revenue,
    sum(if(closed, 0, amount))::DECIMAL(28, 2) AS current_revenue,
    (current_revenue - closed_revenue)::DECIMAL(28, 2) AS revenue_change
FROM (SELECT *, true AS closed FROM at_close UNION ALL SELECT *, false FROM {revenue_lines})
WHERE revenue_date < DATE '2026-05-01'
GROUP BY revenue_date, franchise_id, currency
HAVING closed_transactions <> current_transactions OR closed_revenue <> current_revenue
