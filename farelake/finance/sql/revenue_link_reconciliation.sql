WITH reach AS (
    SELECT p.id, p.revenue_date, p.franchise_id, p.amount::DECIMAL(28, 2) AS amount,
        count(DISTINCT r.trip_id) AS n, count(DISTINCT t.id) AS k
    FROM {revenue_lines} AS p
    LEFT JOIN {rides} AS r ON r.payment_txn_id = p.id
    LEFT JOIN {current_trips} AS t ON t.id = r.trip_id
    GROUP BY ALL
)
SELECT revenue_date, franchise_id,
    sum(amount)::DECIMAL(28, 2) AS collected_revenue,
    sum(if(n = 0, amount, 0))::DECIMAL(28, 2) AS unlinked_revenue,
    sum(amount * greatest(n - 1, 0))::DECIMAL(28, 2) AS repeated_revenue,
    sum(amount * (n - k))::DECIMAL(28, 2) AS unknown_trip_revenue,
    sum(amount * k)::DECIMAL(28, 2) AS linked_revenue
FROM reach GROUP BY ALL
