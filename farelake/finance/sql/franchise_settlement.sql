WITH shared AS (
    SELECT r.trip_id, p.revenue_date, p.currency, p.franchise_id,
        (p.amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
        count(*) OVER (PARTITION BY p.id) AS all_rides,
        r.id = min(r.id) OVER (PARTITION BY p.id) AS is_first
    FROM {rides} AS r JOIN {revenue_lines} AS p ON r.payment_txn_id = p.id
),
lines AS (
    SELECT date_trunc('month', revenue_date)::DATE AS revenue_month, currency,
        s.franchise_id AS collecting_franchise_id, nullif(t.franchise_id, {zero_uuid}) AS operating_franchise_id,
        count(*) AS rides,
        (sum(cents // all_rides + if(is_first, cents % all_rides, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
            AS allocated_revenue
    FROM shared AS s LEFT JOIN {current_trips} AS t ON s.trip_id = t.id
    GROUP BY ALL
)
SELECT *, coalesce(collecting_franchise_id <> operating_franchise_id, false) AS is_owed FROM lines
