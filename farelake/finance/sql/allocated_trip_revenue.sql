WITH shares AS (
    SELECT trip_id, p.pass_id <> {zero_uuid} AS is_pass,
        (coalesce(p.amount, 0)::DECIMAL(28, 2) * 100)::BIGINT AS cents,
        count(*) OVER (PARTITION BY p.id) AS n,
        cents // n + if(r.id = min(r.id) OVER (PARTITION BY p.id), cents % n, 0) AS share
    FROM {rides} AS r JOIN {collected_payments} AS p ON p.id = r.payment_txn_id
)
SELECT trip_id, count(*) AS paid_boardings,
    (sum(if(is_pass, share, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS pass_revenue,
    (sum(share)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS allocated_revenue
FROM shares GROUP BY trip_id
