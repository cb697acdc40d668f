SELECT trip_id, count(id) AS successful_payment_transactions, sum(amount)::DECIMAL(28, 2) AS linked_trip_revenue
FROM (SELECT DISTINCT trip_id, payment_txn_id AS id FROM {rides}) JOIN {revenue_lines} USING (id)
GROUP BY ALL
