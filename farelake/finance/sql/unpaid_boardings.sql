SELECT verified_by_id, count(*) AS boardings, count(good.id) AS paid,
    count(named.id) - count(good.id) AS not_successful,
    count(*) FILTER (named.id IS NULL AND nullif(payment_txn_id, {zero_uuid}) IS NULL) AS no_reference,
    count(*) FILTER (named.id IS NULL AND payment_txn_id <> {zero_uuid}) AS unknown_payment,
    (boardings - paid) / boardings AS unpaid_share
FROM {rides}
LEFT JOIN {current_payment_transactions} AS named ON named.id = payment_txn_id
LEFT JOIN {collected_payments} AS good ON good.id = payment_txn_id
GROUP BY verified_by_id
