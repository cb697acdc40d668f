SELECT DISTINCT ride.user_id AS rider, payment.user_id AS payer
FROM {rides} AS ride JOIN {collected_payments} AS payment ON payment.id = ride.payment_txn_id
WHERE rider <> payer AND rider <> {zero_uuid} AND payer <> {zero_uuid}
