SELECT * FROM {current_payment_transactions}
