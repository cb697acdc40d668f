WITH raw_payment_transactions AS {payment_transactions_after_load}
SELECT * FROM {daily_revenue}
