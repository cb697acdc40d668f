SELECT * FROM {current_payment_transactions} WHERE lower(trim(status, ' ')) = 'successful'
