SELECT * EXCLUDE (per_route, successful_payment_transactions) FROM {operations_totals} WHERE per_route
