SELECT 'payment_status_summary' AS check_name, * FROM {payment_status_summary}
ORDER BY transaction_count DESC, payment_status
