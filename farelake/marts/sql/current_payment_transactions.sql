SELECT DISTINCT ON (id) * FROM raw_payment_transactions ORDER BY id, version_ts DESC, load_seq DESC
