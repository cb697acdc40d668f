SELECT DISTINCT ON (id) * FROM raw_buses ORDER BY id, version_ts DESC, load_seq DESC
