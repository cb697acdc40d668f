SELECT DISTINCT ON (id) * FROM raw_trips ORDER BY id, version_ts DESC, load_seq DESC
