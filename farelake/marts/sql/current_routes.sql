SELECT DISTINCT ON (route_id) * FROM raw_routes ORDER BY route_id, version_ts DESC, load_seq DESC
