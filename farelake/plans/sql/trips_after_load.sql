SELECT * FROM raw_trips
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(load_seq), 0) + 1 FROM raw_trips) AS load_seq FROM {extract_trips}
