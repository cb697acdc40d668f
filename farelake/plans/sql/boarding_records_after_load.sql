SELECT * FROM raw_boarding_records
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(load_seq), 0) + 1 FROM raw_boarding_records) AS load_seq
FROM {extract_boarding_records}
