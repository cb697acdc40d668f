SELECT id, last.trip_id, last.status, count(*) AS rows_removed, max(stored.load_seq) AS last_load_seq
FROM raw_boarding_records AS stored JOIN {current_boarding_records} AS last USING (id)
WHERE id NOT IN (SELECT id FROM boarding_records)
GROUP BY ALL
