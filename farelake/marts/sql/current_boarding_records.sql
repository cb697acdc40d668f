SELECT DISTINCT ON (id) * FROM raw_boarding_records
ORDER BY id, coalesce(updated_at, created_at) DESC NULLS LAST, load_seq DESC
