SELECT * FROM boarding_records WHERE greatest(created_at, updated_at) > TIMESTAMP '2026-03-22'
