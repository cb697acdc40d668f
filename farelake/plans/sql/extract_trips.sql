SELECT *, coalesce(updated_at, created_at) AS version_ts
FROM trips WHERE greatest(created_at, updated_at) >= TIMESTAMP '2026-03-22'
