SELECT *, coalesce(updated_at, created_at, TIMESTAMP '2026-05-18 09:00:00') AS version_ts FROM buses
