WITH runs(cutoff) AS (VALUES (DATE '2026-03-22'), (DATE '2026-06-01')),
loads AS (
    SELECT cutoff,
        (SELECT count(*) FROM boarding_records WHERE greatest(created_at, updated_at) > cutoff)
            AS boarding_records,
        (SELECT count(*) FROM payment_transactions WHERE greatest(created_at, updated_at) > cutoff)
            AS payment_transactions,
        (SELECT count(*) FROM trips WHERE greatest(created_at, updated_at) >= cutoff) AS trips,
        (SELECT count(*) FROM routes) AS routes,
        (SELECT count(*) FROM buses) AS buses
    FROM runs
)
SELECT *, (sum(rows_loaded) OVER (PARTITION BY table_name ORDER BY cutoff))::BIGINT AS rows_stored
FROM loads UNPIVOT (rows_loaded FOR table_name IN (boarding_records, payment_transactions, trips, routes, buses))
