SELECT object_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
    later.amount::DECIMAL(28, 2) AS amount_after
FROM {catalog_totals} AS earlier
JOIN (
    WITH raw_boarding_records AS {boarding_records_after_load},
    raw_payment_transactions AS {payment_transactions_after_load},
    raw_trips AS {trips_after_load},
    raw_routes AS (
        FROM raw_routes UNION ALL BY NAME
        SELECT route_id, deleted_at, coalesce(updated_at, created_at, TIMESTAMP '2026-05-18 09:00:00') AS version_ts,
            9223372036854775807 AS load_seq
        FROM routes
    )
    FROM {catalog_totals}
) AS later USING (object_name)
