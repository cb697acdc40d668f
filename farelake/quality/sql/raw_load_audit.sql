WITH stored AS (
    SELECT 'raw_boarding_records' AS table_name, id, load_seq,
        coalesce(updated_at, created_at, '-infinity'::TIMESTAMP) AS version
    FROM raw_boarding_records
    UNION ALL SELECT 'raw_payment_transactions', id, load_seq, version_ts FROM raw_payment_transactions
    UNION ALL SELECT 'raw_trips', id, load_seq, version_ts FROM raw_trips
    UNION ALL SELECT 'raw_routes', route_id, load_seq, version_ts FROM raw_routes
    UNION ALL SELECT 'raw_buses', id, load_seq, version_ts FROM raw_buses
),
compared AS (
    SELECT *, (
        SELECT max(version) FROM stored AS earlier
        WHERE earlier.table_name = this.table_name AND earlier.id = this.id AND earlier.load_seq < this.load_seq
    ) AS held
    FROM stored AS this
)
SELECT table_name, load_seq, count(*) AS row_count, count(*) - count(DISTINCT id) AS repeated_rows,
    count(DISTINCT id) FILTER (held IS NULL) AS new_keys,
    count(DISTINCT id) FILTER (version > held) AS newer_versions,
    count(DISTINCT id) FILTER (version = held) AS same_versions,
    count(DISTINCT id) FILTER (version < held) AS older_versions
FROM compared GROUP BY ALL
