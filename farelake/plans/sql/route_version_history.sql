SELECT route_id, version_ts AS valid_from, lead(version_ts) OVER timeline AS valid_to,
    (row_number() OVER timeline)::INTEGER AS version_no, valid_to IS NULL AS is_current,
    deleted_at IS NOT NULL AS is_deleted, route_code, name, status, fare_amount, max_fare, price_km
FROM (SELECT DISTINCT ON (route_id, version_ts) * FROM raw_routes ORDER BY route_id, version_ts, load_seq DESC)
WINDOW timeline AS (PARTITION BY route_id ORDER BY version_ts)
