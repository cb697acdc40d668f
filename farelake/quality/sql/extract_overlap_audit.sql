WITH changes AS (
    SELECT 'raw_boarding_records' AS table_name, * EXCLUDE (load_seq), min(load_seq) AS first_load
    FROM raw_boarding_records GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'raw_payment_transactions' AS table_name, * EXCLUDE (version_ts, load_seq), min(load_seq) AS first_load
    FROM raw_payment_transactions GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'raw_trips' AS table_name, * EXCLUDE (version_ts, load_seq), min(load_seq) AS first_load
    FROM raw_trips GROUP BY ALL
),
arrivals AS (
    SELECT table_name, created_at, updated_at,
        max(list_max([t FOR t IN [created_at, updated_at] IF t <= TIMESTAMP '2026-05-18 09:00:00'])) OVER (
            PARTITION BY table_name ORDER BY first_load RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS mark
    FROM changes
),
tried AS (
    SELECT *, mark - to_hours(overlap_hours) AS cutoff, coalesce(created_at, updated_at) IS NULL AS undated,
        cutoff IS NULL OR created_at > cutoff OR updated_at > cutoff
            OR (table_name = 'raw_trips' AND cutoff IN (created_at, updated_at)) AS caught
    FROM (SELECT *, unnest([0, 1, 6, 24, 48, 96, 168]) AS overlap_hours FROM arrivals)
)
SELECT table_name, overlap_hours, count(*) AS changes,
    count(*) FILTER (undated OR caught IS NOT TRUE) AS missed_changes,
    count(*) FILTER (undated) AS undated_changes, missed_changes / count(*) AS missed_share
FROM tried GROUP BY table_name, overlap_hours
