WITH contenders AS (
    SELECT * EXCLUDE (load_seq), false AS from_batch FROM {current_trips}
    UNION ALL SELECT *, true FROM {extract_trips}
)
SELECT * EXCLUDE (from_batch), CASE count(*) OVER (PARTITION BY id)
    WHEN 1 THEN if(from_batch, 'inserted', 'untouched')
    ELSE if(from_batch, 'replaced', 'stale')
END AS action
FROM contenders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version_ts DESC, from_batch DESC) = 1
