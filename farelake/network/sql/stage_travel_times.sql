WITH RECURSIVE edges AS (
    SELECT a, b, count(*) AS n, list_sort(list(micros))[(n + 1) // 2] AS cost
    FROM {stage_moves} WHERE micros > 0 GROUP BY a, b
),
origin AS (SELECT a FROM edges GROUP BY a ORDER BY sum(n) DESC, a LIMIT 1),
best(stage_id, total) USING KEY (stage_id) AS (
    SELECT a, 0::BIGINT FROM origin
    UNION ALL
    SELECT b, min(best.total + cost)
    FROM best JOIN edges ON a = best.stage_id LEFT JOIN recurring.best AS known ON known.stage_id = b
    WHERE known.total IS NULL OR best.total + cost < known.total
    GROUP BY b
)
SELECT stage_id, (SELECT a FROM origin) AS origin_stage_id, total / 1e6 AS travel_seconds FROM best
