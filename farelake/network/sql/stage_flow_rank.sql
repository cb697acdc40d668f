WITH RECURSIVE edges AS (
    SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS share FROM {stage_moves} GROUP BY a, b
),
stages AS (SELECT stage_id, count(*) OVER () AS n FROM (SELECT DISTINCT unnest([a, b]) AS stage_id FROM edges)),
ranks(step, stage_id, score) AS (
    SELECT 0, stage_id, 1 / n FROM stages
    UNION ALL
    SELECT step + 1, stage_id, 0.15::DOUBLE / n + 0.85::DOUBLE * (
        coalesce(received, 0) + sum(if(stage_id IN (SELECT a FROM edges), 0, score)) OVER () / n
    )
    FROM ranks JOIN stages USING (stage_id)
    LEFT JOIN (
        SELECT b AS stage_id, sum(score * share) AS received FROM ranks JOIN edges ON a = ranks.stage_id GROUP BY b
    ) USING (stage_id)
    WHERE step < 20
)
SELECT stage_id, score FROM ranks WHERE step = 20
