WITH RECURSIVE cells AS (
    SELECT onboard_stage_id AS a, alight_stage_id AS b, count(*) AS observed,
        sum(observed) OVER (PARTITION BY a) AS a_total, sum(observed) OVER (PARTITION BY b) AS b_total
    FROM {rides} GROUP BY a, b
),
fitted AS (
    SELECT *, 0 AS step, observed::DOUBLE AS estimate FROM cells WHERE a <> {zero_uuid} AND b <> {zero_uuid}
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, estimate * a_total / sum(estimate) OVER (PARTITION BY a) AS estimate)
    FROM (SELECT * REPLACE (estimate * b_total / sum(estimate) OVER (PARTITION BY b) AS estimate) FROM fitted)
    WHERE step < 10
)
SELECT a AS onboard_stage_id, b AS alight_stage_id, observed AS observed_rides, estimate AS estimated_rides
FROM fitted WHERE step = 10
