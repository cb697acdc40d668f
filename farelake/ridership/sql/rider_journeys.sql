WITH flagged AS (
    SELECT *, if(alighted_at >= onboarded_at, alighted_at, onboarded_at) AS ride_end,
        coalesce(onboarded_at > lag(ride_end) OVER timeline + INTERVAL 2700 SECOND, true) AS starts
    FROM {rides} WHERE user_id <> {zero_uuid} AND onboarded_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY onboarded_at, id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY onboarded_at, id) AS journey_no
    FROM flagged
)
SELECT user_id, journey_no, count(*) AS legs, min(onboarded_at) AS started_at,
    last(ride_end ORDER BY onboarded_at, id) AS ended_at,
    first(onboard_stage_id ORDER BY onboarded_at, id) AS origin_stage_id,
    last(alight_stage_id ORDER BY onboarded_at, id) AS destination_stage_id
FROM numbered GROUP BY ALL
