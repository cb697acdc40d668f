SELECT onboard_stage_id, time_bucket(INTERVAL 15 MINUTE, onboarded_at) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end, count(DISTINCT id) AS tap_ons
FROM raw_boarding_records
WHERE lower(trim(status, ' ')) IN ('onboarded', 'alighted')
    AND trip_id IS NOT NULL AND onboard_stage_id <> {zero_uuid} AND onboarded_at IS NOT NULL
GROUP BY onboard_stage_id, window_start
