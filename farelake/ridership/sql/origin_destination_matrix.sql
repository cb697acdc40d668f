SELECT onboard_stage_id, alight_stage_id, count(*) AS rides,
    avg(date_diff('microsecond', onboarded_at, alighted_at) / 1e6) FILTER (alighted_at > onboarded_at)
        AS mean_ride_seconds,
    coalesce(sum(alighting_distance - boarding_distance) FILTER (
        isfinite(alighting_distance) AND isfinite(boarding_distance) AND alighting_distance > boarding_distance
    ), 0) AS passenger_km
FROM {rides} WHERE onboard_stage_id <> {zero_uuid} AND alight_stage_id <> {zero_uuid} GROUP BY ALL
