SELECT trip_id, count(*) AS passenger_count,
    min(onboarded_at) AS first_boarding_time, max(onboarded_at) AS last_boarding_time
FROM {rides} GROUP BY ALL
