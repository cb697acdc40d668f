WITH slots AS (
    SELECT route_id, isodow(timezone('Africa/Kampala', timezone('UTC', onboarded_at)))::INTEGER AS local_weekday,
        hour(timezone('Africa/Kampala', timezone('UTC', onboarded_at)))::INTEGER AS local_hour,
        count(*) AS boardings, count(DISTINCT nullif(user_id, {zero_uuid})) AS riders
    FROM {rides} LEFT JOIN {current_trips} AS trip ON trip.id = trip_id
    WHERE onboarded_at IS NOT NULL GROUP BY ALL
)
SELECT *, boardings / sum(boardings) OVER (PARTITION BY route_id) AS route_share FROM slots
