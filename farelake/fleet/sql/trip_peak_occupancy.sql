WITH stays AS (
    SELECT trip_id, onboarded_at, coalesce(alighted_at, 'infinity') AS left_at
    FROM {rides} WHERE left_at > onboarded_at
),
peaks AS (
    SELECT trip_id, count(*) AS peak_passengers, peak_time
    FROM (SELECT DISTINCT trip_id, onboarded_at AS peak_time FROM stays) JOIN stays USING (trip_id)
    WHERE onboarded_at <= peak_time AND peak_time < left_at
    GROUP BY trip_id, peak_time
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY peak_passengers DESC, peak_time) = 1
)
SELECT peaks.*, capacity, if(capacity > 0, peak_passengers > capacity, NULL) AS over_capacity
FROM peaks
LEFT JOIN {current_trips} AS trip ON trip.id = peaks.trip_id
LEFT JOIN {current_buses} AS bus ON bus.id = trip.bus_id
