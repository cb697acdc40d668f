WITH changes AS (
    SELECT user_id, lag(route_id) OVER timeline AS from_route_id, route_id AS to_route_id,
        date_diff('microsecond', lag(alighted_at) OVER timeline, onboarded_at) / 1e6 AS waited
    FROM {rides} AS ride LEFT JOIN {current_trips} AS trip ON trip.id = trip_id
    WHERE user_id <> {zero_uuid} AND onboarded_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY onboarded_at, ride.id)
),
accounts AS (
    SELECT user_id, max(trips) > 20 OR sum(taken) > greatest(50, 0.05 * sum(sum(taken)) OVER ()) AS shared
    FROM (
        SELECT user_id, count(*) AS taken, count(DISTINCT trip_id) AS trips FROM {rides}
        WHERE user_id <> {zero_uuid} AND onboarded_at IS NOT NULL GROUP BY user_id, onboarded_at::DATE
    )
    GROUP BY user_id
)
SELECT from_route_id, to_route_id, count(*) FILTER (NOT shared) AS transfers,
    count(DISTINCT user_id) FILTER (NOT shared) AS riders, avg(waited) FILTER (NOT shared) AS mean_wait_seconds,
    count(*) FILTER (shared) AS shared_account_transfers
FROM changes JOIN accounts USING (user_id)
WHERE waited BETWEEN 0 AND 2700 AND from_route_id <> to_route_id
    AND {zero_uuid} NOT IN (from_route_id, to_route_id)
GROUP BY ALL
