WITH uses AS (
    SELECT p.pass_id, r.id, nullif(r.user_id, {zero_uuid}) AS user_id, r.onboarded_at, r.alighted_at
    FROM {rides} AS r JOIN {collected_payments} AS p ON r.payment_txn_id = p.id
    WHERE p.pass_id <> {zero_uuid} AND r.onboarded_at IS NOT NULL
),
judged AS (
    SELECT *, EXISTS (
        FROM uses AS earlier
        WHERE earlier.pass_id = ride.pass_id
            AND (earlier.onboarded_at, earlier.id) < (ride.onboarded_at, ride.id)
            AND earlier.alighted_at > ride.onboarded_at
    ) AS overlapping
    FROM uses AS ride
)
SELECT pass_id, count(*) AS rides, count(DISTINCT user_id) AS accounts,
    count(*) FILTER (overlapping) AS overlapping_rides, max(onboarded_at) FILTER (overlapping) AS last_overlap_at
FROM judged GROUP BY pass_id HAVING overlapping_rides > 0
