WITH activity AS (
    SELECT user_id, date_trunc('week', onboarded_at)::DATE AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM {rides} WHERE user_id <> {zero_uuid} AND onboarded_at IS NOT NULL
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT user_id) AS active_riders, cohort_size, active_riders / cohort_size AS retention
FROM activity JOIN sizes USING (cohort_week) GROUP BY cohort_week, monday, cohort_size
