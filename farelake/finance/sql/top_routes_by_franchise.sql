WITH weeks AS (
    SELECT date_trunc('week', trip_date)::DATE AS week_start, franchise_id, route_id, route_code,
        count(*) AS total_trips, sum(calculated_passenger_count)::BIGINT AS total_passengers,
        sum(linked_trip_revenue)::DECIMAL(28, 2) AS linked_trip_revenue
    FROM {trip_facts} WHERE route_id IS NOT NULL GROUP BY ALL
)
SELECT week_start, franchise_id, (row_number() OVER best_first)::INTEGER AS route_rank,
    * EXCLUDE (week_start, franchise_id)
FROM weeks
WINDOW best_first AS (
    PARTITION BY week_start, franchise_id ORDER BY linked_trip_revenue DESC, total_passengers DESC, route_id
)
QUALIFY route_rank <= 5
