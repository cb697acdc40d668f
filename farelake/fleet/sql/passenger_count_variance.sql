SELECT franchise_id, conductor_id, count(*) AS trip_count,
    sum(total_passengers_carried)::BIGINT AS reported_passengers,
    sum(calculated_passenger_count)::BIGINT AS calculated_passengers,
    count(*) FILTER (gap > 0) AS trips_over, count(*) FILTER (gap < 0) AS trips_under, avg(abs(gap)) AS mean_abs_gap
FROM (SELECT *, total_passengers_carried - calculated_passenger_count AS gap FROM {trip_facts})
WHERE trip_status = 'completed' AND gap IS NOT NULL GROUP BY ALL
