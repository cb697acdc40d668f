SELECT id AS trip_id, bus_id, lag(id) OVER timeline AS previous_trip_id,
    start_mileage - lag(end_mileage) OVER timeline AS gap_km, end_mileage - start_mileage AS odometer_km,
    coalesce(odometer_km < 0 OR gap_km < 0, false) AS runs_backwards
FROM {current_trips}
WHERE bus_id <> {zero_uuid} AND departure_time IS NOT NULL AND isfinite(start_mileage) AND isfinite(end_mileage)
WINDOW timeline AS (PARTITION BY bus_id ORDER BY departure_time, id)
