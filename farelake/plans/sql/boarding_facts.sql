WITH paid AS (
    SELECT id, lower(trim(coalesce(status, ''), ' ')) AS payment_status, coalesce(currency, 'UGX') AS currency,
        upper(trim(coalesce(payment_method, 'unknown'), ' ')) AS payment_method,
        CASE WHEN pass_id <> {zero_uuid} THEN 'pass' WHEN ticket_id <> {zero_uuid} THEN 'ticket' ELSE 'wallet' END
            AS revenue_type,
        if(payment_status = 'successful', amount::DECIMAL(28, 2) * 100, 0)::BIGINT AS cents
    FROM {current_payment_transactions}
)
SELECT ride.id AS boarding_id, trip_id, payment_txn_id, onboarded_at, onboard_stage_id, alight_stage_id,
    trip_date, trip.franchise_id, route_id, bus_id, direction, route_code, route_name, plate_number,
    payment_status, currency, payment_method, revenue_type,
    (coalesce(
        cents // count(*) OVER sharing + if(ride.id = min(ride.id) OVER sharing, cents % count(*) OVER sharing, 0), 0
    )::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS allocated_revenue
FROM {rides} AS ride
LEFT JOIN {trip_context} AS trip USING (trip_id)
LEFT JOIN {route_context} USING (route_id)
LEFT JOIN {current_buses} AS bus ON bus.id = bus_id
LEFT JOIN paid ON paid.id = payment_txn_id
WINDOW sharing AS (PARTITION BY payment_txn_id)
