SELECT trip_id, trip_date, trip.franchise_id, route_id, bus_id, plate_number, fleet_number, capacity,
    calculated_passenger_count, linked_trip_revenue,
    if(capacity > 0, calculated_passenger_count / capacity, NULL) AS load_factor
FROM {trip_facts} AS trip LEFT JOIN {current_buses} AS bus ON bus.id = trip.bus_id
