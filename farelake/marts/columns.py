"""Column lists for the wide marts. Dashboards depend on the column order."""

ROUTE_CONTEXT_COLUMNS = [
    "route_join_id",
    "route_id",
    "route_code",
    "route_name",
    "start_stage_name",
    "end_stage_name",
    "distance_km",
    "fare_amount",
    "max_fare",
    "price_km",
    "city_id",
    "destination_city_id",
    "number_of_stages",
    "route_status",
    "deployment_type",
    "franchise_id",
]

TRIP_CONTEXT_COLUMNS = [
    "trip_id",
    "bus_id",
    "route_id",
    "driver_id",
    "conductor_id",
    "departure_time",
    "arrival_time",
    "trip_date",
    "trip_status",
    "recorded_passenger_count",
    "total_passengers_carried",
    "start_mileage",
    "end_mileage",
    "distance_covered",
    "direction",
    "billing_method",
    "franchise_id",
    "created_at",
    "updated_at",
    "version_ts",
]

TRIP_OPERATIONS_COLUMNS = [
    "trip_id",
    "trip_date",
    "route_id",
    "bus_id",
    "driver_id",
    "conductor_id",
    "franchise_id",
    "departure_time",
    "arrival_time",
    "trip_status",
    "direction",
    "billing_method",
    "recorded_passenger_count",
    "total_passengers_carried",
    "calculated_passenger_count",
    "first_boarding_time",
    "last_boarding_time",
    "successful_payment_transactions",
    "linked_trip_revenue",
    "start_mileage",
    "end_mileage",
    "distance_covered",
]

ROUTE_ENRICHED_COLUMNS = [
    "trip_id",
    "trip_date",
    "franchise_id",
    "route_id",
    "route_code",
    "route_name",
    "start_stage_name",
    "end_stage_name",
    "bus_id",
    "driver_id",
    "conductor_id",
    "departure_time",
    "arrival_time",
    "trip_status",
    "direction",
    "billing_method",
    "recorded_passenger_count",
    "total_passengers_carried",
    "calculated_passenger_count",
    "successful_payment_transactions",
    "linked_trip_revenue",
    "start_mileage",
    "end_mileage",
    "distance_covered",
]

ROUTE_DAY_KEYS = ["trip_date", "franchise_id", "route_id"]

ROUTE_PERFORMANCE_COLUMNS = [
    *ROUTE_DAY_KEYS,
    "route_code",
    "route_name",
    "total_trips",
    "completed_trips",
    "in_progress_trips",
    "total_passengers",
    "linked_trip_revenue",
    "avg_passengers_per_trip",
]
