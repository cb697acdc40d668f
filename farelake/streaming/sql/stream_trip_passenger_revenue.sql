SELECT * FROM {trip_passenger_revenue_summary}
