SELECT * EXCLUDE (per_route, route_id, route_code, route_name) FROM {operations_totals} WHERE NOT per_route
