SELECT * FROM {current_trips}
