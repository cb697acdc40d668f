SELECT * FROM {current_trips}
WHERE lower(trim(status, ' ')) = 'completed' AND arrival_time > departure_time
