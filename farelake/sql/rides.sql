SELECT * FROM {current_boarding_records}
WHERE trip_id IS NOT NULL AND lower(trim(status, ' ')) IN ('onboarded', 'alighted')
