SELECT DISTINCT * FROM raw_boarding_records
