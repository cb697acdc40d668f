WITH raw_boarding_records AS {boarding_records_after_load}
SELECT * EXCLUDE (load_seq) FROM {current_boarding_records}
