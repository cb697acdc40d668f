WITH names AS (
    SELECT 'boarding_records' AS table_name, column_name FROM (DESCRIBE raw_boarding_records)
    UNION ALL SELECT 'payment_transactions', column_name FROM (DESCRIBE raw_payment_transactions)
    UNION ALL SELECT 'trips', column_name FROM (DESCRIBE raw_trips)
),
cells AS (
    SELECT table_name, column_name, json_extract(document, column_name)::VARCHAR AS json
    FROM names LEFT JOIN {current_documents} USING (table_name) WHERE column_name <> 'load_seq'
)
SELECT 'raw_' || table_name AS table_name, column_name, count(json) AS row_count,
    count(*) FILTER (json = 'null') AS null_count,
    count(*) FILTER (regexp_full_match(json, '" *"')) AS blank_count,
    count(*) FILTER (json = '"' || {zero_uuid} || '"') AS zero_uuid_count,
    count(DISTINCT if(json = '-0.0', '0.0', json)) FILTER (json <> 'null') AS distinct_count
FROM cells GROUP BY ALL
