WITH source AS (
    SELECT 'boarding_records' AS table_name, id, to_json(record) AS document FROM boarding_records AS record
    UNION ALL SELECT 'payment_transactions', id, to_json(record)
    FROM (SELECT * REPLACE (amount::VARCHAR AS amount) FROM payment_transactions) AS record
    UNION ALL SELECT 'trips', id, to_json(record) FROM trips AS record
),
compared AS (
    SELECT table_name, id, source.id IS NULL AS only_raw, raw.id IS NULL AS only_source, [
        name FOR name IN json_keys(source.document)
        IF json_extract(source.document, name) <> json_extract(raw.document, name)
            AND NOT list_has_all(
                ['0.0', '-0.0'], [json_extract(source.document, name), json_extract(raw.document, name)]::VARCHAR[]
            )
    ] AS changed
    FROM source FULL JOIN {current_documents} AS raw USING (table_name, id)
)
SELECT table_name, id AS record_id,
    CASE WHEN only_source THEN 'missing_in_raw' WHEN only_raw THEN 'missing_in_source' ELSE 'differs' END AS state,
    if(state = 'differs', array_to_string(changed, ','), NULL) AS changed_columns
FROM compared WHERE only_source OR only_raw OR len(changed) > 0
