WITH judged AS (
    SELECT t.route_id, CASE
        WHEN fare_amount IS NULL THEN 'none' WHEN amount < fare_amount THEN 'below'
        WHEN amount > max_fare THEN 'above' ELSE 'within'
    END AS verdict
    FROM (SELECT * FROM {rides} QUALIFY count(*) OVER (PARTITION BY payment_txn_id) = 1) AS r
    JOIN {collected_payments} AS p ON p.id = r.payment_txn_id
    JOIN {current_trips} AS t ON t.id = r.trip_id
    LEFT JOIN {route_version_history} AS tariff ON tariff.route_id = t.route_id
        AND valid_from <= onboarded_at AND onboarded_at < coalesce(valid_to, 'infinity')
    WHERE amount IS NOT NULL AND onboarded_at IS NOT NULL
        AND nullif(pass_id, {zero_uuid}) IS NULL AND coalesce(currency, 'UGX') = 'UGX'
)
SELECT route_id, count(*) AS fares,
    count(*) FILTER (verdict = 'none') AS no_tariff, count(*) FILTER (verdict = 'below') AS below_fare,
    count(*) FILTER (verdict = 'above') AS above_max, count(*) FILTER (verdict = 'within') AS within_tariff
FROM judged GROUP BY route_id
