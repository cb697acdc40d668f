WITH verdicts AS (
    SELECT id, CASE
        WHEN greatest(created_at, updated_at) IS NULL THEN 'no_timestamp'
        WHEN greatest(created_at, updated_at) <= TIMESTAMP '2026-03-22' THEN 'skipped'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN amount < 0 THEN 'negative_amount'
        WHEN NOT regexp_full_match(currency, '[A-Z]{3}') THEN 'bad_currency'
        WHEN updated_at < created_at THEN 'updated_before_created'
        ELSE 'loaded'
    END AS verdict, verdict NOT IN ('loaded', 'skipped') AS bad
    FROM payment_transactions
)
SELECT id, if(bad, 'quarantined', verdict) AS outcome, if(bad, verdict, NULL) AS reason FROM verdicts
