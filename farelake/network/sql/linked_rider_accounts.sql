WITH RECURSIVE links AS (SELECT unnest([rider, payer]) AS a, unnest([payer, rider]) AS b FROM {account_links}),
reached(user_id, label) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT b, label FROM reached JOIN links ON a = user_id WHERE label < b
)
SELECT user_id, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM reached GROUP BY user_id
