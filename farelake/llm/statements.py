"""DuckDB reference implementations of the corpus queries that SQL can express. Used only for comparison in tests."""

URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
urls AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule,
    coalesce(verdict, if(
        regexp_matches(host, '(^|[.-])(ads|adult|bets|betting|casino|pills|poker|porn|spam|warez|xxx)($|[.-])'),
        'block', 'allow')) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER running || ' ' || lead(word, 2) OVER running AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW running AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_dup_lines <= len(lines) / 2 AND n_symbols <= 0.03 * word_chars
        AND len(regexp_extract_all(body, '[A-Z]')) <= 0.4 * word_chars
        AND len(regexp_extract_all(body, '[0-9]')) <= 0.4 * word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM split LEFT JOIN repeats USING (doc_id)
"""
