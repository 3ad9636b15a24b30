"""DuckDB reference queries for the corpus job results that can be expressed exactly in SQL."""

URL_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule,
    coalesce(verdict, 'allow') AS verdict
FROM located AS page
LEFT JOIN rules
    ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split
LEFT JOIN covered USING (doc_id)
"""
