"""DuckDB reference SQL for the parts of the corpus queries expressible in SQL. The tests compare results against it."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TEXT_MEASURES = rf"""
    WITH texts AS (
        SELECT doc_id, body, {_WORDS_SQL.format("body")} AS words,
            [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    triples AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)"""

# Expected URL filter verdicts for pages without aliases.
VERDICTS_BY_OWN_RULE = f"""
    WITH rules (verdict, domain, prefix) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
            ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
    parts AS (
        SELECT page_id, coalesce({_LOWER_ASCII_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")}, '') AS host,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

SECRET_COUNTS = r"""
    SELECT doc_id,
        len([value FOR value IN regexp_extract_all(body,
            '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2)
            IF length(value) >= 8]) AS n_assign,
        len([value FOR value IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(value) >= 16]) AS n_access,
        len([value FOR value IN regexp_extract_all(body, '[0-9a-f]+') IF length(value) >= 32]) AS n_hex
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)"""
