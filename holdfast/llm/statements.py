"""DuckDB reference queries that define expected report output, independent of the implementation.

The queries read views named after the source tables and assume that ids are unique in each view.
"""

from __future__ import annotations

from holdfast.llm.quality_rules import STOP_WORDS

QUALITY_REPORT_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^ \t-\r]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM twins) GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS lettered,
        len([w FOR w IN words IF list_contains({sorted(STOP_WORDS)}, lower(w))]) AS stops,
        len([l FOR l IN lines IF regexp_matches(l, '^[ \t-\r]*[-*•‣◦▪][ \t-\r]')]) AS bullets,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t-\r]*$')]) AS ellipses,
        concat_ws(',',
            if(n_words < 50, 'length', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
            if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(10 * lettered < 7 * n_words, 'letter_words', NULL),
            if(25 * stops < n_words, 'stop_words', NULL),
            if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
            if(10 * bullets > 9 * len(lines), 'bullet_lines', NULL),
            if(10 * ellipses > 3 * len(lines), 'ellipsis_lines', NULL)) AS failed_rules
    FROM parts LEFT JOIN repeats USING (doc_id)
)
SELECT * EXCLUDE (lettered, stops, bullets, ellipses), failed_rules = '' AS kept FROM judged
"""

REPEATED_PASSAGE_REPORT_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
), strings AS (
    SELECT doc_id, place, bytes[place + 1 : place + 50] AS fifty
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes)) AS place FROM texts)
), starts AS (
    SELECT doc_id, place, hex(fifty[1:1]) AS byte,
        octet_length(fifty) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY fifty) AS repeats
    FROM strings
), marked AS (
    SELECT *, bool_or(repeats) OVER (w ROWS 49 PRECEDING) AS removed,
        bool_or(repeats) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM starts WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id, n_bytes
"""

ARCHIVE_REPORT_SQL = """
WITH payloads AS (
    SELECT page_id, encode(coalesce(html, '')) AS payload,
        unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, octet_length(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || five)::INT + 1]
        FOR five IN regexp_extract_all(bits, '.....')
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""
