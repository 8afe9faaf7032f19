"""DuckDB reference implementations of the text queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from stationml.llm.quality_rules import STOP_WORDS
from stationml.llm.words import WORD_PATTERN

_FOLDED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_FOLDED} AS folded FROM documents)
WINDOW same AS (PARTITION BY folded)
"""

NEAR_COPY_CLASSES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 3, least(len(words), 1))),
        lambda skipped: array_to_string(words[skipped + 1 : skipped + 4], ' ')
    )) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_FOLDED}, '{WORD_PATTERN}') AS words FROM documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.one_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id)
USING (doc_id)
"""

RULE_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, whole, regexp_extract_all(whole, '{WORD_PATTERN}') AS words,
        list_filter(string_split(whole, chr(10)),
            lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (
        SELECT doc_id, place FROM windows WHERE three IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
    ), range(3) AS steps(step)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
        len(list_filter(words,
            lambda word: lower(trim(word, '.,;:!?"''()')) IN {sorted(STOP_WORDS)})) AS n_stop_words,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len(list_filter(lines,
            lambda line: regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]'))) AS n_bullet_lines,
        len(list_filter(lines,
            lambda line: regexp_matches(line, '(\.\.\.|…)[\s\v]*$'))) AS n_ellipsis_lines
    FROM texts LEFT JOIN repeats USING (doc_id)
), verdicts AS (
    SELECT *, list_filter([
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_words' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 2 * n_capitals > word_chars THEN 'capitals' END,
        CASE WHEN 50 * n_stop_words < n_words THEN 'stop_words' END,
        CASE WHEN 10 * n_dup_lines > 4 * n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN 10 * n_ellipsis_lines > 3 * n_lines THEN 'cut_off_lines' END
    ], lambda name: name IS NOT NULL) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    len(failed_rules) = 0 AS kept, failed_rules
FROM verdicts
"""
