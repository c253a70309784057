"""DuckDB queries for the SQL-expressible columns of two reports in :mod:`almoner.llm.queries`."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_COUNTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([words[n:n + 4] FOR n IN range(1, len(words) - 3)]) AS phrase
    FROM texts
),
repeated AS (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n_covered
    FROM repeated, range(5) AS shifts(shift) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

DOCUMENT_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size,
       CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM documents
"""
