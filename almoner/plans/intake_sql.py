"""DuckDB reference query for :func:`almoner.plans.intake.load_legacy_snapshot`."""

from __future__ import annotations

from almoner.plans.shared_sql import number

SNAPSHOT_COUNTS_SQL = f"""
WITH keys AS (
    SELECT 'relations' AS table_name, relatienr AS key_text FROM relations
    UNION ALL SELECT 'relation_attributes', relatienr FROM relation_attributes
    UNION ALL SELECT 'note_headers', bestnummer FROM note_headers
    UNION ALL SELECT 'agreements', relatienr FROM agreements
    UNION ALL SELECT 'postings', relatienr FROM postings
)
SELECT table_name,
       CASE WHEN key_text IS NULL THEN 'null_key'
            WHEN table_name = 'postings' AND key_text = '' THEN 'loaded'
            WHEN trim(key_text, ' ') = '' THEN 'empty_key'
            WHEN {number("key_text")} IS NULL THEN 'malformed_key' ELSE 'loaded' END AS status,
       count(*) AS row_count, count(DISTINCT {number("key_text")}) AS key_count
FROM keys GROUP BY ALL
"""
