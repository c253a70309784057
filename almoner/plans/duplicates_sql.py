"""DuckDB reference queries for the jobs in :mod:`almoner.plans.duplicates`."""

from __future__ import annotations

from almoner.plans.shared_sql import (
    ATTRIBUTES_CTE,
    CONTACT_NUMBER,
    CONTACTS_CTE,
    NOTE_OWNER,
    split_part_sql,
)

_NORMALIZED_CONTACTS_CTE = """squeezed AS (
    SELECT contact_id, translate(lower(coalesce(COLUMNS('^(na2|hisn|na1|pos|huisnr)$'), '')),
                                 ' .-/', '')
    FROM contacts
),
people AS (FROM squeezed WHERE na1 <> '' AND pos <> '' AND huisnr <> '')"""

# DuckDB's levenshtein counts bytes, so non-ASCII characters are first mapped to unused capitals.
DUPLICATE_PAIRS_SQL = rf"""
WITH {CONTACTS_CTE}, {_NORMALIZED_CONTACTS_CTE},
pairs AS (
    SELECT a.contact_id, b.contact_id AS other_id, a.na1 AS one, b.na1 AS other,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
           coalesce(array_to_string(
               list_distinct(regexp_extract_all(one || other, '[^\x00-\x7f]')), ''), '') AS accents
    FROM people a JOIN people b USING (pos, huisnr, na2) WHERE a.contact_id < b.contact_id
)
SELECT contact_id, other_id,
       CAST(levenshtein(translate(one, accents, capitals), translate(other, accents, capitals))
            AS INT) AS distance
FROM pairs WHERE distance <= 2
"""

MERGED_CONTACTS_SQL = f"""
WITH {CONTACTS_CTE}, {_NORMALIZED_CONTACTS_CTE},
merges AS (
    SELECT contact_id,
           min(contact_id) OVER (PARTITION BY na2, hisn, na1, pos, huisnr) AS survivor_id
    FROM people QUALIFY contact_id <> survivor_id
)
SELECT *,
       (SELECT count(*) FROM relation_attributes WHERE {CONTACT_NUMBER} = contact_id)
           AS moved_attributes,
       (SELECT count(*) FROM agreements WHERE {CONTACT_NUMBER} = contact_id) AS moved_agreements,
       (SELECT count(*) FROM postings WHERE {CONTACT_NUMBER} = contact_id) AS moved_postings,
       (SELECT count(*) FROM note_headers WHERE {NOTE_OWNER} = contact_id) AS moved_notes
FROM merges
"""

IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {CONTACTS_CTE}, {ATTRIBUTES_CTE},
held AS (
    SELECT DISTINCT contact_id, kind,
           lower(if(kind = 'IB', {split_part_sql("sleutelwrd", " ", 1)}, trim(sleutelwrd, ' '))) AS value
    FROM attributes JOIN contacts USING (contact_id)
    WHERE generiek = 0 AND kind IN ('IB', 'EA') AND volgnummer BETWEEN 1 AND if(kind = 'IB', 5, 6)
      AND value <> ''
),
linking AS (FROM held QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20),
links AS (
    SELECT a.contact_id AS one, b.contact_id AS other
    FROM linking a JOIN linking b USING (kind, value)
),
reach(contact_id, reached) AS (
    SELECT contact_id, contact_id FROM contacts
    UNION
    SELECT contact_id, other FROM reach JOIN links ON one = reached
)
SELECT contact_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

ADDRESS_CHAINS_SQL = """
WITH RECURSIVE walks(id, reached, seen) AS (
    SELECT id, address_owner_id, [id] FROM crm_contacts WHERE address_owner_id IS NOT NULL
    UNION ALL
    SELECT w.id, c.address_owner_id, list_append(seen, reached)
    FROM walks w JOIN crm_contacts c ON c.id = reached
    WHERE c.address_owner_id IS NOT NULL AND NOT list_contains(seen, reached)
),
ends AS (
    SELECT id, arg_max(reached, len(seen)) AS reached, max(len(seen)) AS links
    FROM walks GROUP BY id
)
SELECT e.id,
       CASE WHEN c.id IS NULL THEN 'dangling' WHEN c.address_owner_id IS NULL THEN 'resolved'
            ELSE 'loop' END AS status,
       if(status = 'resolved', reached, NULL) AS final_owner_id,
       if(status = 'resolved', CAST(links AS INT), NULL) AS hops
FROM ends e LEFT JOIN crm_contacts c ON c.id = reached
"""
