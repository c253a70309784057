"""DuckDB reference queries for the jobs in :mod:`almoner.plans.contacts`."""

from __future__ import annotations

from almoner.plans.shared_sql import (
    ATTRIBUTES_CTE,
    CONTACTS_CTE,
    EDITOR_ID,
    MODIFIED_DATE,
    STREET_LINE,
    normalize_text_sql,
    has_any_code_sql,
    split_part_sql,
    recode_sql,
)

_IS_HEAD = (
    f"{has_any_code_sql('SYM', 'SY1', 'SSE', 'SYE')} AND NOT {has_any_code_sql('SYH')}"
)
_IS_MEMBER = f"{has_any_code_sql('SYH')} AND NOT {has_any_code_sql('OPA')}"
_IS_COUNCIL = f"{has_any_code_sql('KOR')} AND NOT {has_any_code_sql('KDI', 'WAKORD')}"
_HAS_SECRETARIAT = has_any_code_sql(
    "K05", "K08", "K09", "K12", "K13", "K14", "K15", "K22"
)
_PHONE_NUMBER = f"ltrim({split_part_sql('sleutelwrd', ' ' * 9, 2)}, ' ')"
_PACKED_NAME = "concat_ws('/', tit, na2, hisn, na1)"
_WHOLE_PACKED_NAME = "tit || '/' || na2 || '/' || hisn || '/' || na1"

IS_OWN_EMAIL = f"""({normalize_text_sql("informatie")} IN ('', '///', {normalize_text_sql(_PACKED_NAME)})
    OR {normalize_text_sql(split_part_sql("informatie", "/", 2))} = {normalize_text_sql("voornaam")})"""

FOREIGN_CHANNELS_CTE = f"""foreign_channels AS (
    SELECT *, contact_id AS parent_id,
           (SELECT max(contact_id) FROM contacts) + row_number() OVER (
               ORDER BY contact_id, kind, volgnummer NULLS FIRST, sleutelwrd NULLS FIRST, informatie
           ) AS new_id
    FROM attributes JOIN contacts USING (contact_id)
    WHERE generiek = 0 AND (kind = 'EA' OR kind = 'TN' AND {normalize_text_sql("codebalk")} = 'mob')
      AND {normalize_text_sql("informatie")} NOT IN ('', '///', {normalize_text_sql(_PACKED_NAME)})
      AND {normalize_text_sql(split_part_sql("informatie", "/", 2))} <> {normalize_text_sql("voornaam")}
)"""

HOUSEHOLDS_CTE = f"""homes AS (SELECT *, {STREET_LINE} AS street_line FROM contacts),
heads AS (FROM homes WHERE {_IS_HEAD} AND {normalize_text_sql("voornaam")} <> 'geensyhhoofdadres'),
households AS (
    SELECT m.contact_id, min(h.contact_id) AS address_owner_id, count(h.contact_id) AS head_count
    FROM (FROM homes WHERE {_IS_MEMBER}) m
    LEFT JOIN (FROM heads WHERE trim(pos || street_line, ' ') <> '') h
      ON {normalize_text_sql("m.pos")} = {normalize_text_sql("h.pos")}
     AND {normalize_text_sql("m.street_line")} = {normalize_text_sql("h.street_line")}
    GROUP BY ALL
)"""

BANK_SLOTS_CTE = f"""bank_slots AS (
    SELECT contact_id, volgnummer AS slot,
           {split_part_sql("sleutelwrd", " ", 1)} AS iban, {split_part_sql("sleutelwrd", " ", 18)} AS bic,
           rtrim({split_part_sql("informatie", ";", 1)}, ' ') AS holder,
           {split_part_sql("informatie", ";", 2)} AS bank_city
    FROM attributes
    WHERE generiek = 0 AND kind = 'IB' AND volgnummer BETWEEN 1 AND 5 AND sleutelwrd IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY contact_id, volgnummer ORDER BY sleutelwrd, informatie NULLS LAST) = 1
)"""

BASE_CONTACTS_SQL = f"""
WITH {CONTACTS_CTE}
SELECT contact_id, contact_id AS external_id, 'legacy' AS origin, tav AS attention,
       inforegel AS info_line, cod AS codes, bdat AS created_date,
       {MODIFIED_DATE} AS modified_date, {EDITOR_ID} AS modified_by
FROM contacts
"""

CONTACT_COUNTRIES_SQL = f"""
WITH {CONTACTS_CTE},
entries AS (
    SELECT contact_id,
           (SELECT min(omschrijv) FROM code_book
            WHERE tabelnr = '002' AND {normalize_text_sql("waarde")} = {normalize_text_sql("lan")}) AS entry
    FROM contacts
),
book_names AS (SELECT contact_id, {split_part_sql("entry", "  ", 1)} AS book_name FROM entries)
SELECT *, coalesce({recode_sql("country", "book_name")}, book_name) AS country FROM book_names
"""

STREET_ADDRESSES_SQL = f"""
WITH {CONTACTS_CTE}
SELECT contact_id, {STREET_LINE} AS street_line, ad1 AS street, huisnr AS house_number,
       pos AS postcode, pla AS city
FROM contacts WHERE NOT {has_any_code_sql("OPA")}
UNION ALL
SELECT contact_id, '', '', '', '', '' FROM contacts WHERE {has_any_code_sql("OPA")}
"""

CONTACT_NAMES_SQL = f"""
WITH {CONTACTS_CTE},
unmarked AS (
    SELECT *, if({normalize_text_sql("voornaam")} = 'geensyhhoofdadres', '', voornaam) AS given,
           trim(coalesce(given, ''), ' ') = '' AND NOT contains(na2, '.')
               AND rtrim(na2, ' ') NOT IN ('', '---') AS is_misplaced
    FROM contacts
),
repaired AS (
    SELECT *, if(is_misplaced, na2, given) AS first_name,
           if(is_misplaced, na2[1] || '.', na2) AS initials,
           CASE {normalize_text_sql("tit")}
               WHEN 'stg.' THEN 'Stichting' WHEN 'red.' THEN 'Redactie'
               WHEN 'ver.' THEN 'Vereniging' WHEN 'diaconie' THEN '' WHEN 'diakonie' THEN ''
               WHEN 'dhr./mw.' THEN 'Dhr./Mw.' WHEN 'dhr./mw' THEN 'Dhr./Mw.'
               ELSE tit END AS title
    FROM unmarked
)
SELECT contact_id, if({has_any_code_sql("TGN")}, 'org', 'person') AS type, title, initials, hisn AS particle,
       if({has_any_code_sql("TGN")},
          coalesce(array_to_string(
              [part FOR part IN [title, initials, hisn, na1] IF trim(part, ' ') <> ''], ' '), ''),
          na1)
       || CASE WHEN {has_any_code_sql("KDI")} THEN ' (diaconie)'
               WHEN {_IS_COUNCIL} AND {_HAS_SECRETARIAT} THEN ' (secretariaat)'
               WHEN {_IS_COUNCIL} THEN ' (scriba)'
               ELSE '' END AS last_name,
       first_name
FROM repaired
"""

CONTACT_SEGMENTS_SQL = f"""
WITH {CONTACTS_CTE}
SELECT 'household_head' AS segment, contact_id FROM contacts WHERE {_IS_HEAD}
UNION ALL SELECT 'household_member', contact_id FROM contacts WHERE {_IS_MEMBER}
UNION ALL SELECT 'organisation', contact_id FROM contacts WHERE {has_any_code_sql("TGN")}
UNION ALL SELECT 'diaconie', contact_id FROM contacts WHERE {has_any_code_sql("KDI")}
UNION ALL SELECT 'secretariaat', contact_id FROM contacts WHERE {_IS_COUNCIL} AND {_HAS_SECRETARIAT}
UNION ALL SELECT 'scriba', contact_id FROM contacts WHERE {_IS_COUNCIL} AND NOT {_HAS_SECRETARIAT}
UNION ALL SELECT 'no_mail', contact_id FROM contacts WHERE {has_any_code_sql("OPA")}
"""

CONTACT_CHANNELS_SQL = f"""
WITH {ATTRIBUTES_CTE}
SELECT contact_id, kind, volgnummer AS slot, sleutelwrd AS raw_value,
       {split_part_sql("informatie", "/", 1)} AS title, {split_part_sql("informatie", "/", 2)} AS first_name,
       {split_part_sql("informatie", "/", 3)} AS particle, {split_part_sql("informatie", "/", 4)} AS last_name,
       if(kind = 'EA', '', {_PHONE_NUMBER}) AS phone_number
FROM attributes
WHERE generiek = 0 AND kind IN ('TN', 'EA') AND contact_id BETWEEN 35 AND 100000000
"""

PHONE_SLOTS_SQL = f"""
WITH {CONTACTS_CTE}, {ATTRIBUTES_CTE},
slots AS (
    SELECT contact_id, volgnummer, min({_PHONE_NUMBER}) AS phone
    FROM attributes JOIN contacts USING (contact_id)
    WHERE generiek = 0 AND kind = 'TN' AND volgnummer BETWEEN 1 AND 6 AND sleutelwrd IS NOT NULL
      AND {normalize_text_sql("codebalk")} <> 'fax'
      AND ({normalize_text_sql("codebalk")} = 'tel'
           OR {normalize_text_sql("informatie")} IN ('', '///', {normalize_text_sql(_WHOLE_PACKED_NAME)})
           OR {normalize_text_sql(split_part_sql("informatie", "/", 2))} = {normalize_text_sql("voornaam")})
    GROUP BY ALL
),
lists AS (SELECT contact_id, list(phone ORDER BY volgnummer) AS phones FROM slots GROUP BY ALL)
SELECT contact_id, {", ".join(f"coalesce(phones[{n}], '') AS phone_{n}" for n in range(1, 7))}
FROM contacts LEFT JOIN lists USING (contact_id)
"""

_BANK_COLUMNS = ", ".join(
    f"min({field}) FILTER (slot = {slot}) AS {field}_{slot}"
    for slot in range(1, 6)
    for field in ("iban", "bic", "holder", "bank_city")
)

BANK_SLOTS_SQL = f"""
WITH {CONTACTS_CTE}, {ATTRIBUTES_CTE}, {BANK_SLOTS_CTE}
SELECT contact_id, {_BANK_COLUMNS}
FROM contacts LEFT JOIN bank_slots USING (contact_id)
GROUP BY contact_id
"""

HOUSEHOLD_HEADS_SQL = f"""
WITH {CONTACTS_CTE}, {HOUSEHOLDS_CTE}
SELECT *, 'legacy extra' AS origin FROM households
"""

EXTRA_CONTACTS_SQL = f"""
WITH {CONTACTS_CTE}, {ATTRIBUTES_CTE}, {FOREIGN_CHANNELS_CTE},
people AS (
    SELECT *, {split_part_sql("informatie", "/", 1)} AS title, {split_part_sql("informatie", "/", 4)} AS surname
    FROM foreign_channels
)
SELECT new_id AS contact_id, parent_id, kind, title, {split_part_sql("informatie", "/", 2)} AS first_name,
       if({normalize_text_sql("surname")} = '', hisn, {split_part_sql("informatie", "/", 3)}) AS particle,
       CASE WHEN {normalize_text_sql("surname")} <> '' THEN surname
            WHEN {normalize_text_sql("title")} = 'mw.' THEN na1
            ELSE {split_part_sql("na1", "-", 1)} END AS last_name,
       sleutelwrd AS raw_value, cod || 'AGP' AS codes
FROM people
"""
