"""DuckDB reference queries for the expected output of the jobs in :mod:`almoner.plans.audits`."""

from __future__ import annotations

from almoner.plans.ledger_sql import CONTRIBUTIONS_SQL
from almoner.plans.shared_sql import (
    ATTRIBUTES_CTE,
    CONTACT_NUMBER,
    CONTACT_TYPE,
    CONTACTS_CTE,
    DISPLAY_NAME,
    EDITOR_CODE,
    CONSOLIDATED_ACCOUNT,
    IS_ACTIVE_AGREEMENT,
    NOTE_OWNER,
    UNKNOWN_DATE_LITERAL,
    normalize_text_sql,
    money_total_sql,
    split_part_sql,
)
from almoner.schemas import DATE, TABLES, TEXT

CONTACT_KEY_ISSUES_SQL = f"""
WITH keys AS (
    SELECT {CONTACT_NUMBER} AS number,
           CASE WHEN number IS NOT NULL THEN CAST(number AS VARCHAR)
                WHEN trim(coalesce(relatienr, ''), ' ') = '' THEN '' ELSE relatienr END AS key_text,
           relations AS version
    FROM relations
),
problems AS (
    SELECT key_text,
           CASE WHEN key_text = '' THEN 'missing' WHEN number IS NULL THEN 'malformed'
                WHEN number NOT BETWEEN 35 AND 100000000 THEN 'out_of_range'
                WHEN count(*) > 1 THEN 'repeated'
                WHEN key_text IN (SELECT new_value FROM recodes WHERE map_name = 'editor')
                    THEN 'editor_clash' END AS problem,
           count(*) AS row_count, count(DISTINCT version) AS version_count
    FROM keys GROUP BY key_text, number
)
SELECT * FROM problems WHERE problem IS NOT NULL
"""

REJECTED_RELATIONS_SQL = f"""
SELECT *, CASE WHEN relatienr IS NULL THEN 'null_key'
               WHEN trim(relatienr, ' ') = '' THEN 'empty_key'
               WHEN {CONTACT_NUMBER} IS NULL THEN 'malformed_key'
               ELSE 'repeated_key' END AS reason
FROM relations
QUALIFY {CONTACT_NUMBER} IS NULL OR count(*) OVER (PARTITION BY {CONTACT_NUMBER}) > 1
"""

ORPHAN_REFERENCES_SQL = f"""
WITH pointers AS (
    SELECT 'relation_attributes' AS source_table, {CONTACT_NUMBER} AS contact_id
    FROM relation_attributes
    UNION ALL SELECT 'agreements', {CONTACT_NUMBER} FROM agreements
    UNION ALL SELECT 'postings', {CONTACT_NUMBER} FROM postings
    UNION ALL SELECT 'note_headers', {NOTE_OWNER} FROM note_headers
)
SELECT source_table, contact_id, count(*) AS row_count
FROM pointers ANTI JOIN (SELECT {CONTACT_NUMBER} AS contact_id FROM relations) USING (contact_id)
WHERE contact_id IS NOT NULL GROUP BY ALL
"""

UNMAPPED_VALUES_SQL = f"""
WITH used(source_table, map_name, value) AS (
    SELECT 'relations', 'editor', {EDITOR_CODE} FROM relations
    UNION ALL SELECT 'relations', 'country', upper(rtrim(lan, ' ')) FROM relations
    UNION ALL SELECT 'note_headers', 'editor', {EDITOR_CODE} FROM note_headers
    UNION ALL SELECT 'agreements', 'account', p01n FROM agreements WHERE {IS_ACTIVE_AGREEMENT}
    UNION ALL SELECT 'postings', 'account', {CONSOLIDATED_ACCOUNT} FROM postings WHERE rekening LIKE '8%'
),
known(map_name, value) AS (
    SELECT map_name, old_value FROM recodes WHERE map_name <> 'country'
    UNION ALL
    SELECT 'country', upper(rtrim(waarde, ' '))
    FROM code_book WHERE tabelnr = '002' AND omschrijv IS NOT NULL
)
SELECT *, count(*) AS row_count
FROM used ANTI JOIN known USING (map_name, value) GROUP BY ALL
"""

UNLOADABLE_CONTRIBUTIONS_SQL = f"""
WITH {CONTACTS_CTE}
SELECT contribution_contact_id AS contact_id, count(*) AS contribution_count,
       {money_total_sql("sum(total_amount)")} AS total_amount
FROM ({CONTRIBUTIONS_SQL})
ANTI JOIN contacts c ON c.contact_id = contribution_contact_id
ANTI JOIN (FROM crm_contacts WHERE id NOT BETWEEN 35 AND 100000000) ON id = contribution_contact_id
GROUP BY contribution_contact_id
"""

LOST_ATTRIBUTES_SQL = f"""
WITH {CONTACTS_CTE}, {ATTRIBUTES_CTE},
flawed AS (
    SELECT kind, a.contact_id, volgnummer, CASE
        WHEN c.contact_id IS NULL THEN 'no_contact'
        WHEN generiek IS DISTINCT FROM 0 THEN 'generic'
        WHEN kind = 'TN' AND {normalize_text_sql("codebalk")} = 'fax' THEN 'fax'
        WHEN coalesce(volgnummer, 0) NOT BETWEEN 1 AND if(kind = 'IB', 5, 6) THEN 'bad_slot'
        WHEN sleutelwrd IS NULL THEN 'no_value' END AS flaw
    FROM attributes a LEFT JOIN contacts c ON c.contact_id = a.contact_id
    WHERE kind IN ('TN', 'EA', 'IB')
),
fates AS (
    SELECT kind, row_number() OVER (PARTITION BY contact_id, kind, volgnummer, flaw) AS place,
           coalesce(flaw, if(place = 1, 'eligible', 'slot_taken')) AS fate
    FROM flawed
)
SELECT kind, fate, count(*) AS row_count FROM fates GROUP BY ALL
"""

CODE_STRADDLES_SQL = f"""
WITH {CONTACTS_CTE},
tests AS (
    SELECT contact_id, upper(cod) AS packed,
           [substr(upper(cod), start, 3) FOR start IN range(1, length(upper(cod)) + 1, 3)] AS held,
           unnest(['SYM', 'SY1', 'SSE', 'SYE', 'SYH', 'OPA', 'TGN', 'KDI', 'KOR',
                   'K05', 'K08', 'K09', 'K12', 'K13', 'K14', 'K15', 'K22']) AS code
    FROM contacts
)
SELECT contact_id, code, CAST(instr(packed, code) AS INT) AS position,
       held[(position + 2) // 3] || held[(position + 2) // 3 + 1] AS pieces
FROM tests WHERE contains(packed, code) AND NOT list_contains(held, code)
"""


def _build_profile_sql(table: str, column: str, is_text: bool) -> str:
    is_empty = (
        f"trim({column}, ' ') = ''" if is_text else f"{column} = {UNKNOWN_DATE_LITERAL}"
    )
    max_length = f"max(length({column}))" if is_text else "NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(*) FILTER ({is_empty}) AS empty_count,
       count(DISTINCT {column}) AS distinct_count, CAST({max_length} AS INT) AS max_length
FROM {table}
"""


COLUMN_PROFILES_SQL = "UNION ALL".join(
    _build_profile_sql(table, field.name, field.dataType == TEXT)
    for table in ("relations", "postings")
    for field in TABLES[table]
    if field.dataType in (TEXT, DATE)
)

CONTACT_DIFFERENCES_SQL = f"""
WITH {CONTACTS_CTE},
legacy AS (
    SELECT contact_id AS id, {CONTACT_TYPE} AS legacy_type, {DISPLAY_NAME} AS legacy_name
    FROM contacts
),
compared AS (
    SELECT *, legacy.id IS NULL AS lacks_legacy, crm.id IS NULL AS lacks_crm,
           legacy_type IS DISTINCT FROM contact_type AS other_type,
           lower(legacy_name) IS DISTINCT FROM lower(trim(display_name, ' ')) AS other_name
    FROM legacy FULL JOIN (FROM crm_contacts WHERE id BETWEEN 35 AND 100000000) crm USING (id)
)
SELECT id,
       CASE WHEN lacks_crm THEN 'legacy_only' WHEN lacks_legacy THEN 'crm_only'
            WHEN other_type AND other_name THEN 'type_and_name'
            WHEN other_type THEN 'type' WHEN other_name THEN 'name' END AS difference,
       legacy_type, contact_type AS crm_type, legacy_name, display_name AS crm_name
FROM compared WHERE difference IS NOT NULL
"""

IBAN_CHECKS_SQL = f"""
WITH {ATTRIBUTES_CTE},
ibans AS (
    SELECT contact_id, volgnummer AS slot,
           translate(coalesce({split_part_sql("sleutelwrd", " ", 1)}, ''),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS iban,
           [instr('123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', letter)
            FOR letter IN string_split('0' || iban[5:] || iban[:4], '')] AS worth
    FROM attributes WHERE kind = 'IB'
)
SELECT contact_id, slot, iban, CASE
    WHEN iban = '' THEN 'empty'
    WHEN NOT regexp_full_match(iban, '[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}}') THEN 'malformed'
    WHEN list_reduce(worth, lambda rest, n: (rest * if(n < 10, 10, 100) + n) % 97) <> 1
        THEN 'bad_checksum'
    WHEN length(iban) > 18 THEN 'valid_long' ELSE 'valid' END AS status
FROM ibans
"""

SHARED_ACCOUNTS_SQL = f"""
WITH {ATTRIBUTES_CTE},
accounts AS (
    SELECT upper({split_part_sql("sleutelwrd", " ", 1)}) AS iban,
           count(DISTINCT contact_id) AS contact_count,
           min(contact_id) AS lowest_contact_id, max(contact_id) AS highest_contact_id,
           count(DISTINCT nullif(lower(trim({split_part_sql("informatie", ";", 1)}, ' ')), ''))
               AS holder_count
    FROM attributes WHERE kind = 'IB' AND contact_id IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM agreements
           WHERE {IS_ACTIVE_AGREEMENT} AND upper(trim(banknummer, ' ')) = iban) AS mandate_count
FROM accounts WHERE iban <> '' AND contact_count > 1
"""
