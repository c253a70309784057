"""DuckDB reference queries for the jobs in :mod:`almoner.plans.crm`."""

from __future__ import annotations

from almoner.plans.contacts_sql import BANK_SLOTS_CTE, FOREIGN_CHANNELS_CTE
from almoner.plans.shared_sql import (
    ATTRIBUTES_CTE,
    CONTACT_TYPE,
    CONTACTS_CTE,
    DISPLAY_NAME,
    EDITOR_ID,
    MODIFIED_DATE,
    NOTE_OWNER,
    UNKNOWN_DATE_LITERAL,
    number,
)

_CONTACT_DATES_CTE = f"""{CONTACTS_CTE}, {ATTRIBUTES_CTE}, {FOREIGN_CHANNELS_CTE},
dated AS (
    SELECT contact_id AS id, opc, bdat AS created, {MODIFIED_DATE} AS modified FROM contacts
    UNION ALL SELECT new_id, opc, bdat, mutd FROM foreign_channels
)"""

MIGRATED_CONTACTS_SQL = f"""
WITH {CONTACTS_CTE}, {ATTRIBUTES_CTE}, {FOREIGN_CHANNELS_CTE},
loaded AS (
    SELECT id, contact_type, 'kept' AS source
    FROM crm_contacts WHERE id NOT BETWEEN 35 AND 100000000
    UNION ALL SELECT contact_id, {CONTACT_TYPE}, 'legacy' FROM contacts
    UNION ALL SELECT new_id, {CONTACT_TYPE}, 'extra' FROM foreign_channels
),
editors AS (SELECT DISTINCT {number("new_value")} AS id FROM recodes WHERE map_name = 'editor')
SELECT * FROM loaded
UNION ALL
SELECT id, 'Individual', 'editor' FROM editors ANTI JOIN loaded USING (id) WHERE id IS NOT NULL
"""

BACKFILLED_CONTACTS_SQL = f"""
WITH {CONTACTS_CTE}
SELECT id, contact_type, display_name, false AS added FROM crm_contacts
UNION ALL
SELECT contact_id, {CONTACT_TYPE}, {DISPLAY_NAME}, true
FROM contacts WHERE contact_id NOT IN (SELECT id FROM crm_contacts)
"""

CONTACT_DATES_SQL = f"""
WITH {_CONTACT_DATES_CTE},
dates AS (FROM dated WHERE created <> {UNKNOWN_DATE_LITERAL} AND modified <> {UNKNOWN_DATE_LITERAL})
SELECT id, contact_type, display_name, created_date, modified_date, 'kept' AS action
FROM crm_contacts ANTI JOIN dates USING (id)
UNION ALL
SELECT id, contact_type, display_name, created, modified, 'updated'
FROM crm_contacts JOIN dates USING (id)
UNION ALL
SELECT id, NULL, NULL, created, modified, 'inserted' FROM dates ANTI JOIN crm_contacts USING (id)
"""

CHANGE_LOG_SQL = f"""
WITH {_CONTACT_DATES_CTE},
notes AS (
    SELECT *, {NOTE_OWNER} AS owner_id, {number("bestnummer")} AS file_no
    FROM note_headers WHERE owner_id IN (SELECT id FROM crm_contacts)
),
changes AS (
    SELECT id AS contact_id, id AS subject, opc, created AS day FROM dated WHERE day <> {UNKNOWN_DATE_LITERAL}
    UNION ALL SELECT id, id, opc, modified FROM dated WHERE modified <> {UNKNOWN_DATE_LITERAL}
    UNION ALL SELECT owner_id, file_no, opc, bdat FROM notes
    UNION ALL SELECT owner_id, file_no, opc, mutd FROM notes WHERE mutd <> {UNKNOWN_DATE_LITERAL}
)
SELECT entity_table, entity_id, data, modified_id, modified_date
FROM crm_log WHERE NOT (entity_table = 'crm_contact' AND entity_id BETWEEN 35 AND 100000000)
UNION ALL
SELECT 'crm_contact', contact_id, 'crm_contact,' || subject, {EDITOR_ID}, day FROM changes
"""

BANK_ACCOUNTS_SQL = f"""
WITH {CONTACTS_CTE}, {ATTRIBUTES_CTE}, {BANK_SLOTS_CTE}
SELECT contact_id * 10 + slot AS id, contact_id, bdat AS created_date,
       {MODIFIED_DATE} AS modified_date, '{{}}' AS data_raw,
       if(bic = '', '{{}}', CAST(json_object('BIC', bic) AS VARCHAR)) AS data_parsed,
       iban AS reference, 872 AS reference_type_id
FROM contacts JOIN bank_slots USING (contact_id)
WHERE iban <> ''
"""

PRIMARY_PHONES_SQL = """
SELECT id, contact_id, phone, phone_type_id, if(phone_type_id = 1, 1, is_primary) AS is_primary
FROM crm_phones
"""
