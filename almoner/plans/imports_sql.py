"""DuckDB reference queries for the jobs in :mod:`almoner.plans.imports`."""

from __future__ import annotations

from almoner.plans.contacts_sql import HOUSEHOLDS_CTE, IS_OWN_EMAIL
from almoner.plans.shared_sql import ATTRIBUTES_CTE, CONTACTS_CTE, has_any_code_sql

SHARED_ADDRESSES_SQL = f"""
WITH {CONTACTS_CTE}, {HOUSEHOLDS_CTE}
SELECT m.contact_id, m.address_owner_id, if({has_any_code_sql("OPA")}, '', street_line) AS street_line,
       if({has_any_code_sql("OPA")}, '', pos) AS postcode, if({has_any_code_sql("OPA")}, '', pla) AS city
FROM households m JOIN heads h ON h.contact_id = m.address_owner_id
"""

CONTACT_EMAILS_SQL = f"""
WITH {CONTACTS_CTE}, {ATTRIBUTES_CTE},
slots AS (
    SELECT contact_id, volgnummer, string_split(min(sleutelwrd), ',') AS items
    FROM attributes JOIN contacts USING (contact_id)
    WHERE generiek = 0 AND kind = 'EA' AND volgnummer BETWEEN 1 AND 6 AND {IS_OWN_EMAIL}
    GROUP BY contact_id, volgnummer
),
items AS (SELECT *, unnest(items) AS email, generate_subscripts(items, 1) AS place FROM slots)
SELECT contact_id,
       CAST(row_number() OVER (PARTITION BY contact_id ORDER BY volgnummer, place) AS INT)
           AS position,
       email
FROM items WHERE email <> ''
"""

CONTACT_CODES_SQL = f"""
WITH {CONTACTS_CTE},
starts AS (SELECT contact_id, cod, unnest(range(1, length(cod) + 1, 3)) AS start FROM contacts)
SELECT DISTINCT contact_id, upper(rtrim(substr(cod, start, 3), ' ')) AS code
FROM starts WHERE code <> ''
"""
