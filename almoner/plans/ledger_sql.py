"""DuckDB reference queries for the jobs in :mod:`almoner.plans.ledger`."""

from __future__ import annotations

from almoner.plans.shared_sql import (
    CONTACT_NUMBER,
    CONSOLIDATED_ACCOUNT,
    GIFTS_CTE,
    parse_amount_sql,
    normalize_text_sql,
    money_total_sql,
    number,
    recode_sql,
)
from almoner.schemas import CONTRIBUTIONS, TEXT

# Regexes on the description that include or exclude a purchase-journal posting as income.
_DONATION_INCLUDE_PATTERN = (
    r"teveel|corr\.|coll\.|corri|ontv\.|erug|voetjes|gift bri|overgem\.|onvoldoende|acceptgiro"
    "|dubbele|machtiging|groep 2x"
)
_DONATION_EXCLUDE_PATTERN = r"tbv|t\.b\.v\.|saldo ontv\. giften|l voor e"

_INCOME_CTE = f"""income AS (
    SELECT *, CASE
        WHEN dagboek IS NULL THEN 'no_journal'
        WHEN {normalize_text_sql("dagboek")} = 'memo' THEN 'memo'
        WHEN {normalize_text_sql("dagboek")} = 'kas' AND coalesce({normalize_text_sql("deb_cred")}, 'd') = 'd'
            THEN 'cash_debit'
        WHEN {normalize_text_sql("dagboek")} <> 'inkoop' THEN NULL
        WHEN regexp_matches(lower(omschrijv), '{_DONATION_EXCLUDE_PATTERN}') THEN 'denied_phrase'
        WHEN regexp_matches(lower(omschrijv), '{_DONATION_INCLUDE_PATTERN}') THEN NULL
        ELSE 'no_allowed_phrase' END AS reason
    FROM postings WHERE rekening LIKE '8%'
)"""

_DONATIONS_CTE = f"""donations AS (
    SELECT *, boekdatum AS receive_date, omschrijv AS note,
           CASE WHEN dagboek = 'POSTBK' AND betaalwyze = 'P' AND bankcode LIKE 'G01010%'
                    THEN 'SEPA DD One-off Transaction'
                WHEN dagboek IN ('POSTBK', 'ABN-AM', 'INKOOP') THEN 'Bank'
                WHEN dagboek = 'KAS' THEN 'Kas'
                ELSE dagboek END AS payment_instrument,
           if(deb_cred = 'D' AND regexp_full_match(currency, '[A-Z]{{3}}'), -bedrag, bedrag)
               AS total_amount,
           CASE relatienr WHEN '0000001' THEN 2 WHEN '' THEN 1 ELSE {CONTACT_NUMBER} END
               AS contribution_contact_id,
           coalesce({recode_sql("account", CONSOLIDATED_ACCOUNT)}, {CONSOLIDATED_ACCOUNT}) AS financial_type
    FROM income WHERE reason IS NULL
)"""

_EXPORTED_COLUMNS = ", ".join(
    (
        f"replace({field.name}, ',', ';') AS {field.name}"
        if field.dataType == TEXT
        else field.name
    )
    for field in CONTRIBUTIONS
)

CONTRIBUTIONS_SQL = (
    f"WITH {_INCOME_CTE}, {_DONATIONS_CTE} SELECT {_EXPORTED_COLUMNS} FROM donations"
)

FINANCIAL_TYPES_SQL = f"""
WITH known AS (
    SELECT {number("new_value")} AS id, old_value AS name
    FROM recodes WHERE map_name = 'financial_type'
),
missing AS (SELECT financial_type AS name FROM ({CONTRIBUTIONS_SQL}) EXCEPT SELECT name FROM known)
SELECT id, name, false AS added FROM known
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM known) + row_number() OVER (ORDER BY name), name, true
FROM missing
"""

EXCLUDED_POSTINGS_SQL = f"""
WITH {_INCOME_CTE}
SELECT document, doc_regel, dagboek, boekdatum, rekening, bedrag, omschrijv, reason
FROM income WHERE reason IS NOT NULL
"""

EXPORT_RECONCILIATION_SQL = f"""
WITH {_INCOME_CTE}, {_DONATIONS_CTE},
tagged AS (
    SELECT boekdatum, 'exported' AS tag, total_amount FROM donations
    UNION ALL SELECT boekdatum, 'ledger', NULL FROM postings
    UNION ALL SELECT boekdatum, 'income', NULL FROM income
    UNION ALL SELECT boekdatum, 'excluded', NULL FROM income WHERE reason IS NOT NULL
)
SELECT CAST(coalesce(year(boekdatum), 0) AS INT) AS year,
       count(*) FILTER (tag = 'ledger') AS ledger_rows,
       count(*) FILTER (tag = 'income') AS income_rows,
       count(*) FILTER (tag = 'exported') AS exported_rows,
       count(*) FILTER (tag = 'excluded') AS excluded_rows,
       {money_total_sql("sum(total_amount)")} AS exported_amount
FROM tagged GROUP BY ALL
"""

DOCUMENT_TOTALS_SQL = f"""
SELECT document, count(*) AS line_count,
       {money_total_sql("sum(bedrag) FILTER (deb_cred = 'D')")} AS debit_sum,
       {money_total_sql("sum(bedrag) FILTER (deb_cred = 'C')")} AS credit_sum,
       max({parse_amount_sql("tot_deb")}) AS stated_debit, max({parse_amount_sql("tot_cre")}) AS stated_credit,
       CASE WHEN stated_debit IS NULL OR stated_credit IS NULL THEN 'no_control'
            WHEN stated_debit = debit_sum AND stated_credit = credit_sum THEN 'balanced'
            ELSE 'differs' END AS status
FROM postings WHERE document <> '' GROUP BY document
"""

DOUBLE_BOOKINGS_SQL = f"""
WITH {GIFTS_CTE}
SELECT contact_id, boekdatum AS gift_date, rekening AS account, bedrag AS amount,
       count(*) AS gift_count, count(DISTINCT [document, doc_regel]) AS entry_count,
       if(entry_count = 1, 'copied', 'entered_again') AS kind,
       {money_total_sql("sum(bedrag) - bedrag")} AS excess_amount
FROM gifts GROUP BY contact_id, boekdatum, rekening, bedrag HAVING count(*) > 1
"""
