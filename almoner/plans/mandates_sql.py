"""DuckDB reference queries for the jobs in :mod:`almoner.plans.mandates`."""

from __future__ import annotations

from almoner.plans.shared_sql import (
    ATTRIBUTES_CTE,
    CONTACT_NUMBER,
    IS_ACTIVE_AGREEMENT,
    IS_DIRECT_DEBIT,
    UNKNOWN_DATE_LITERAL,
    normalize_text_sql,
    money_total_sql,
    split_part_sql,
    recode_sql,
)

_MANDATES_CTE = f"""mandates AS (
    SELECT *, {CONTACT_NUMBER} AS contact_id, row_number() OVER () AS agreement_no,
           coalesce({recode_sql("account", "p01n")}, {recode_sql("account", "'8100'")}) AS financial_type,
           if(regexp_full_match(vervalper, '[0-9]{{4}}'),
              try_cast('20' || vervalper[:2] || '-' || vervalper[3:] || '-26' AS DATE),
              NULL) AS next_due_date
    FROM agreements WHERE {IS_ACTIVE_AGREEMENT}
)"""

_LEDGER_CTE = f"ledger AS (SELECT *, {CONTACT_NUMBER} AS contact_id FROM postings)"

MANDATES_SQL = f"""
WITH {_MANDATES_CTE}, {_LEDGER_CTE}, {ATTRIBUTES_CTE}
SELECT financial_type, contact_id, p07 AS frequency_interval, p08 AS amount, p04 AS start_date,
       if(tekendatum = {UNKNOWN_DATE_LITERAL}, DATE '2009-11-01', tekendatum) AS signature_date,
       coalesce((
           SELECT right(bankinfo, 16) AS quoted FROM ledger l
           WHERE l.contact_id = m.contact_id AND length(bankinfo) >= 16
             AND substr(right(bankinfo, 16), 2, 4) = m.p01n
           ORDER BY boekdatum NULLS LAST, quoted LIMIT 1), '') AS mandate_id,
       next_due_date, banknummer AS iban,
       (SELECT rtrim({split_part_sql("informatie", ";", 1)}, ' ') FROM attributes a
        WHERE kind = 'IB' AND {normalize_text_sql("sleutelwrd[:18]")} = {normalize_text_sql("m.banknummer")}
          AND trim(m.banknummer, ' ') <> ''
        ORDER BY a.contact_id NULLS LAST, volgnummer NULLS LAST, informatie NULLS LAST
        LIMIT 1) AS account_holder,
       omschrijv AS note
FROM mandates m
"""

COLLECTION_SCHEDULE_SQL = f"""
WITH {_MANDATES_CTE},
months AS (SELECT *, make_date(2018, unnest(range(1, 13)), 26) AS due_date FROM mandates)
SELECT contact_id, due_date,
       CAST(row_number() OVER (PARTITION BY agreement_no ORDER BY due_date) AS INT) AS sequence_no,
       p08 AS amount, banknummer AS iban, financial_type
FROM months
WHERE contact_id IS NOT NULL AND p07 >= 1 AND due_date >= next_due_date
  AND date_diff('month', next_due_date, due_date) % greatest(p07, 1) = 0
"""

PAYMENT_GAPS_SQL = f"""
WITH {_MANDATES_CTE}, {_LEDGER_CTE},
months AS (
    SELECT *,
           CAST(DATE '2010-01-26' + to_months(CAST(unnest(range(96)) AS INT)) AS DATE) AS due_date
    FROM mandates
)
SELECT contact_id, p01n AS account, due_date, count(*) AS agreement_count,
       {money_total_sql("sum(p08)")} AS expected_amount
FROM months m
WHERE contact_id IS NOT NULL AND p01n IS NOT NULL AND p07 >= 1
  AND due_date < next_due_date AND due_date > last_day(p04)
  AND date_diff('month', due_date, next_due_date) % greatest(p07, 1) = 0
  AND NOT EXISTS (
      FROM ledger l
      WHERE {IS_DIRECT_DEBIT} AND l.contact_id = m.contact_id AND rekening = m.p01n
        AND last_day(boekdatum) = last_day(m.due_date))
GROUP BY ALL
"""

DEBIT_REVERSALS_SQL = f"""
WITH {_LEDGER_CTE},
reversals AS (
    SELECT *, row_number() OVER () AS reversal_no FROM ledger WHERE storno = 'J' AND deb_cred = 'D'
)
SELECT r.document, r.doc_regel, r.contact_id, r.boekdatum AS reversal_date, r.bedrag AS amount,
       d.boekdatum AS debit_date, d.document AS debit_document,
       CAST(r.boekdatum - d.boekdatum AS INT) AS days_between
FROM reversals r
LEFT JOIN (FROM ledger WHERE {IS_DIRECT_DEBIT} AND boekdatum > {UNKNOWN_DATE_LITERAL}) d
  ON d.contact_id = r.contact_id AND d.rekening = r.rekening AND d.bedrag = r.bedrag
 AND r.boekdatum - d.boekdatum BETWEEN 0 AND 56
QUALIFY row_number() OVER (
    PARTITION BY reversal_no ORDER BY d.boekdatum DESC, d.document NULLS LAST) = 1
"""
