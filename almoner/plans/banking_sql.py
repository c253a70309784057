"""DuckDB reference queries for the expected output of the jobs in :mod:`almoner.plans.banking`."""

from __future__ import annotations

import string

from almoner.plans.shared_sql import (
    ATTRIBUTES_CTE,
    IBAN_PATTERN,
    IS_DIRECT_DEBIT,
    PAYMENT_REFERENCE_PATTERN,
    parse_amount_sql,
    regexp_extract_sql,
    parse_timestamp_sql,
    number,
    split_part_sql,
    recode_sql,
)

_BIC_PATTERN = r"\b([A-Z]{6}[A-Z0-9]{2})\b"
_AFTER_BIC_PATTERN = r"\b[A-Z]{6}[A-Z0-9]{2} (.*)\z"

FEED_CTE = rf"""mutations AS (
    SELECT DISTINCT ON (mutation_id) *, mutatieregels.cmutatielistregel AS entries,
           regexp_replace(omschrijving, ' NONREF\z', '') AS description,
           {parse_timestamp_sql("datum")} AS booking_date,
           {regexp_extract_sql("description", IBAN_PATTERN)} AS party_iban,
           {regexp_extract_sql("description", _BIC_PATTERN)} AS party_bic,
           CAST({regexp_extract_sql("description", PAYMENT_REFERENCE_PATTERN)} AS BIGINT) AS quoted_id,
           trim(regexp_replace(
               {regexp_extract_sql("description", _AFTER_BIC_PATTERN)}, '{PAYMENT_REFERENCE_PATTERN}\z', ''), ' ') AS name
    FROM bank_mutations
),
numbered AS (
    SELECT *, CAST(unnest(if(len(entries) > 0, range(1, len(entries) + 1), [0])) AS INT) AS line_no
    FROM mutations
),
lines AS (
    SELECT *, entries[line_no].tegenrekeningcode AS purpose,
           entries[line_no].bedraginvoer AS bedraginvoer,
           {parse_amount_sql("bedraginvoer")} AS entered,
           if(soort = 'GeldUitgegeven', -entered, entered) AS amount,
           CASE WHEN purpose <> '' AND purpose NOT LIKE '8%' THEN 'not_income'
                WHEN regexp_matches(omschrijving, 'TOTAAL [0-9]* POSTEN') THEN 'batch_total'
           END AS ignore_reason
    FROM numbered
),
labelled AS (SELECT *, {recode_sql("account", "purpose")} AS label FROM lines),
typed AS (
    SELECT *, {number(recode_sql("financial_type", "label"))} AS financial_type_id FROM labelled
)"""

# DuckDB's levenshtein counts bytes, so first map non-ASCII characters to unused ASCII capitals.
_MATCHES_CTE = rf"""name_pairs AS (
    SELECT *, array_to_string(
               list_distinct(regexp_extract_all(payer || known, '[^\x00-\x7f]')), '') AS accents
    FROM (SELECT DISTINCT lower(name) AS payer FROM mutations WHERE name <> '')
    JOIN (SELECT id, contact_type, lower(trim(display_name, ' ')) AS known FROM crm_contacts)
      ON string_split(payer, ' ')[-1] = string_split(known, ' ')[-1]
),
scores AS (
    SELECT payer, id, contact_type,
           1 - levenshtein(translate(payer, coalesce(accents, ''), '{string.ascii_uppercase}'),
                           translate(known, coalesce(accents, ''), '{string.ascii_uppercase}'))
               / greatest(length(payer), length(known)) AS score
    FROM name_pairs
),
best AS (
    FROM scores WHERE contact_type IS DISTINCT FROM 'Household' AND score >= 0.85
    QUALIFY score = max(score) OVER (PARTITION BY payer)
),
decided AS (
    SELECT t.*, coalesce(c.id, n.id) AS matched_id,
           CASE WHEN ignore_reason IS NOT NULL THEN 'ignored'
                WHEN matched_id IS NOT NULL THEN 'created' ELSE 'review' END AS outcome
    FROM typed t
    LEFT JOIN crm_contacts c ON c.id = quoted_id AND contact_type IS DISTINCT FROM 'Household'
    LEFT JOIN (SELECT payer, min(id) AS id FROM best GROUP BY payer HAVING count(*) = 1) n
      ON n.payer = lower(t.name)
),
candidates AS (
    SELECT mutation_id, 1 AS rank, id AS contact_id, CAST(1 AS DOUBLE) AS score,
           'reference' AS method
    FROM mutations JOIN crm_contacts ON id = quoted_id
    UNION ALL
    SELECT mutation_id,
           CAST(row_number() OVER (PARTITION BY mutation_id ORDER BY score DESC, id) AS INT)
               AS rank,
           id, score, 'name'
    FROM (FROM mutations ANTI JOIN crm_contacts ON id = quoted_id)
    JOIN scores ON payer = lower(name) AND score >= 0.4
    QUALIFY rank <= 10
)"""

BANK_TRANSACTIONS_SQL = f"""
WITH {FEED_CTE}
SELECT mutation_id, line_no, amount, purpose, booking_date, booking_date AS value_date,
       description, party_iban, party_bic, quoted_id AS contact_id, name,
       5 AS payment_instrument_id
FROM lines
"""

CLASSIFIED_LINES_SQL = f"""
WITH {FEED_CTE}
SELECT mutation_id, line_no, purpose, ignore_reason,
       if(ignore_reason IS NULL, label, NULL) AS label,
       if(ignore_reason IS NULL, financial_type_id, NULL) AS financial_type_id
FROM typed
"""

LINE_OUTCOMES_SQL = f"""
WITH {FEED_CTE}, {_MATCHES_CTE}
SELECT mutation_id, line_no, outcome, if(outcome = 'created', matched_id, NULL) AS contact_id,
       if(outcome = 'created', financial_type_id, NULL) AS financial_type_id
FROM decided
"""

CREATED_CONTRIBUTIONS_SQL = f"""
WITH {FEED_CTE}, {_MATCHES_CTE}
SELECT mutation_id, line_no, matched_id AS contact_id, amount,
       CAST(booking_date AS DATE) AS receive_date, financial_type_id, 5 AS payment_instrument_id
FROM decided WHERE outcome = 'created'
"""

ENRICHED_CONTRIBUTIONS_SQL = f"""
WITH {FEED_CTE}, {_MATCHES_CTE}
SELECT mutation_id, line_no, matched_id AS contact_id, amount,
       CAST(booking_date AS DATE) AS receive_date, financial_type_id, 5 AS payment_instrument_id,
       campaign_id,
       (SELECT first(name_id ORDER BY account_id) FROM bank_account_names
        WHERE translate(iban, '{string.ascii_lowercase} ', '{string.ascii_uppercase}') = party_iban
       ) AS custom_14
FROM decided LEFT JOIN (SELECT DISTINCT * FROM mutation_campaigns) USING (mutation_id)
WHERE outcome = 'created'
"""

MATCH_CANDIDATES_SQL = f"WITH {FEED_CTE}, {_MATCHES_CTE} SELECT * FROM candidates"

REVIEW_QUEUE_SQL = f"""
WITH {FEED_CTE}, {_MATCHES_CTE},
queue AS (
    SELECT mutation_id, line_no, coalesce(financial_type_id, 1) AS financial_type_id
    FROM decided WHERE outcome = 'review'
)
SELECT mutation_id, line_no, rank + 2 AS position, 'contact' AS suggestion, contact_id,
       score AS probability, financial_type_id
FROM queue JOIN candidates USING (mutation_id)
UNION ALL SELECT mutation_id, line_no, 1, 'manual', NULL, 0.5, financial_type_id FROM queue
UNION ALL SELECT mutation_id, line_no, 2, 'ignore', NULL, 0.1, NULL FROM queue
"""

IBAN_MATCHES_SQL = f"""
WITH {FEED_CTE}, {ATTRIBUTES_CTE},
accounts AS (
    SELECT contact_id AS owner_id, upper({split_part_sql("sleutelwrd", " ", 1)}) AS party_iban
    FROM attributes
    WHERE generiek = 0 AND kind = 'IB' AND volgnummer BETWEEN 1 AND 5
      AND contact_id BETWEEN 35 AND 100000000
)
SELECT mutation_id, party_iban, count(DISTINCT owner_id) AS owner_count,
       if(owner_count = 1, min(owner_id), NULL) AS contact_id,
       CASE WHEN party_iban IS NULL THEN 'no_iban' WHEN owner_count = 0 THEN 'unknown'
            WHEN owner_count = 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM mutations LEFT JOIN accounts USING (party_iban)
GROUP BY mutation_id, party_iban
"""

FEED_LEDGER_MATCHES_SQL = f"""
WITH {FEED_CTE}
SELECT mutation_id, line_no, CAST(booking_date AS DATE) AS feed_date, amount,
       count(*) AS match_count, min(boekdatum) AS ledger_date
FROM lines JOIN postings
  ON banknummer = party_iban AND rekening = purpose AND bedrag = amount
 AND boekdatum - CAST(booking_date AS DATE) BETWEEN 0 AND 3
WHERE soort = 'GeldOntvangen' AND deb_cred = 'C'
GROUP BY ALL
"""

BATCH_TOTALS_SQL = f"""
WITH {FEED_CTE},
totals AS (
    SELECT mutation_id, CAST(booking_date AS DATE) AS day,
           CAST({regexp_extract_sql("omschrijving", "TOTAAL ([0-9]{1,9}) POSTEN")} AS BIGINT)
               AS stated_count,
           CAST(sum(entered) AS DECIMAL(28, 2)) AS amount
    FROM lines WHERE stated_count IS NOT NULL GROUP BY ALL
),
batches AS (
    SELECT document, sum(bedrag) AS booked, max(boekdatum) AS last_day, count(*) AS ledger_count
    FROM postings WHERE {IS_DIRECT_DEBIT} AND document <> '' GROUP BY document
)
SELECT mutation_id, stated_count, amount, document, ledger_count,
       CASE WHEN document IS NULL THEN 'not_found' WHEN ledger_count = stated_count THEN 'agrees'
            ELSE 'count_differs' END AS status
FROM totals LEFT JOIN batches ON booked = amount AND day - last_day BETWEEN 0 AND 3
QUALIFY row_number() OVER (PARTITION BY mutation_id ORDER BY document) = 1
"""
