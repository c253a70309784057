"""DuckDB reference queries for the jobs in :mod:`almoner.plans.giving`."""

from __future__ import annotations

from almoner.plans.shared_sql import (
    ATTRIBUTES_CTE,
    CONTACT_NUMBER,
    CONTACTS_CTE,
    CONSOLIDATED_ACCOUNT,
    GIFTS_CTE,
    IS_ACTIVE_AGREEMENT,
    NOTE_OWNER,
    UNKNOWN_DATE_LITERAL,
    money_total_sql,
    recode_sql,
)

_MOVEMENTS_CTE = f"""movements AS (
    SELECT *, {CONTACT_NUMBER} AS contact_id, if(deb_cred = 'C', bedrag, -bedrag) AS signed
    FROM postings
    WHERE rekening LIKE '8%' AND deb_cred IN ('C', 'D') AND bedrag IS NOT NULL
      AND boekdatum > {UNKNOWN_DATE_LITERAL}
)"""

SECOND_GIFTS_SQL = f"""
WITH {GIFTS_CTE}
SELECT contact_id, lag(boekdatum) OVER history AS first_date, boekdatum AS second_date,
       bedrag AS amount, rekening AS account, CAST(second_date - first_date AS INT) AS days_between
FROM gifts
WINDOW history AS (PARTITION BY contact_id ORDER BY boekdatum, bedrag, rekening)
QUALIFY row_number() OVER history = 2
"""

DONOR_STATEMENTS_SQL = f"""
WITH {CONTACTS_CTE}, {_MOVEMENTS_CTE},
years AS (
    SELECT contact_id, CAST(year(boekdatum) AS INT) AS year, na1 AS last_name,
           count(*) FILTER (deb_cred = 'C') AS gift_count,
           {money_total_sql("sum(bedrag) FILTER (deb_cred = 'C')")} AS given,
           {money_total_sql("sum(bedrag) FILTER (deb_cred = 'D')")} AS returned,
           {money_total_sql("sum(signed)")} AS net
    FROM movements JOIN contacts USING (contact_id) GROUP BY ALL
)
SELECT this.*, previous.net AS previous_net
FROM years this
LEFT JOIN years previous ON previous.contact_id = this.contact_id AND previous.year = this.year - 1
"""

MONTHLY_INCOME_SQL = f"""
WITH {_MOVEMENTS_CTE},
typed AS (
    SELECT coalesce({recode_sql("account", CONSOLIDATED_ACCOUNT)}, {CONSOLIDATED_ACCOUNT}) AS financial_type,
           CAST(date_trunc('month', boekdatum) AS DATE) AS month, signed
    FROM movements
)
SELECT financial_type, month, count(*) AS posting_count, {money_total_sql("sum(signed)")} AS net,
       {money_total_sql("sum(sum(signed)) OVER (PARTITION BY financial_type, year(month) ORDER BY month)")}
           AS year_to_date
FROM typed GROUP BY financial_type, month
"""

HOUSEHOLD_GIVING_SQL = f"""
WITH {GIFTS_CTE},
donors AS (
    SELECT coalesce(head.id, donor.id) AS household_id, contact_id, count(*) AS gifts,
           sum(bedrag) AS given, max(boekdatum) AS latest
    FROM gifts JOIN crm_contacts donor ON donor.id = contact_id
    LEFT JOIN crm_contacts head ON head.id = donor.address_owner_id
    GROUP BY ALL
)
SELECT household_id, count(*) AS donor_count, CAST(sum(gifts) AS BIGINT) AS gift_count,
       {money_total_sql("sum(given)")} AS total_amount, max(latest) AS last_gift_date,
       first(contact_id ORDER BY given DESC, contact_id) AS main_donor_id
FROM donors GROUP BY household_id
"""

TOP_DONORS_SQL = f"""
WITH {GIFTS_CTE},
donors AS (
    SELECT rekening AS account, year, contact_id, {money_total_sql("sum(bedrag)")} AS total_amount
    FROM gifts GROUP BY ALL
)
SELECT account, year,
       CAST(row_number() OVER (
           PARTITION BY account, year ORDER BY total_amount DESC, contact_id) AS INT) AS rank,
       contact_id, total_amount,
       total_amount / sum(total_amount) OVER (PARTITION BY account, year) AS share
FROM donors QUALIFY rank <= 10
"""

RETENTION_COHORTS_SQL = f"""
WITH {GIFTS_CTE},
donors AS (
    SELECT contact_id, min(year) AS cohort_year, list(DISTINCT year) AS years,
           count(*) OVER (PARTITION BY min(year)) AS cohort_size
    FROM gifts GROUP BY contact_id
)
SELECT cohort_year, year, cohort_size, count(DISTINCT contact_id) AS active_donors,
       count(DISTINCT contact_id) FILTER (year > cohort_year AND NOT list_contains(years, year - 1))
           AS returned_donors,
       {money_total_sql("sum(bedrag)")} AS total_amount, active_donors / cohort_size AS retention
FROM gifts JOIN donors USING (contact_id) GROUP BY cohort_year, year, cohort_size
"""

CONTACT_OVERVIEW_SQL = f"""
WITH {CONTACTS_CTE}, {ATTRIBUTES_CTE}, {GIFTS_CTE}
SELECT c.contact_id, channels.*,
       (SELECT count(*) FROM note_headers WHERE {NOTE_OWNER} = c.contact_id) AS note_count,
       (SELECT count(*) FROM agreements
        WHERE {IS_ACTIVE_AGREEMENT} AND {CONTACT_NUMBER} = c.contact_id) AS mandate_count,
       giving.*
FROM contacts c,
LATERAL (
    SELECT count(*) FILTER (kind = 'TN') AS phone_rows, count(*) FILTER (kind = 'EA') AS email_rows,
           count(*) FILTER (kind = 'IB') AS bank_rows
    FROM attributes a WHERE a.contact_id = c.contact_id AND generiek = 0
) channels,
LATERAL (
    SELECT count(*) AS gift_count, {money_total_sql("sum(bedrag)")} AS total_amount,
           min(boekdatum) AS first_gift_date, max(boekdatum) AS last_gift_date
    FROM gifts g WHERE g.contact_id = c.contact_id
) giving
"""
