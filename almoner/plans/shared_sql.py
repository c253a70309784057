"""SQL fragments shared by the DuckDB reference queries.

The reference queries define each job's expected output and favour readability over scalability.
"""

from __future__ import annotations

UNKNOWN_DATE_LITERAL = "DATE '1970-01-01'"
PAYMENT_REFERENCE_PATTERN = r"\b[0-9]8[01][0-9]0000([0-9]{7})0"
IBAN_PATTERN = r"([A-Z]{2}[0-9]{2}[A-Z0-9]*)\b"


def number(expr: str) -> str:
    """Return SQL that casts a key of 1 to 18 digits to BIGINT, and anything else to null."""
    return f"if(regexp_full_match({expr}, '[0-9]{{1,18}}'), try_cast({expr} AS BIGINT), NULL)"


def parse_amount_sql(expr: str) -> str:
    """Return SQL that parses a string as a decimal amount, or null if it is malformed."""
    pattern = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DECIMAL(18, 2)), NULL)"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a timestamp in the exact bank feed format, or null otherwise."""
    fmt = "'%Y-%m-%dT%H:%M:%S'"
    parsed = f"try_strptime({expr}, {fmt})"
    return (
        f"if(strftime({parsed}, {fmt}) = {expr} AND year({parsed}) > 0, {parsed}, NULL)"
    )


def normalize_text_sql(expr: str) -> str:
    """Return SQL that lowercases a string and trims trailing spaces."""
    return f"lower(rtrim({expr}, ' '))"


def split_part_sql(expr: str, separator: str, position: int) -> str:
    """Return SQL for one part of a split string: '' if out of range, null for null input."""
    part = f"string_split({expr}, '{separator}')[{position}]"
    return f"if({expr} IS NULL, NULL, coalesce({part}, ''))"


def regexp_extract_sql(expr: str, pattern: str) -> str:
    """Return SQL that extracts group 1 of the first match, or null if there is no match."""
    return f"regexp_extract_all({expr}, '{pattern}', 1)[1]"


def has_any_code_sql(*codes: str) -> str:
    """Return a SQL predicate that checks whether ``cod`` contains any of the codes."""
    return f"regexp_matches(upper(coalesce(cod, '')), '{'|'.join(codes)}')"


def recode_sql(map_name: str, value_expr: str) -> str:
    """Return a scalar subquery that looks up a value in the named ``recodes`` mapping."""
    return f"(SELECT new_value FROM recodes WHERE map_name = '{map_name}' AND old_value = {value_expr})"


def money_total_sql(sum_expr: str) -> str:
    """Return SQL that casts a sum of amounts to DECIMAL(28, 2), defaulting null to 0."""
    return f"CAST(coalesce({sum_expr}, 0) AS DECIMAL(28, 2))"


CONTACT_NUMBER = number("relatienr")
EDITOR_CODE = "upper(rtrim(opc, ' '))"
EDITOR_ID = f"coalesce({number(recode_sql('editor', EDITOR_CODE))}, 1)"
MODIFIED_DATE = f"if(mutd = {UNKNOWN_DATE_LITERAL}, bdat, mutd)"
CONTACT_TYPE = f"if({has_any_code_sql('TGN')}, 'Organization', 'Individual')"
NOTE_OWNER = f"if(lower(sleutel[:3]) = 'ass', {number('sleutel[4:]')}, NULL)"
IS_ACTIVE_AGREEMENT = "verwijderd = 0 AND trim(vervalper, ' ') <> ''"
IS_DIRECT_DEBIT = "dagboek = 'POSTBK' AND betaalwyze = 'P' AND deb_cred = 'C' AND bankcode LIKE 'G01010%'"

DISPLAY_NAME = """concat_ws(' ',
    nullif(trim(na2, ' '), ''), nullif(trim(hisn, ' '), ''), nullif(trim(na1, ' '), ''))"""

STREET_LINE = """if(regexp_matches(huisnr, '[^0-9]'),
    concat_ws(' ', ad1, regexp_extract(huisnr, '^[0-9]*'),
              trim(trim(regexp_replace(huisnr, '^[0-9]*', ''), '/'), '-')),
    concat_ws(' ', ad1, huisnr))"""

CONSOLIDATED_ACCOUNT = """CASE
    WHEN rekening = '8081' THEN '8080'
    WHEN regexp_full_match(rekening, '8092|811[1-5]') THEN '8090'
    WHEN regexp_full_match(rekening, '80[1-7][0-9]|8116|8117|8120|8420|8440|8540|8590|8700')
        THEN '8100'
    ELSE rekening END"""

CONTACTS_CTE = f"""contacts AS (
    SELECT *, {CONTACT_NUMBER} AS contact_id
    FROM relations
    WHERE contact_id BETWEEN 35 AND 100000000
    QUALIFY count(*) OVER (PARTITION BY contact_id) = 1
)"""

ATTRIBUTES_CTE = f"""attributes AS (
    SELECT * EXCLUDE (relatienr), {CONTACT_NUMBER} AS contact_id,
           upper(rtrim(sleutelcd, ' ')) AS kind
    FROM relation_attributes
)"""

GIFTS_CTE = f"""gifts AS (
    SELECT *, {CONTACT_NUMBER} AS contact_id, CAST(year(boekdatum) AS INT) AS year
    FROM postings
    WHERE rekening LIKE '8%' AND deb_cred = 'C' AND bedrag > 0 AND boekdatum > {UNKNOWN_DATE_LITERAL}
      AND contact_id >= 35
)"""
