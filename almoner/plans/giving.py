"""Donation reports. Each pre-aggregates the ledger before joining or ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    struct,
    trunc,
    when,
    year,
)

from almoner.functions.attributes import (
    BANK_ATTRIBUTE,
    EMAIL_ATTRIBUTE,
    PHONE_ATTRIBUTE,
)
from almoner.functions.columns import alias_columns
from almoner.functions.numbers import total
from almoner.operators.channels import filter_attributes
from almoner.operators.contacts import filter_key_range
from almoner.operators.ledger import (
    consolidate_ledger_accounts,
    select_income_movements,
    label_ledger_accounts,
)
from almoner.operators.mandates import filter_active_mandates
from almoner.operators.notes import filter_contact_notes
from almoner.plans.inputs import read_contacts, read_gifts
from almoner.relational.joins import flag_key_exists
from almoner.relational.ranking import top_k_per_group
from almoner.rules import DEFAULT_RULES, Rules
from almoner.schemas import MONEY_TOTAL
from almoner.sources.tables import read_table


def second_gift_per_donor(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, offset: int = 1
) -> DataFrame:
    """Return each donor's gift ``offset`` positions after the first, and the days between them."""
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    order_cols = ["gift_date", "amount", "account"]
    gifts = read_gifts(spark, data_dir, rules).select("contact_id", *order_cols)
    return (
        top_k_per_group(gifts, ["contact_id"], order_cols, offset + 1)
        .withColumn(
            "first_date", F.min("gift_date").over(Window.partitionBy("contact_id"))
        )
        .filter(col("rank") == offset + 1)
        .select(
            "contact_id",
            "first_date",
            col("gift_date").alias("second_date"),
            "amount",
            "account",
            datediff("gift_date", "first_date").alias("days_between"),
        )
    )


def annual_donor_statements(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report given, returned and net amounts per contact and year, with the previous year's net."""
    movements = select_income_movements(
        read_table(spark, data_dir, "postings"), rules.ledger
    )
    annual_totals = (
        filter_key_range(movements, rules.contacts)
        .groupBy("contact_id", year("boekdatum").alias("year"))
        .agg(
            *alias_columns(
                gift_count=count("credit"),
                given=total("credit"),
                returned=total("debit"),
            )
        )
        .withColumn("net", (col("given") - col("returned")).cast(MONEY_TOTAL))
    )
    previous_year_window = (
        Window.partitionBy("contact_id").orderBy("year").rangeBetween(-1, -1)
    )
    return annual_totals.join(
        read_contacts(spark, data_dir, rules), "contact_id"
    ).select(
        "contact_id",
        "year",
        "last_name",
        "gift_count",
        "given",
        "returned",
        "net",
        F.max("net").over(previous_year_window).alias("previous_net"),
    )


def monthly_income_by_type(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report net income per financial type and month, with a year-to-date running total."""
    account_totals = (
        select_income_movements(read_table(spark, data_dir, "postings"), rules.ledger)
        .groupBy("rekening", trunc("boekdatum", "month").alias("month"))
        .agg(
            *alias_columns(
                posting_count=count("*"), net=total("credit") - total("debit")
            )
        )
    )
    monthly_totals = (
        consolidate_ledger_accounts(account_totals, rules.ledger)
        .transform(label_ledger_accounts, read_table(spark, data_dir, "recodes"))
        .groupBy(col("rekening").alias("financial_type"), "month")
        .agg(*alias_columns(posting_count=F.sum("posting_count"), net=total("net")))
    )
    ytd_window = Window.partitionBy("financial_type", year("month")).orderBy("month")
    return monthly_totals.withColumn(
        "year_to_date", F.sum("net").over(ytd_window).cast(MONEY_TOTAL)
    )


def household_giving(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate gifts per household, grouping each donor under its address owner, if any."""
    contacts = read_table(spark, data_dir, "crm_contacts")
    members = flag_key_exists(
        contacts.select("id", "address_owner_id"),
        contacts.select(alias_columns(address_owner_id="id")),
        "has_owner",
    )
    household_id = when(col("has_owner"), col("address_owner_id")).otherwise(col("id"))
    members = members.select(alias_columns(contact_id="id", household_id=household_id))
    donor_sort_key = struct(-col("total_amount"), "contact_id")
    return (
        _aggregate_gifts_by_donor(read_gifts(spark, data_dir, rules))
        .join(members, "contact_id")
        .groupBy("household_id")
        .agg(
            count("*").alias("donor_count"),
            F.sum("gift_count").alias("gift_count"),
            total("total_amount").alias("total_amount"),
            F.max("last_gift_date").alias("last_gift_date"),
            F.min(donor_sort_key)["contact_id"].alias("main_donor_id"),
        )
    )


def top_donors_per_fund(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, top: int = 10
) -> DataFrame:
    """Return the top donors per income account and year, with their share of the total."""
    fund_keys = ["account", "year"]
    donor_totals = (
        read_gifts(spark, data_dir, rules)
        .groupBy(*fund_keys, "contact_id")
        .agg(total("amount").alias("total_amount"))
    )
    fund_totals = donor_totals.groupBy(fund_keys).agg(
        F.sum("total_amount").alias("fund_amount")
    )
    top_donors = top_k_per_group(
        donor_totals, fund_keys, [desc("total_amount"), "contact_id"], top
    )
    share = col("total_amount").cast("double") / col("fund_amount").cast("double")
    return top_donors.join(fund_totals, fund_keys).select(
        *fund_keys, "rank", "contact_id", "total_amount", share.alias("share")
    )


def donor_retention_cohorts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report yearly retention and reactivated donors for each first-gift-year cohort."""
    donor_window = Window.partitionBy("contact_id").orderBy("year")
    donor_years = (
        read_gifts(spark, data_dir, rules)
        .groupBy("contact_id", "year")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort_year", F.min("year").over(donor_window))
        .withColumn("is_back", lag("year").over(donor_window) < col("year") - 1)
    )
    cohorts = donor_years.groupBy("cohort_year", "year").agg(
        count("*").alias("active_donors"),
        count_if("is_back").alias("returned_donors"),
        total("amount").alias("total_amount"),
    )
    # Every donor is active in the cohort's first year, so the maximum equals the cohort size.
    cohort_size = F.max("active_donors").over(Window.partitionBy("cohort_year"))
    return cohorts.select(
        "cohort_year",
        "year",
        cohort_size.alias("cohort_size"),
        "active_donors",
        "returned_donors",
        "total_amount",
        (col("active_donors") / cohort_size).alias("retention"),
    )


def contact_overview(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize channels, notes, mandates and gifts in one row per contact, for sign-off."""
    kind_by_column = {
        "phone_rows": PHONE_ATTRIBUTE,
        "email_rows": EMAIL_ATTRIBUTE,
        "bank_rows": BANK_ATTRIBUTE,
    }
    attributes = read_table(spark, data_dir, "relation_attributes")
    contact_aggregates = [
        filter_attributes(attributes, list(kind_by_column.values()), rules.contacts)
        .groupBy("contact_id")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in kind_by_column.items()
            )
        ),
        filter_contact_notes(read_table(spark, data_dir, "note_headers"), rules.notes)
        .groupBy(col("owner_id").alias("contact_id"))
        .agg(count("*").alias("note_count")),
        filter_active_mandates(
            read_table(spark, data_dir, "agreements"), rules.mandates
        )
        .groupBy("contact_id")
        .agg(count("*").alias("mandate_count")),
        _aggregate_gifts_by_donor(read_gifts(spark, data_dir, rules)),
    ]
    overview = read_contacts(spark, data_dir, rules).select("contact_id")
    for totals in contact_aggregates:
        overview = overview.join(totals, "contact_id", "left")
    return overview.fillna(0)


def _aggregate_gifts_by_donor(given: DataFrame) -> DataFrame:
    return given.groupBy("contact_id").agg(
        count("*").alias("gift_count"),
        total("amount").alias("total_amount"),
        F.min("gift_date").alias("first_gift_date"),
        F.max("gift_date").alias("last_gift_date"),
    )
