"""Bank feed jobs: ingestion, payer matching and reconciliation against the legacy ledger."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    date_from_unix_date,
    explode,
    inline,
    isnull,
    lit,
    unix_date,
    upper,
    when,
    zeroifnull,
)

from almoner.functions.attributes import extract_iban
from almoner.functions.columns import alias_columns
from almoner.functions.numbers import parse_amount
from almoner.functions.text import contains_match, extract_first_match
from almoner.operators.bank_accounts import get_slotted_bank_attributes
from almoner.operators.bank_feed import (
    LINE_KEY,
    classify_transactions,
    flatten_mutations,
    import_transactions,
    line_total,
    parse_mutations,
)
from almoner.operators.ledger import is_direct_debit
from almoner.operators.matching import (
    DETAIL_TABLES,
    OUTCOME_TABLES,
    create_contributions,
    match_automatically,
    outcome,
    review_suggestions,
    split_by_outcome,
    with_candidates,
    with_gift_details,
)
from almoner.relational.joins import lookup_join
from almoner.relational.ranking import first_per_key
from almoner.relational.rewrite import union_by_name
from almoner.rules import DEFAULT_RULES, Rules
from almoner.session import run_concurrently
from almoner.sources.scratch import materialize, materialize_with_metrics
from almoner.sources.store import StoredTable
from almoner.sources.tables import read_table
from almoner.sources.workspace import Workspace


def import_bank_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append new feed lines to ``bank_transactions``, flattened and with parsed payer details.

    ``bank_transaction_problems`` lists the stored lines whose amount or date could not be parsed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    lines = import_transactions(workspace.source("bank_mutations"), rules.bank)
    new_lines = _filter_unprocessed_lines(lines, workspace, ["bank_transactions"])
    transactions = workspace.table("bank_transactions").append(new_lines).read()

    parse_failures = transactions.filter(
        isnull("amount") | isnull("booking_date")
    ).select(
        *LINE_KEY,
        *alias_columns(
            unreadable_amount=isnull("amount"), unreadable_date=isnull("booking_date")
        ),
    )
    workspace.table("bank_transaction_problems").replace(parse_failures)
    return transactions


def bank_classify_lines(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each bank line's ignore reason or, for donations, its label and financial type."""
    lines = _load_classified_lines(Workspace(spark, data_dir), rules)
    return lines.select(
        *LINE_KEY, "purpose", "ignore_reason", "label", "financial_type_id"
    )


def process_bank_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Route each bank line to an outcome: ignored, created as a contribution, or manual review.

    Appends to ``bank_contributions``, ``bank_ignored_lines`` and ``bank_review_lines``, skipping
    lines already in any of them. Contributions are enriched with campaign and account name if the
    input includes those lookup tables. Returns the outcome of all stored lines.
    """
    tables = _route_new_lines(Workspace(spark, data_dir, out_dir), rules)
    created = (
        tables["created"].read().select(*LINE_KEY, "contact_id", "financial_type_id")
    )
    return union_by_name(
        tables["ignored"].read().select(*LINE_KEY, lit("ignored").alias("outcome")),
        tables["review"].read().select(*LINE_KEY, lit("review").alias("outcome")),
        created.withColumn("outcome", lit("created")),
    )


def enrich_bank_contributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Store matched feed lines as contributions, enriched with campaign and account name.

    Same as :func:`process_bank_feed`, but requires the campaign and account lookup tables and
    returns ``bank_contributions``. The field mapping is configured in ``rules``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.check("bank_mutations", "recodes", *DETAIL_TABLES)
    return _route_new_lines(workspace, rules)["created"].read()


def bank_create_contributions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the contributions that processing the feed would create, without writing them."""
    workspace = Workspace(spark, data_dir)
    lines = _load_classified_lines(workspace, rules).filter(isnull("ignore_reason"))
    lines = lines.drop("description", "party_iban", "party_bic", "label")
    matched = match_automatically(lines, workspace.source("crm_contacts"), rules.bank)
    return create_contributions(matched.filter(outcome() == "created"), rules.bank)


def bank_match_candidates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank candidate contacts for each mutation by payment reference, falling back to name."""
    mutations = parse_mutations(
        read_table(spark, data_dir, "bank_mutations"), rules.bank
    )
    payers = mutations.select("mutation_id", "contact_id", "name")
    ranked = with_candidates(
        payers, read_table(spark, data_dir, "crm_contacts"), rules.bank
    )
    candidate = inline("candidates").alias("rank", "contact_id", "score")
    return ranked.select("mutation_id", candidate, "method")


def bank_review_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite ``bank_review_queue`` with suggestions for each line that needs manual review."""
    workspace = Workspace(spark, data_dir, out_dir)
    contacts = workspace.current("crm_contacts")
    lines = _load_classified_lines(workspace, rules).select(
        *LINE_KEY, "contact_id", "name", "ignore_reason", "financial_type_id"
    )
    # Keep the contact ID from the payment reference to suggest it even if auto-matching skips it.
    lines = lines.filter(isnull("ignore_reason")).withColumn(
        "quoted_id", col("contact_id")
    )
    unmatched = match_automatically(lines, contacts, rules.bank).filter(
        outcome() == "review"
    )
    unmatched = unmatched.withColumn("contact_id", col("quoted_id"))
    queue = review_suggestions(
        with_candidates(unmatched, contacts, rules.bank), rules.bank
    )
    return workspace.table("bank_review_queue").replace(queue).read()


def bank_match_by_iban(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each mutation's payer to a legacy contact by IBAN."""
    attributes = read_table(spark, data_dir, "relation_attributes")
    iban_owners = (
        get_slotted_bank_attributes(attributes, rules.contacts)
        .groupBy(upper(extract_iban("raw_value")).alias("party_iban"))
        .agg(
            *alias_columns(
                owners=count_distinct("contact_id"), owner_id=F.min("contact_id")
            )
        )
    )
    mutations = parse_mutations(
        read_table(spark, data_dir, "bank_mutations"), rules.bank
    )
    status = (
        when(isnull("party_iban"), "no_iban")
        .when(isnull("owners"), "unknown")
        .when(col("owners") == 1, "matched")
        .otherwise("ambiguous")
    )
    return lookup_join(
        mutations.select("mutation_id", "party_iban"), iban_owners, "party_iban"
    ).select(
        "mutation_id",
        "party_iban",
        *alias_columns(
            owner_count=zeroifnull("owners"),
            contact_id=when(col("owners") == 1, col("owner_id")),
            status=status,
        ),
    )


def match_feed_to_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find incoming bank lines that are already in the legacy ledger, to avoid double booking.

    The ledger is filtered to the feed's date range plus the booking delay and aggregated by day.
    Each line is then exploded to its few possible booking dates and joined to the daily counts.
    """
    mutations = read_table(spark, data_dir, "bank_mutations")
    received = mutations.filter(col("soort") == rules.bank.receiving_kind)
    lines = flatten_mutations(parse_mutations(received, rules.bank)).select(
        *LINE_KEY,
        *alias_columns(
            feed_date=col("booking_date").cast("date"),
            amount=parse_amount("bedraginvoer"),
            iban="party_iban",
            account="tegenrekeningcode",
        ),
    )
    epoch_day = unix_date("feed_date")
    lines, date_bounds = materialize_with_metrics(
        lines, "feed-lines", first=F.min(epoch_day), last=F.max(epoch_day)
    )
    min_date, max_date = (
        date_from_unix_date(lit(date_bounds[bound])) for bound in ("first", "last")
    )

    delay_days = rules.ledger.booking_delay_days
    posting_counts = (
        read_table(spark, data_dir, "postings")
        .filter(
            (col("deb_cred") == "C")
            & col("boekdatum").between(min_date, max_date + delay_days)
        )
        .groupBy(
            alias_columns(
                iban="banknummer", account="rekening", amount="bedrag", day="boekdatum"
            )
        )
        .count()
    )
    exploded_lines = lines.dropna().withColumn(
        "day", _explode_date_range("feed_date", delay_days)
    )
    return (
        lookup_join(
            exploded_lines,
            posting_counts,
            ["iban", "account", "amount", "day"],
            "inner",
        )
        .groupBy(*LINE_KEY, "feed_date", "amount")
        .agg(*alias_columns(match_count=F.sum("count"), ledger_date=F.min("day")))
    )


def check_batch_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each direct-debit batch total in the feed with its individual ledger postings."""
    pattern = rules.bank.batch_count_pattern
    mutations = read_table(spark, data_dir, "bank_mutations")
    feed_totals = parse_mutations(
        mutations.filter(contains_match("omschrijving", pattern)), rules.bank
    )
    feed_totals = feed_totals.select(
        "mutation_id",
        *alias_columns(
            stated_count=extract_first_match("omschrijving", pattern).try_cast(
                "bigint"
            ),
            amount=line_total(),
            day=col("booking_date").cast("date"),
        ),
    )
    ledger_batches = (
        read_table(spark, data_dir, "postings")
        .filter(is_direct_debit(rules.ledger) & (col("document") != ""))
        .groupBy("document")
        .agg(
            *alias_columns(
                amount=F.sum("bedrag"), day=F.max("boekdatum"), ledger_count=count("*")
            )
        )
        .withColumn("day", _explode_date_range("day", rules.ledger.booking_delay_days))
    )
    deduplicated_batches = first_per_key(
        ledger_batches, ["amount", "day"], ["document"]
    )
    status = (
        when(isnull("document"), "not_found")
        .when(col("ledger_count") == col("stated_count"), "agrees")
        .otherwise("count_differs")
    )
    return lookup_join(feed_totals, deduplicated_batches, ["amount", "day"]).select(
        "mutation_id",
        "stated_count",
        "amount",
        "document",
        "ledger_count",
        status.alias("status"),
    )


def _load_classified_lines(workspace: Workspace, rules: Rules) -> DataFrame:
    transactions = import_transactions(workspace.source("bank_mutations"), rules.bank)
    return classify_transactions(transactions, workspace.source("recodes"), rules.bank)


def _route_new_lines(workspace: Workspace, rules: Rules) -> dict[str, StoredTable]:
    """Append each unprocessed line to its outcome table and return the tables keyed by outcome."""
    lines = _filter_unprocessed_lines(
        _load_classified_lines(workspace, rules),
        workspace,
        list(OUTCOME_TABLES.values()),
    )
    matched = match_automatically(lines, workspace.current("crm_contacts"), rules.bank)
    matched = with_gift_details(matched, *map(workspace.optional, DETAIL_TABLES))
    lines_by_outcome = split_by_outcome(
        materialize(matched, "matched-lines"), rules.bank
    )
    tables = {name: workspace.table(table) for name, table in OUTCOME_TABLES.items()}
    run_concurrently(
        workspace.spark,
        (partial(tables[name].append, df) for name, df in lines_by_outcome.items()),
    )
    return tables


def _filter_unprocessed_lines(
    lines: DataFrame, workspace: Workspace, table_names: Sequence[str]
) -> DataFrame:
    for table in map(workspace.table, table_names):
        if table.check_owner(None):
            lines = lines.join(table.read(), list(LINE_KEY), "left_anti")
    return lines


def _explode_date_range(date: str, days_after: int) -> Column:
    """Generate one row per day from ``date`` to ``days_after`` days later, inclusive."""
    return explode(array(*(date_add(date, offset) for offset in range(days_after + 1))))
