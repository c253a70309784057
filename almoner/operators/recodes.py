"""Lookups against the migration's recode maps and the legacy code book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from almoner.functions.columns import ColumnOrName, as_column, alias_columns
from almoner.functions.numbers import key_number
from almoner.functions.text import normalize_code, normalize_text, split_part
from almoner.relational.joins import broadcast_map_join
from almoner.rules import ContactRules


def join_recode(
    df: DataFrame,
    recodes: DataFrame,
    map_name: str,
    input_col: ColumnOrName,
    output_col: str,
    otherwise: ColumnOrName | None = None,
) -> DataFrame:
    """Look up ``input_col`` in a recode map and write the result to ``output_col``.

    Mappings are not applied transitively. Unmatched rows fall back to ``otherwise``.
    """
    joined = broadcast_map_join(
        df.withColumn("_old", as_column(input_col)),
        _get_recode_map(recodes, map_name),
        "_old",
    )
    new_value = col("_new") if otherwise is None else coalesce("_new", otherwise)
    return joined.withColumn(output_col, new_value).drop("_old", "_new")


def lookup_recode(recodes: DataFrame, map_name: str, old_value: str) -> Column:
    """Return the mapped value for a single literal as a scalar subquery."""
    return (
        _get_recode_map(recodes, map_name)
        .filter(col("_old") == old_value)
        .select("_new")
        .scalar()
    )


def join_code_book(
    df: DataFrame, code_book: DataFrame, list_no: str, code_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the code's name in the given code book list, or null if unmatched.

    Duplicate codes resolve to the minimum name. Names are truncated at the first double space,
    where the padding starts.
    """
    code_names = (
        code_book.filter(col("tabelnr") == list_no)
        .groupBy(normalize_text("waarde").alias("_code"))
        .agg(split_part(F.min("omschrijv"), "  ", 1).alias(output_col))
    )
    return broadcast_map_join(
        df.withColumn("_code", normalize_text(code_col)), code_names, "_code"
    ).drop("_code")


def with_editor_id(df: DataFrame, recodes: DataFrame, rules: ContactRules) -> DataFrame:
    """Add ``modified_by``, the contact id mapped to the legacy user in ``editor_code``."""
    recoded = join_recode(
        df, recodes, "editor", normalize_code("editor_code"), "modified_by"
    )
    editor_id = coalesce(key_number("modified_by"), lit(rules.default_editor_id))
    return recoded.withColumn("modified_by", editor_id)


def get_editor_ids(recodes: DataFrame) -> DataFrame:
    """Return the distinct ``contact_id`` values that legacy users are mapped to."""
    ids = _get_recode_map(recodes, "editor").select(
        key_number("_new").alias("contact_id")
    )
    return ids.dropna().distinct()


def get_financial_types(recodes: DataFrame) -> DataFrame:
    """Return the ``id`` and ``name`` of each CRM financial type."""
    return _get_recode_map(recodes, "financial_type").select(
        alias_columns(id=key_number("_new"), name="_old")
    )


def _get_recode_map(recodes: DataFrame, map_name: str) -> DataFrame:
    entries = recodes.filter(col("map_name") == map_name)
    return entries.select(alias_columns(_old="old_value", _new="new_value"))
