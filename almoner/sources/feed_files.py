"""Readers that parse landed JSON and XML bank feed files into the ``bank_mutations`` schema.

Both formats are read as text, split into records and parsed one record at a time. This keeps
large files splittable and stops a corrupt record from affecting other records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    from_json,
    from_xml,
    lit,
    nullif,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from almoner.functions.columns import evaluate_once
from almoner.relational.rewrite import update_where
from almoner.schemas import BANK_MUTATIONS, MUTATION_LINES, TEXT, struct_of
from almoner.sources.screening import Screened, scan_text, split_by_reason

_FIELDS = {field.name: field.dataType for field in BANK_MUTATIONS}
_PARSER_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"}


def scan_json_feed(spark: SparkSession, path: str) -> Screened:
    """Read JSON Lines in which a mutation's line items are either an array or a single object.

    Spark accepts a single object in place of an array only at the top level of a document, so the
    line items are first read as a string and then parsed as a separate document.
    """
    raw_lines_field = {"mutatieregels": struct_of(cmutatielistregel=TEXT)}
    schema = struct_of(**_FIELDS | raw_lines_field, _damaged=TEXT)
    records_df = scan_text(spark, path, "record").filter(trim("record") != "")
    parsed_df = _parse_records(records_df, from_json("record", schema, _PARSER_OPTIONS))

    lines_json = col("mutatieregels.cmutatielistregel")
    parsed_df = parsed_df.withColumn(
        "_lines", evaluate_once(from_json(lines_json, MUTATION_LINES))
    )
    return _validate_records(
        parsed_df.withColumns(
            {
                "_damaged": coalesce(
                    "_damaged", when(col("_lines").isNull(), lines_json)
                ),
                "mutatieregels": struct(col("_lines").alias("cmutatielistregel")),
            }
        )
    )


def scan_xml_feed(spark: SparkSession, path: str, tag: str = "mutation") -> Screened:
    """Read XML with one ``tag`` element per mutation, ignoring any enclosing elements.

    XML cannot distinguish empty strings from missing values, so strings are stripped of control
    characters and trimmed, and empty strings become null. Content outside the ``tag`` elements that
    contains any mutation tag, with or without a namespace prefix, is treated as a malformed record.
    """
    line_fields = MUTATION_LINES.elementType.fieldNames()
    ns_prefix = r"(?:[\w.-]+:)?"
    start_tag_pattern = rf"<{ns_prefix}{tag}[\s/>]"
    record_pattern = (
        rf"{start_tag_pattern}|</?{ns_prefix}(?:{'|'.join([*_FIELDS, *line_fields])})\b"
    )
    chunks_df = scan_text(spark, path, "text", end=f"</{tag}>")
    fragments = split(concat("text", lit(f"</{tag}>")), f"(?={start_tag_pattern})")
    records_df = chunks_df.select("file", explode(fragments).alias("record"))
    records_df = records_df.filter(col("record").rlike(record_pattern))

    schema = struct_of(**_FIELDS, _damaged=TEXT)
    parsed_df = _parse_records(records_df, from_xml("record", schema, _PARSER_OPTIONS))
    has_start_tag = col("record").rlike(rf"\A<{tag}[\s/>]")
    parsed_df = update_where(parsed_df, ~has_start_tag, {"_damaged": col("record")})
    cleaned_lines = transform(
        "mutatieregels.cmutatielistregel",
        lambda line: struct(
            *(_clean_text(line[name]).alias(name) for name in line_fields)
        ),
    )
    text_cols = {
        name: _clean_text(col(name))
        for name, data_type in _FIELDS.items()
        if data_type == TEXT
    }
    nested_cols = {"mutatieregels": struct(cleaned_lines.alias("cmutatielistregel"))}
    return _validate_records(parsed_df.withColumns(text_cols | nested_cols))


def _parse_records(records_df: DataFrame, parse_expr: Column) -> DataFrame:
    nested_df = records_df.withColumn("_parsed", evaluate_once(parse_expr))
    return nested_df.select(*records_df.columns, "_parsed.*")


def _validate_records(parsed_df: DataFrame) -> Screened:
    reason = when(col("_damaged").isNotNull(), "malformed_record").when(
        col("mutation_id").isNull(), "missing_mutation_id"
    )
    return split_by_reason(
        parsed_df.withColumn("reason", reason), list(_FIELDS), ["file", "record"]
    )


def _clean_text(text: Column) -> Column:
    return nullif(trim(regexp_replace(text, r"[\x00-\x1f]", "")), lit(""))
