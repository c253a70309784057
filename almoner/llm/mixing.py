"""Mixing sources to target weights on a low-discrepancy schedule, with built-in functions only.

Each source's documents are shuffled, once per epoch, and cut into blocks of equally many words. The
van der Corput sequence, mapped through the cumulative weights, deals the slots of the mix to the
sources, and the n-th slot of a source takes its n-th block. So every stretch of the mix, and not
only the whole, holds the sources in nearly their target shares.

The plan of the sources is a table too, so there may be as many sources as documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    bround,
    ceil,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from almoner.functions.columns import alias_columns
from almoner.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    WHITESPACE_CHARS,
    WORD_PATTERN,
    document_key,
    pack_row,
    text_or_empty,
    unpack_with_text,
)
from almoner.llm.frames import create_literal_df, with_exclusive_prefix_sum
from almoner.relational.joins import lookup_join
from almoner.relational.ranking import assign_surrogate_ids
from almoner.sources.scratch import materialize, materialize_with_metrics

Source = str | None
Weights = Mapping[Source, float] | Sequence[float]

# Unlike doubles, decimals add up to the same total in any order.
_WEIGHT_TYPE = "decimal(28, 12)"
_SOURCES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. Both tables name documents by ``corpus.KEY``.

    ``documents`` has one row per document: ``doc_id``, ``source``, its ``size`` in words, and its
    source's ``source_size`` and ``target``. ``schedule`` is the mix itself, to be read in the order
    of ``slot`` and ``place``: ``n_words`` from ``first_word`` of a document, in some ``epoch``.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs(doc_id, text, source)`` that holds ``share`` of all their words.

    ``weights`` maps sources to weights, with 0 for those left out. A sequence is repeated over the
    sources in code point order, null last. Every source gives its target, rounded to a word; for
    that, its last document may be cut and its last block be short. Weights count to twelve
    decimals.

    A null source is a source, and a null id an id. Null and empty texts have size 0 and are never
    taken; a long one fills many blocks. Rows that agree in id, text and source are one document.
    Other columns are ignored, and an empty table gives an empty mix. Equal input gives an equal
    mix, however it is partitioned.
    """
    if not weights:
        raise ValueError("give at least one weight")
    if min(weights.values() if isinstance(weights, Mapping) else weights) < 0:
        raise ValueError("weights must not be negative")
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    sized = docs.select(*document_key("source"), "doc_id", "source", size.alias("size"))
    sized = materialize(sized.distinct(), "sizes")

    targets = with_target_sizes(
        _compute_source_weights(sized, weights), share, max_epochs
    )
    sources, tally = materialize_with_metrics(
        _with_block_ranges(targets, block_words),
        "sources",
        count=count("*"),
        end=F.max("end_block"),
    )
    documents = _join_on_source(sized, sources, "inner")

    slots = assign_slots(sources, tally["count"], tally["end"] or 0)
    schedule = _split_into_blocks(documents, block_words, seed).join(
        slots, ["source_no", "block"]
    )
    taken = ["epoch", "first_word", "n_words"]
    return MixPlan(
        documents.select(*sized.columns, "source_size", "target"),
        schedule.select(
            "slot", "place", *DOCUMENT_KEY_COLUMNS, "doc_id", "source", *taken
        ),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """The rows of ``docs``, once per epoch in which the mix takes them, cut to the words taken."""
    takes = mix.schedule.groupBy(*DOCUMENT_KEY_COLUMNS, "epoch").agg(
        F.sum("n_words").alias("taken")
    )
    takes = takes.join(
        mix.documents.select(*DOCUMENT_KEY_COLUMNS, "size"), DOCUMENT_KEY_COLUMNS
    )
    rows = docs.select(*document_key("source"), pack_row()).dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )
    words = split("row.text", f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    beginning = array_join(F.slice(words, 1, col("taken").cast("int")), "")
    return unpack_with_text(
        rows.join(takes, DOCUMENT_KEY_COLUMNS), col("taken") < col("size"), beginning
    )


def with_target_sizes(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Give ``sources(source_size, weight)`` a ``target``: by weight, their part of all sizes.

    A target stops at ``max_epochs`` times its source's size, and the excess is shared again until
    there is none. Each pass halves the excess or the weight that can take it, so they are few.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight").cast(_WEIGHT_TYPE)
    per_weight = 0.0
    while True:
        is_full = cap <= per_weight * weight
        left = float(share) * F.sum("source_size") - F.sum(
            when(is_full, cap).otherwise(0)
        )
        raised = sources.agg(try_divide(left, F.sum(when(~is_full, weight)))).first()[0]
        if raised is None or raised <= per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), per_weight * weight)
            )
        per_weight = raised


def assign_slots(sources: DataFrame, n_sources: int, n_blocks: int) -> DataFrame:
    """``(slot, source_no, block)``, for sources that own the points ``first_block:end_block``.

    The point of a slot is its number with the bits reversed. Every point comes up exactly once, so
    each source gets exactly its blocks. Slots whose point nobody owns stay unused.
    """
    bits = max(1, (n_blocks - 1).bit_length())
    point = sum(
        shiftleft(bit_get("slot", lit(bit)).cast("bigint"), bits - 1 - bit)
        for bit in range(bits)
    )
    points = (
        sources.sparkSession.range(1 << bits).toDF("slot").withColumn("point", point)
    )

    cell_bits = (n_blocks // max(1, n_sources)).bit_length()
    cells = sequence(
        shiftright("first_block", cell_bits), shiftright("end_block", cell_bits)
    )
    owners = sources.filter("first_block < end_block").withColumn(
        "cell", explode(cells)
    )
    points = points.withColumn("cell", shiftright("point", cell_bits))
    dealt = lookup_join(points, owners, "cell", "inner")
    dealt = dealt.filter("point >= first_block AND point < end_block").select(
        "slot", "source_no"
    )
    section = shiftright("slot", (bits + 1) // 2)
    return with_exclusive_prefix_sum(
        dealt, lit(1), within="source_no", section=section, order=["slot"], into="block"
    )


def _compute_source_weights(sized: DataFrame, weights: Weights) -> DataFrame:
    """Per source: its ``documents``, ``source_size`` and ``weight``, and its ``source_no``."""
    totals = sized.groupBy("source").agg(
        *alias_columns(documents=count("*"), source_size=F.sum("size"))
    )
    totals = totals.withColumn("is_null", isnull("source"))
    sources = assign_surrogate_ids(
        totals, ["is_null", "source"], after=-1, into="source_no"
    )
    if isinstance(weights, Mapping):
        rows = (
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        )
        given = create_literal_df(
            sized.sparkSession, rows, "source string, weight double"
        )
        return _join_on_source(sources, given, "left").fillna({"weight": 0})
    turn = (col("source_no") % len(weights)).cast("int")
    return sources.withColumn("weight", get(lit(list(map(float, weights))), turn))


def _with_block_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Add the ``quota`` of words, and the points ``first_block:end_block``: one per block."""
    quotas = sources.withColumns(
        {"quota": bround("target").cast("bigint"), "mix": lit(0)}
    )
    blocks = expr(f"(quota + {block_words - 1}) div {block_words}")
    section = expr(f"source_no div {_SOURCES_PER_BATCH}")
    placed = with_exclusive_prefix_sum(
        quotas,
        blocks,
        within="mix",
        section=section,
        order=["source_no"],
        into="first_block",
    )
    return placed.withColumn("end_block", col("first_block") + blocks)


def _join_on_source(rows: DataFrame, sources: DataFrame, how: str) -> DataFrame:
    """Within a struct, the null source equals itself."""
    rows, sources = (
        side.withColumn("key", struct("source")) for side in (rows, sources)
    )
    return lookup_join(rows, sources.drop("source"), "key", how).drop("key")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Lay each source's shuffled epochs end to end up to its quota, and cut them into blocks."""
    epochs = sequence(lit(0), expr("int((quota - 1) div source_size)"))
    draws = documents.filter("size > 0 AND quota > 0").withColumn(
        "epoch", explode(epochs)
    )
    draws = draws.withColumn("lot", xxhash64(*DOCUMENT_KEY_COLUMNS, "epoch", lit(seed)))
    sections = ceil(sqrt("documents"))
    placed = with_exclusive_prefix_sum(
        draws,
        col("size"),
        within="source_no",
        section=col("epoch") * sections + pmod("lot", sections),
        order=["lot", *DOCUMENT_KEY_COLUMNS],
        into="start",
    )
    placed = placed.filter("start < quota").withColumn(
        "end", expr("least(start + size, quota)")
    )
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")

    block_start = col("block") * block_words
    first = greatest("start", block_start)
    end = least("end", block_start + block_words)
    return placed.withColumn("block", explode(blocks)).withColumns(
        {
            "place": first - block_start,
            "first_word": first - col("start"),
            "n_words": end - first,
        }
    )
