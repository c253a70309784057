"""Exact Levenshtein similarity joins that avoid an all-pairs comparison."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    call_function,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from almoner.functions.columns import evaluate_once, alias_columns
from almoner.relational.joins import TILE_ROWS, lookup_join, tiled_join
from almoner.relational.ranking import top_k_per_group
from almoner.sources.scratch import materialize, materialize_concurrently

_CHARACTER_CLASSES = 127
_FLOAT_TOLERANCE = 1e-12
_MAX_ID = (1 << 63) - 1
# Prefix and suffix lengths used to find the candidates that set a name's initial score bound.
_AFFIX_LENGTHS = (0, 2, 4, 6, 8, 10, 12, 16, 24, 1 << 30)
# Shorter or more numerous segments would generate more candidate pairs than a cross join.
_MIN_SEGMENT_LENGTH, _MAX_SEGMENTS = 2, 8


def with_edit_signatures(df: DataFrame, text_col: str, max_distance: int) -> DataFrame:
    """Explode each row into one row per deletion ``signature`` of ``text_col``.

    Strings within ``max_distance`` edits always share a signature, because deleting at most that
    many characters from each leaves the same character multiset. A signature is the sum of the
    character hashes in such a multiset. It covers the whole string, but the number of signatures
    is bounded by the alphabet size.
    """
    char_hashes = transform(
        split(text_col, ""),
        lambda char: F.hash(F.ascii(char) % _CHARACTER_CLASSES).cast("long"),
    )
    zero = lit(0).cast("long")
    signatures = df.withColumn("_weights", char_hashes).select(
        *df.columns,
        *alias_columns(
            signature=aggregate("_weights", zero, lambda acc, x: acc + x),
            _choices=array_distinct(array_append("_weights", zero)),
            _dropped=lit(-(1 << 32)),
        ),
    )
    for _ in range(max_distance):
        signatures = (
            signatures.withColumn("_next", explode("_choices"))
            .filter(col("_next") >= col("_dropped"))
            .withColumns(
                {"signature": col("signature") - col("_next"), "_dropped": "_next"}
            )
        )
    return signatures.select(*df.columns, "signature")


def find_similar_name_pairs(names: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs of names in the same block that are within ``max_distance`` edits.

    ``names(block, name)`` must be distinct. Returns ``(block, name, other_name, distance)`` with
    name <= other_name, so self-pairs are included.
    """
    signatures = materialize(
        with_edit_signatures(names, "name", max_distance), "signatures"
    )
    other_signatures = signatures.withColumnRenamed("name", "other_name")
    pairs = tiled_join(signatures, other_signatures, ["block", "signature"]).drop(
        "signature"
    )
    distance = evaluate_once(levenshtein("name", "other_name", max_distance))
    ordered_pairs = pairs.filter(col("name") <= col("other_name")).withColumn(
        "distance", distance
    )
    return ordered_pairs.filter(col("distance") >= 0).distinct()


@dataclass(frozen=True)
class LevenshteinMatcher:
    """Finds the top ``keep`` targets for each name, using the last word as the blocking key.

    The score is 1 - (Levenshtein distance / longer length) and must be at least ``min_score``.
    Ties are broken by id. With ``only_best``, matches after the first are reliable only if they
    tie with it, which is enough to detect an ambiguous match.

    Blocks with at most ``crowd`` targets are joined directly. Larger blocks are pruned, which
    skips most targets without changing the result:

    1. Score a few targets that share a prefix or suffix with the name, to get a lower bound on
       the scores of its top matches.
    2. For each target length, derive the maximum edit distance from that bound, or rule the
       length out.
    3. Split each target into one more segment than the allowed edits, so at least one segment is
       unchanged (Li et al., VLDB 2011). An equi-join on segments then finds the candidates.
    """

    min_score: float
    keep: int
    only_best: bool = False
    crowd: int = 1000
    tile_rows: int = TILE_ROWS

    def run(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Match ``probes(name)`` against ``targets(name, id)``.

        Returns ``(name, matches)`` for each matched name, where ``matches`` is an array of
        ``(rank, id, score)``, best first.
        """
        targets = targets.filter(col("name") != "")
        probes = _split_last_word(probes.filter(col("name") != "").distinct())
        probes = probes.withColumns(
            {"bound": lit(self.min_score), "last_id": lit(_MAX_ID)}
        )
        top_ids_per_name = top_k_per_group(targets, ["name"], ["id"], self.keep)
        target_index = _split_last_word(
            top_ids_per_name.groupBy("name").agg(
                sort_array(collect_list("id")).alias("ids")
            )
        ).select("block", "ids", *alias_columns(other_stem="stem"))

        block_sizes = _split_last_word(targets).groupBy("block").count()
        large_blocks = block_sizes.filter(col("count") > self.crowd).select("block")
        if large_blocks.isEmpty():
            scored = _score_pairs(lookup_join(probes, target_index, "block", "inner"))
        else:
            probes, target_index, large_blocks = materialize_concurrently(
                [probes, target_index, large_blocks], "names"
            )
            small_block_targets = lookup_join(
                target_index, large_blocks, "block", "left_anti"
            )
            scored = _score_pairs(
                lookup_join(probes, small_block_targets, "block", "inner")
            )
            probes = _filter_by_blocks(probes, large_blocks)
            target_index = _filter_by_blocks(target_index, large_blocks)
            candidates = self._within_bounds(
                self._with_bounds(probes, target_index), target_index
            )
            scored = scored.unionByName(_score_pairs(candidates))

        matches = sort_array(collect_set(struct("rank", "id", "score")))
        return self._rank(scored).groupBy("name").agg(matches.alias("matches"))

    def _with_bounds(self, probes: DataFrame, target_index: DataFrame) -> DataFrame:
        """Tighten each name's score ``bound``. Targets tied with it need an id <= ``last_id``."""
        seed_targets = target_index.withColumn(
            "end", _explode_affix_keys(col("other_stem"))
        )
        seed_targets = top_k_per_group(
            seed_targets, ["block", "end"], ["ids"], self.keep
        ).drop("rank")
        keyed_probes = probes.withColumn("end", _explode_affix_keys(col("stem")))
        seed_matches = self._rank(
            _score_pairs(
                lookup_join(keyed_probes, seed_targets, ["block", "end"], "inner")
            )
        )

        def value_at_rank(rank: int, column: str) -> Column:
            return F.max(when(col("rank") == rank, col(column)))

        cutoff_score = value_at_rank(1 if self.only_best else self.keep, "score")
        cutoff_id = when(
            value_at_rank(self.keep, "score") == cutoff_score,
            value_at_rank(self.keep, "id"),
        )
        bounds = seed_matches.groupBy("name").agg(
            *alias_columns(reached=cutoff_score, full_at=cutoff_id)
        )
        tightened = {
            "bound": greatest("bound", "reached"),
            "last_id": least("last_id", "full_at"),
        }
        return (
            probes.join(bounds, "name", "left")
            .withColumns(tightened)
            .select(probes.columns)
        )

    def _within_bounds(self, probes: DataFrame, target_index: DataFrame) -> DataFrame:
        """Return all pairs that meet their bound, plus some duplicates and false positives."""
        target_index = target_index.withColumns(
            {
                "length": F.length("other_stem"),
                "other_letters": _character_bitmask("other_stem"),
            }
        )
        target_lengths = target_index.select("block", "length").distinct()
        max_length = F.length("block") + greatest(F.length("stem"), "length")
        max_edits = floor((1 - col("bound") + 2 * _FLOAT_TOLERANCE) * max_length).cast(
            "int"
        )
        max_segments = least(
            floor(col("length") / _MIN_SEGMENT_LENGTH), lit(_MAX_SEGMENTS)
        )
        probes = probes.withColumn("letters", _character_bitmask("stem"))
        probe_side = (
            lookup_join(probes, target_lengths, "block", "inner")
            .withColumns(
                {
                    "edits": max_edits,
                    "cuts": when(max_edits < max_segments, max_edits + 1).otherwise(0),
                }
            )
            .filter(F.abs(F.length("stem") - col("length")) <= col("edits"))
        )
        probe_side = materialize(probe_side, "name-bounds")

        segmentations = probe_side.select("block", "length", "cuts").distinct()
        target_side = lookup_join(
            target_index, segmentations, ["block", "length"], "inner"
        )
        # Maximum number of edits before and after the first unchanged segment.
        edits_before = col("segment")
        edits_after = col("edits") - col("segment")
        length_diff = F.length("stem") - col("length")
        shifts = sequence(
            greatest(-edits_before, length_diff - edits_after),
            least(edits_before, length_diff + edits_after),
        )
        sides = [
            _explode_segment_keys(probe_side, "stem", shifts),
            _explode_segment_keys(target_side, "other_stem", lit([0])),
        ]
        sides = materialize_concurrently(sides, "segments")
        return tiled_join(*sides, ["block", "key"], self.tile_rows).filter(
            "greatest(bit_count(letters & ~other_letters), bit_count(other_letters & ~letters))"
            " <= edits"
        )

    def _rank(self, scored: DataFrame) -> DataFrame:
        """Keep the top matches per name, pruning map-side. Duplicate pairs share a rank."""
        rank = dense_rank().over(
            Window.partitionBy("name").orderBy(desc("score"), "id")
        )
        return scored.withColumn("rank", rank).filter(col("rank") <= self.keep)


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Return ``(name, score, id)`` for the pairs that meet their bound.

    Only the stems are compared, since the shared last word adds nothing to the edit distance.
    """
    lengths = [
        F.length("block") + F.length(stem_col) for stem_col in ("stem", "other_stem")
    ]
    threshold = col("bound") - _FLOAT_TOLERANCE
    score = 1 - levenshtein("stem", "other_stem") / greatest(*lengths)
    return (
        pairs.filter(least(*lengths) >= threshold * greatest(*lengths))
        .withColumn("score", evaluate_once(score))
        .filter(col("score") >= threshold)
        .withColumn("id", explode("ids"))
        .filter((col("score") > col("bound")) | (col("id") <= col("last_id")))
        .select("name", "score", "id")
    )


def _explode_affix_keys(stem: Column) -> Column:
    """Explode a stem into join keys shared by equal-length stems with a common prefix or suffix."""
    affixes = [
        affix_fn(stem, lit(length))
        for length in _AFFIX_LENGTHS
        for affix_fn in (left, right)
    ]
    keys = (xxhash64(F.length(stem), affix) for affix in affixes)
    return explode(array_distinct(array(lit(0), *keys)))


def _explode_segment_keys(df: DataFrame, stem_col: str, shifts: Column) -> DataFrame:
    """Explode each row into one join ``key`` per segment and shift.

    Segment positions are those of a target of ``length``. When ``cuts`` is 0 there is a single
    empty segment, so the name joins to every target of that length.
    """
    num_segments = greatest("cuts", lit(1))
    start, end = (
        floor((col("segment") + n) * col("length") / num_segments) for n in (0, 1)
    )
    segment_length = when(col("cuts") > 0, end - start).otherwise(0).cast("int")
    offset = (start + col("shift")).cast("int")
    segments = (
        df.withColumn("segment", explode(sequence(lit(0), num_segments - 1)))
        .withColumn("shift", explode(shifts))
        .filter(offset.between(0, F.length(stem_col) - segment_length))
    )
    key = xxhash64(
        "length", "cuts", "segment", substring(stem_col, offset + 1, segment_length)
    )
    return segments.withColumn("key", key).drop("length", "cuts", "segment", "shift")


def _character_bitmask(text_col: str) -> Column:
    """Return a bitmask of a string's characters. Each bit another string lacks implies an edit."""
    zero = lit(0).cast("bigint")
    return aggregate(
        split(text_col, ""),
        zero,
        lambda mask, c: mask.bitwiseOR(
            call_function("shiftleft", zero + 1, F.ascii(c) % 61)
        ),
    )


def _filter_by_blocks(names: DataFrame, blocks: DataFrame) -> DataFrame:
    return lookup_join(names, blocks, "block", "left_semi")


def _split_last_word(names: DataFrame) -> DataFrame:
    last_word = substring_index("name", " ", -1)
    stem = left("name", F.length("name") - F.length(last_word))
    return names.withColumns({"block": last_word, "stem": stem})
