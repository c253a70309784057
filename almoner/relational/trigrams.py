"""Exact best-match search by trigram Jaccard similarity, using prefix filtering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    get,
    least,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from almoner.functions.columns import evaluate_once, alias_columns
from almoner.relational.joins import TILE_ROWS, lookup_join, tiled_join
from almoner.relational.ranking import first_per_key
from almoner.sources.scratch import materialize, materialize_concurrently

# Names with more trigrams than this would generate too many pairs, so they join on single trigrams.
_MAX_PAIRED_SIZE = 30
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrigramMatcher:
    """Finds the most similar target for each name, with a similarity of at least ``min_similarity``.

    Uses prefix filtering: with trigrams sorted by ascending frequency, two similar names must share
    trigrams near the start of both lists (Xiao et al., WWW 2008). The join key is a pair of those
    trigrams, so a common substring such as a frequent surname does not generate candidates on its
    own. Keys that are still skewed are spread across tasks by a tiled join; no candidate is dropped.
    """

    min_similarity: float = 0.7
    tile_rows: int = TILE_ROWS

    def run(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Match ``probes(name)`` to ``targets(name, id)``, returning ``(name, id, similarity)``."""
        has_trigram = length("name") >= 3
        targets = (
            targets.filter(has_trigram).groupBy("name").agg(F.min("id").alias("id"))
        )
        probes = probes.filter(has_trigram).distinct().withColumn("is_probe", lit(True))
        names = materialize(probes.join(targets, "name", "full"), "names")
        exact_matches = names.filter("is_probe").select(
            "name", "id", *alias_columns(similarity=lit(1.0))
        )

        sorted_trigrams = materialize(_sort_trigrams_by_frequency(names), "trigrams")
        probe_side, target_side = materialize_concurrently(
            [
                self._with_keys(
                    sorted_trigrams.filter("id IS NULL").drop("id"), reach=1
                ),
                self._with_keys(
                    sorted_trigrams.dropna().drop("name"), reach=1 / self._floor
                ),
            ],
            "trigram-keys",
        )
        target_side = target_side.withColumnsRenamed(
            {"grams": "other_grams", "at_most": "other_at_most"}
        )
        matches = self._verify(
            tiled_join(probe_side, target_side, ["key"], self.tile_rows)
        )
        best_matches = first_per_key(matches, ["name"], [desc("similarity"), "id"])
        return exact_matches.dropna().unionByName(best_matches)

    @property
    def _floor(self) -> float:
        return self.min_similarity - _FLOAT_TOLERANCE

    def _with_keys(self, names: DataFrame, reach: float) -> DataFrame:
        """Explode each name into one row per prefix join ``key``.

        ``at_most`` is an upper bound on the overlap if the key's trigrams are the first shared
        ones. The probe's trigram count determines whether keys are single trigrams or pairs. A name
        gets both kinds if the counts within a factor of ``reach`` of its own require both.
        """
        size = F.size("grams")
        max_unmatched = (size - ceil(self._floor * size)).cast("int")
        min_size = 1 / self._floor
        max_size = _MAX_PAIRED_SIZE
        uses_pairs = (size * reach > min_size) & (size / reach <= max_size)
        uses_singles = (size / reach <= min_size) | (size * reach > max_size)

        first_pos = col("first")
        second_pos = col("second")
        max_second_pos = when(uses_pairs, least(max_unmatched + 1, size - 1)).otherwise(
            first_pos
        )
        exploded = (
            names.withColumn("first", explode(sequence(lit(0), max_unmatched)))
            .withColumn("second", explode(sequence(first_pos, max_second_pos)))
            .filter((first_pos < second_pos) | uses_singles)
        )
        key = xxhash64(get("grams", first_pos), get("grams", second_pos))
        max_overlap = size - second_pos + (first_pos < second_pos).cast("int")
        return exploded.select(
            *names.columns, *alias_columns(key=key, at_most=max_overlap)
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        total_size = F.size("grams") + F.size("other_grams")
        could_match = least("at_most", "other_at_most") >= total_size * self._floor / (
            1 + self._floor
        )
        overlap = evaluate_once(F.size(array_intersect("grams", "other_grams")))
        return (
            pairs.filter(could_match)
            .withColumn("shared", overlap)
            .select(
                "name",
                "id",
                (col("shared") / (total_size - col("shared"))).alias("similarity"),
            )
            .filter(col("similarity") >= self.min_similarity)
        )


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Return ``(name, id, grams)``, with each name's distinct trigram hashes sorted rarest first."""
    chars = col("letters")
    offsets = sequence(lit(0), F.size(chars) - 3)
    hashes = transform(
        offsets, lambda i: xxhash64(chars[i], chars[i + 1], chars[i + 2])
    )
    tokenized = names.withColumn("letters", evaluate_once(split("name", "")))
    trigrams = tokenized.select(
        "name", "id", explode(array_distinct(hashes)).alias("gram")
    )
    with_counts = lookup_join(
        trigrams, trigrams.groupBy("gram").count(), "gram", "inner"
    )
    sorted_trigrams = sort_array(collect_list(struct("count", "gram")))
    return with_counts.groupBy("name", "id").agg(sorted_trigrams["gram"].alias("grams"))
