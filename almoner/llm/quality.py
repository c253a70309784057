"""Quality filtering by weak supervision.

Labeling rules vote good, vote bad or abstain based on text statistics. No ground-truth labels are
needed: expectation-maximisation estimates each rule's accuracy on good and bad texts from the
agreement between rules, and each document is scored by its posterior probability of being good. A
single noisy vote therefore does not reject a document, as it would if every rule had to pass.

The corpus is scanned once, using only built-in functions. The label model is fitted on the frequency
of each vote pattern across all documents; there are at most ``3 ** len(rules)`` patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from almoner.functions.columns import alias_columns
from almoner.llm.corpus import WORD_PATTERN, pack_row, text_or_empty
from almoner.llm.frames import bind_once
from almoner.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelingRule:
    """A pair of SQL predicates over the text counts. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabelingRule("length", f"n_words < {MIN_WORDS}", "n_words >= 50"),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
    ),
    LabelingRule(
        "symbols_per_word", "n_symbols > 0.25 * n_words", "n_symbols < 0.05 * n_words"
    ),
    LabelingRule(
        "symbol_share", "n_symbols > 0.05 * word_chars", "n_symbols < 0.01 * word_chars"
    ),
    LabelingRule(
        "mark_share", "n_marks > 0.2 * word_chars", "n_marks < 0.1 * word_chars"
    ),
    LabelingRule(
        "capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.1 * word_chars"
    ),
    LabelingRule(
        "exclamations",
        "n_exclamations > 0.3 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    LabelingRule(
        "duplicate_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines >= 3",
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.25 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct_words < 1.5 * sqrt(n_words)",
        "n_distinct_words > 3 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class RuleAccuracy:
    """A rule's accuracy on good texts and on bad texts, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's contribution to the log odds that a text is good."""
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad) if vote == BAD else 0.0


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts and per-rule accuracies. Rule errors are assumed independent."""

    good_share: float
    accuracies: tuple[RuleAccuracy, ...]

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a text with these votes is good."""
        log_likelihood_ratio = sum(
            accuracy.evidence(vote) for accuracy, vote in zip(self.accuracies, votes)
        )
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-log_likelihood_ratio))

    def probability_column(self, votes: Column) -> Column:
        """Return :meth:`probability` as a column expression over an array of votes."""
        log_likelihood_ratio = sum(
            get(
                lit([accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)]),
                votes[i] - BAD,
            )
            for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + (1 / self.good_share - 1) * exp(-log_likelihood_ratio))


# Priors: most texts are good, a rule rarely flags a good text, and each rule detects only one
# kind of bad text.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY = RuleAccuracy(on_good=0.98, on_bad=0.35)


def assess_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the counts, votes, ``probability`` and filter flags for each row of ``docs(doc_id, text)``.

    ``base_failed`` flags texts that are too short or too repetitive regardless of the votes.
    ``kept`` flags the remaining texts whose probability is at least ``min_probability``.

    Null text is treated as empty and fails. Long texts are not truncated. Every row is scored and
    counted separately, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces empty output.
    """
    return _score_documents(docs, col("doc_id"), rules, min_probability)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns and without shuffling them."""
    return (
        _score_documents(docs, pack_row(), rules, min_probability)
        .filter("kept")
        .select("row.*")
    )


def fit_label_model(
    pattern_counts: Mapping[Votes, int],
    n_rules: int,
    prior_weight: float = 0.005,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the number of texts per vote pattern.

    The priors are weighted as a ``prior_weight`` fraction of the texts. This prevents a clean
    corpus, however large, from being split into two classes on an irrelevant feature.
    """
    n_texts = sum(pattern_counts.values())
    pseudo_count = 5 + prior_weight * n_texts

    def estimate_accuracy(
        class_counts: Mapping[Votes, float], rule_index: int, label: int, prior: float
    ) -> float:
        n_correct = sum(
            count for votes, count in class_counts.items() if votes[rule_index] == label
        )
        n_voted = sum(
            count
            for votes, count in class_counts.items()
            if votes[rule_index] != ABSTAIN
        )
        return (n_correct + prior * pseudo_count) / (n_voted + pseudo_count)

    model = LabelModel(_PRIOR_GOOD_FRACTION, (_PRIOR_ACCURACY,) * n_rules)
    good_counts = dict.fromkeys(pattern_counts, math.inf)
    for _ in range(max_iterations):
        prev_counts, good_counts = good_counts, {
            votes: n * model.probability(votes) for votes, n in pattern_counts.items()
        }
        if all(
            abs(good_counts[votes] - prev_counts[votes]) < 1e-7 * n
            for votes, n in pattern_counts.items()
        ):
            break
        bad_counts = {
            votes: n - good_counts[votes] for votes, n in pattern_counts.items()
        }
        model = LabelModel(
            (sum(good_counts.values()) + _PRIOR_GOOD_FRACTION * pseudo_count)
            / (n_texts + pseudo_count),
            tuple(
                RuleAccuracy(
                    estimate_accuracy(
                        good_counts, rule_index, GOOD, _PRIOR_ACCURACY.on_good
                    ),
                    estimate_accuracy(
                        bad_counts, rule_index, BAD, _PRIOR_ACCURACY.on_bad
                    ),
                )
                for rule_index in range(n_rules)
            ),
        )
    return model


def compute_text_counts(text: Column) -> Column:
    """Return a struct of the text counts available to labeling rules."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_marks": count_matches(r"\p{Punct}"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    words_expr = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_expr = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        words_expr,
        lambda words: bind_once(lines_expr, lambda lines: build_counts(words, lines)),
    )


def _score_documents(
    docs: DataFrame,
    passthrough_col: Column,
    rules: Sequence[LabelingRule],
    min_probability: float,
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules, not {len(rules)}")
    counts_df = docs.select(
        passthrough_col, inline(array(compute_text_counts(text_or_empty())))
    )
    votes_df = materialize(counts_df, "text-counts").withColumn(
        "votes", array(*map(LabelingRule.vote, rules))
    )

    pattern_counts = {
        tuple(votes): n
        for votes, n in sorted(votes_df.groupBy("votes").count().collect())
    }
    model = fit_label_model(pattern_counts, len(rules))

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    scored_df = votes_df.withColumns(
        {
            "probability": model.probability_column(col("votes")),
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        }
    )
    return scored_df.withColumn(
        "kept", ~scored_df.base_failed & (scored_df.probability >= min_probability)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate n-gram. Texts without duplicates skip the sort."""

    def ngram_at(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = lit(REPEAT_WINDOW)
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), ngram_size)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(alias_columns(window=ngram, start=i))
        )
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats,
            bind_once(
                bind_once(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        )

    last_start = size(words) - REPEAT_WINDOW
    ngrams_expr = transform(sequence(lit(0), last_start), ngram_at)
    return coalesce(when(last_start > 0, bind_once(ngrams_expr, count_repeats)), lit(0))
