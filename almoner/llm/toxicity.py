"""Toxicity scoring with a bidirectional GRU and attention pooling.

Each word is represented by a word embedding and a character n-gram embedding, so out-of-vocabulary
and inflected words also contribute. The model is trained in NumPy on a bounded sample of labelled
rows. Inference scores every overlapping window of every text without a shuffle, and a text's score
is the maximum over its windows.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from almoner.functions.columns import alias_columns
from almoner.llm.corpus import text_or_empty
from almoner.llm.frames import create_literal_df
from almoner.llm.kernels.window_model import WindowModel
from almoner.llm.toxicity_training import TrainingSettings, fit
from almoner.sources.scratch import materialize


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> WindowModel:
    """Train a model to predict ``labels(doc_id, toxic)`` from only the texts in ``docs(doc_id, text)``.

    At most ``settings.max_examples`` texts and ``settings.max_bytes`` bytes are sampled per class,
    by id hash. Labels other than 0 and 1 and labels without a document are dropped. An id with both
    labels is treated as toxic, and an id with several texts uses the first in code point order.
    """
    sampled_labels = broadcast(_sample_labeled_documents(docs, labels, settings))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = materialize(
        texts.groupBy("lot", "toxic").agg(F.min("text").alias("text")), "examples"
    )

    row_counts = Counter()
    byte_counts = Counter()
    selected_keys = []
    for sample_key, label, n_bytes in sorted(
        texts.select("lot", "toxic", octet_length("text")).collect()
    ):
        if (
            row_counts[label] < settings.max_examples
            and byte_counts[label] + n_bytes <= settings.max_bytes
        ):
            row_counts[label] += 1
            byte_counts[label] += n_bytes
            selected_keys.append({"lot": sample_key})

    selected_df = broadcast(
        create_literal_df(docs.sparkSession, selected_keys, "lot bigint")
    )
    sample = texts.join(selected_df, "lot", "left_semi").toArrow().sort_by("lot")
    return fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, settings
    )


def score_toxicity(docs: DataFrame, model: WindowModel) -> DataFrame:
    """Return a ``score`` from 0 to 1 and the most toxic window per row of ``docs(doc_id, text)``.

    ``worst_word`` is the zero-based index of that window's first word; the earliest window wins
    ties. A word is a run of letters and digits, and long runs count as one word per 64 bytes. Null
    and empty texts are scored as one empty window. Every row is scored, including duplicates and
    rows with a null id. Other columns are ignored; empty input returns no rows.
    """
    texts = docs.select(
        alias_columns(doc_id=col("doc_id").cast("bigint"), text=text_or_empty())
    )
    return texts.mapInArrow(
        model.score, "doc_id bigint, score double, worst_word bigint"
    )


def _sample_labeled_documents(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample slightly more than ``max_examples`` documents per class, as ``(doc_id, toxic, lot)``."""
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    doc_labels = materialize(doc_labels, "labels")
    is_toxic = col("toxic") == 1
    n_toxic, n_clean = doc_labels.select(
        count_if(is_toxic), count_if(~is_toxic)
    ).first()
    target_size = settings.max_examples + 5 * math.isqrt(settings.max_examples) + 5
    sample_key = xxhash64("doc_id", lit(settings.seed))
    class_size = when(is_toxic, n_toxic).otherwise(n_clean)
    sample = doc_labels.withColumn("lot", sample_key).filter(
        pmod("lot", class_size) < target_size
    )
    return sample.orderBy("lot").limit(3 * target_size)
