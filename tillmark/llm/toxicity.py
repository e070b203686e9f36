"""Full-text toxicity scoring with a recurrent network trained on a bounded sample."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    octet_length,
    xxhash64,
)

from tillmark.llm.buffers import slice_batches
from tillmark.llm.expressions import sanitize_text
from tillmark.llm.toxicity_model import NetworkSettings, ToxicityModel, train_model
from tillmark.sources.scratch import materialize

DEFAULT_SETTINGS = NetworkSettings()


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 2000,
    max_bytes_per_class: int = 8 << 20,
    settings: NetworkSettings = DEFAULT_SETTINGS,
) -> ToxicityModel:
    """Train a toxicity model from ``(doc_id, toxic)`` labels, using only the documents' ``text``.

    Documents are sampled by a hash of ``doc_id`` and never truncated. Each class is capped at
    ``max_texts_per_class`` and ``max_bytes_per_class``, which also bounds the model size. Texts
    larger than one eighth of the byte limit are excluded so they cannot dominate the sample.
    Null labels and IDs are dropped, and a document with conflicting labels counts as toxic. With
    fewer than two classes, the model predicts the smoothed toxic rate for any text with a word.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labeled_df = materialize(
        labels_by_doc.agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", xxhash64("doc_id"))
    )
    toxic_count, total_count = labeled_df.agg(count_if("toxic"), count("*")).first()
    clean_df, toxic_df = (
        labeled_df.filter(col("toxic") == label)
        .orderBy("lot", "doc_id")
        .limit(max_texts_per_class)
        for label in (False, True)
    )
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))
    text_bytes = octet_length("text")
    sort_cols = ("lot", "doc_id", "text")
    sampled_df = texts_df.join(broadcast(clean_df.union(toxic_df)), "doc_id")
    sampled_df = sampled_df.filter(text_bytes <= max_bytes_per_class / 8)
    cumulative_bytes = (
        F.sum(text_bytes)
        .over(Window.partitionBy("toxic").orderBy(*sort_cols))
        .alias("so_far")
    )
    capped_df = (
        sampled_df.distinct()
        .select("*", cumulative_bytes)
        .filter(col("so_far") <= max_bytes_per_class)
    )
    sample = capped_df.toArrow().sort_by([(name, "ascending") for name in sort_cols])
    is_toxic = np.array(sample["toxic"].to_pylist(), bool)
    toxic_rate = (toxic_count + 1) / (total_count + 3)
    return train_model(sample["text"].combine_chunks(), is_toxic, toxic_rate, settings)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` per input row, using the text's highest window score (0 to 1).

    Text that is null, empty or has no words scores 0. Scoring requires no shuffle, and duplicate
    rows and null IDs are preserved. Other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(model)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = cloudpickle.loads(broadcast_model.value)
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": local_model.score(batch["text"])}
            )

    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(score_partition, "doc_id long, score double")
