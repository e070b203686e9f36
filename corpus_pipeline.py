"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns and update ``n_chars`` whenever the text changes.
The first stage drops null and empty texts, the second drops duplicate rows, and all five accept
an empty table. Each operator's docstring describes how it handles such rows when run standalone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from tillmark.llm.mixing import apply_mix, plan_mix
from tillmark.llm.packing import pack_pieces, tokenize_into_pieces
from tillmark.llm.quality import clean_documents
from tillmark.llm.queries import SEQUENCE_TOKENIZER
from tillmark.llm.secret_scan import redact_secrets
from tillmark.llm.simhash import drop_near_duplicates
from tillmark.llm.tokenizing import get_tokenizer_path
from tillmark.sources.readers import get_table_path
from tillmark.sources.scratch import keeps_only_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and documents that are short, repetitive or lose too much text."""
    return _update_char_counts(clean_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the minimum ``doc_id`` per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder without dropping any documents."""
    return _update_char_counts(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights, preserving ``doc_id``."""
    return apply_mix(docs, plan_mix(docs, weights=(5, 2, 1), max_copies=3))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each copy, with token IDs and 2,048-token sequence position."""
    packed = pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(SEQUENCE_TOKENIZER))
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, *position_cols, "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))
