"""Queries that run the operators on an input directory's tables with production settings.

Large outputs such as token ids are reported as checksums.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    get,
    lit,
    lower,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from tillmark.llm.embedding_dedup import group_similar_embeddings
from tillmark.llm.mixing import plan_mix
from tillmark.llm.packing import pack_pieces, tokenize_into_pieces
from tillmark.llm.page_differencing import extract_main_text
from tillmark.llm.quality import assess_quality
from tillmark.llm.quantization import quantize_vectors
from tillmark.llm.simhash import find_simhash_groups
from tillmark.llm.token_files import read_token_files, write_token_files
from tillmark.llm.tokenizing import get_tokenizer_path
from tillmark.llm.toxicity import fit_toxicity, score_toxicity
from tillmark.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    fit_url_model,
    classify_urls,
)
from tillmark.llm.vectors import to_fixed_point, filter_valid_vectors
from tillmark.llm.whitening import fit_whitening, identity_error, whiten
from tillmark.operators.core.grouping import join_salted
from tillmark.sources.readers import get_table_path
from tillmark.sources.scratch import materialize, new_scratch_path, scratch_scope

SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
EXPORT_TOKENIZER = "word_bpe_49k.json"
NUM_FOLDS = 5
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(_table(spark, input_dir, "pages"))


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    tokenizer = get_tokenizer_path(SEQUENCE_TOKENIZER, tokenizer_dir)
    return pack_pieces(
        _replace_ids_with_checksum(
            tokenize_into_pieces(_documents(spark, input_dir), tokenizer)
        )
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 5, 2, 1."""
    plan = plan_mix(_documents(spark, input_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after line-level cleaning."""
    assessed_df = assess_quality(_documents(spark, input_dir))
    metrics_df = assessed_df.withColumn(
        "n_failed_lines", size("failed_rules").cast("long")
    )
    return metrics_df.drop("failed_rules", "clean_text")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fold (20%)."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    documents = _documents(spark, input_dir)
    model = fit_toxicity(
        documents, _table(spark, input_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_simhash_groups(
        _documents(spark, input_dir), shingle_words=3, max_distance=3
    )


def exported_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents to token files, then read them back and report their checksums."""
    export_dir = output_dir or new_scratch_path(spark)
    tokenizer = get_tokenizer_path(EXPORT_TOKENIZER, tokenizer_dir)
    write_token_files(_documents(spark, input_dir), export_dir, tokenizer, end_id=1)
    return _replace_ids_with_checksum(read_token_files(spark, export_dir))


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity >= 0.98, and its group."""
    return group_similar_embeddings(
        _table(spark, input_dir, "embeddings"), min_cosine=0.98
    )


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's top 16 whitened components, fitted on deduplicated fixed-point vectors.

    The fixed-point encoding uses a scale of 64 and an offset of one million. ``deviation`` is the
    exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    """
    fixed_point = to_fixed_point(col("embedding"), scale=64, offset=1_000_000).alias(
        "embedding"
    )
    embeddings = _table(spark, input_dir, "embeddings")
    valid_df, _ = filter_valid_vectors(
        materialize(embeddings.select("vec_id", fixed_point))
    )
    with scratch_scope():
        distinct_df = materialize(valid_df.select("embedding").distinct())
        model = fit_whitening(distinct_df, components=16)
        error = identity_error(distinct_df, model)
        deviation = _scaled_squared_deviation(distinct_df, model.count)
    whitened_df = whiten(valid_df, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    components_df = whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "whitened")
    )
    return components_df.select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "at").alias(
            "explained"
        ),
        lit(error).cast("double").alias("identity_error"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, or with trees trained on the rule-labeled URLs."""
    pages = _table(spark, input_dir, "pages")
    model = fit_url_model(apply_url_rules(pages, URL_RULES))
    return classify_urls(pages, model, URL_RULES).drop("url")


def compressed_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each vector as eight codebook indices, with per-vector and per-label squared error."""
    quantized = quantize_vectors(_table(spark, input_dir, "embeddings"), keep=["label"])
    label_errors = quantized.rows.groupBy("label").agg(
        try_sum("error").alias("label_error")
    )
    serialized_codebooks = ",".join(map(str, quantized.codebooks.ravel()))
    return join_salted(
        quantized.rows, materialize(label_errors), ["label"], ["vec_id"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def _scaled_squared_deviation(training_df: DataFrame, count: int) -> Column:
    """Sum ``(count * value - training sum) ** 2`` over an integer ``embedding``'s dimensions."""
    values = training_df.select(posexplode("embedding").alias("place", "value"))
    sums = [
        total
        for _, total in sorted(values.groupBy("place").agg(try_sum("value")).collect())
    ]
    deviations = zip_with(
        "embedding",
        lit(sums).cast("array<long>"),
        lambda value, total: try_subtract(try_multiply(value, lit(count)), total),
    )
    zero = lit(0).cast("long")
    return aggregate(deviations, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(input_dir, name))


def _documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "documents")


def _replace_ids_with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")
