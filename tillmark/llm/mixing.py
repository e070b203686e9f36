"""Mix sources to target weights by pivotal dependent rounding, using only built-in expressions.

A source sampled at a rate of 1.3 includes each document once, plus an extra copy with probability
0.3. Independent Bernoulli sampling would miss the target by many documents. Instead, documents are
paired and probability mass is transferred between them until one is rounded to 0 or 1. This
preserves the pair's expected word count, and the undecided document is paired again, up a reduction
tree. Each source therefore ends within half a document of its target.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillmark.llm.expressions import WORD, let, sanitize_text
from tillmark.operators.core.grouping import join_group_values, join_salted
from tillmark.operators.core.ordering import with_position
from tillmark.sources.scratch import materialize

Weights = Sequence[float] | Mapping[str | None, float]

_DOCUMENT_KEYS = ("doc_id", "source")
_CANDIDATE_SCHEMA = "struct<words:long,doc_id:long,mass:double>"


def plan_mix(
    documents: DataFrame,
    weights: Weights = (5, 2, 1),
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies, taken)`` for every input row.

    ``size`` is the word count and ``taken`` is ``copies * size``. See ``add_source_targets`` for
    the weights. Randomness comes from hashes of ``seed`` and ``doc_id``, so the result is
    deterministic regardless of partitioning. Each node of the reduction tree holds about ``fan_in``
    documents, regardless of source size.

    A null source is treated as its own source. Null or empty text has size 0 and no copies. Rows
    with the same ``doc_id`` (including null) and source are rounded as one document and get the
    same ``copies``. Other columns are ignored. Each text, however long, is read once by a single
    task that holds its words in memory. A very long text can leave its source further from the
    target.
    """
    size = regexp_count(sanitize_text("text"), lit(WORD)).cast("long").alias("size")
    doc_sizes = materialize(
        documents.select(col("doc_id").cast("long"), col("source").cast("string"), size)
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    targets = materialize(add_source_targets(sources, weights, budget, max_copies))
    rate = least(try_divide("target", "source_size"), lit(float(max_copies)))
    source_rates = targets.withColumn("rate", rate)
    doc_rates = materialize(
        join_salted(doc_sizes, source_rates, ["source"], ["doc_id"])
    )

    max_source_docs = targets.agg(F.max("documents")).first()[0] or 0
    rounded_up = _sample_extra_copies(
        doc_rates, max_source_docs, seed, fan_in
    ).withColumn("extra", lit(1))
    copies = when(col("size") > 0, floor("rate") + coalesce("extra", lit(0))).otherwise(
        0
    )
    # Use a sort-merge join: Spark underestimates the size of exploded arrays, and these grow with
    # the number of documents.
    return join_group_values(
        doc_rates, rounded_up.hint("merge"), _DOCUMENT_KEYS
    ).select(
        *_DOCUMENT_KEYS,
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``documents`` by its ``copies`` from ``plan_mix``, keeping all columns."""
    rows = documents.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        col("source").cast("string"),
    )
    with_copies = join_group_values(
        rows,
        plan.groupBy(*_DOCUMENT_KEYS).agg(F.max("copies").alias("copies")),
        _DOCUMENT_KEYS,
    )
    non_empty = with_copies.filter(col("row.text").rlike(WORD))
    return non_empty.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def add_source_targets(
    sources: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Add each source's ``target`` to ``(source, source_size)`` rows.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order, nulls last. ``budget`` times the total
    size is allocated in proportion to weight. Each target is capped at ``max_copies`` times the
    source's size, and the excess is redistributed.
    """
    weighted = materialize(_with_weight(sources, weights))
    weight = col("weight")
    max_target = max_copies * col("source_size")
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (max_target <= scale * weight)
        total, capped_count, capped_size, uncapped_weight = weighted.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        scale = (budget * total - capped_size) / uncapped_weight
        prev_capped_count = capped_count
    return weighted.select(
        *sources.columns, least(scale * weight, max_target).alias("target")
    )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    cycle = lit([float(weight) for weight in weights])
    ranked = with_position(sources, [asc_nulls_last("source")])
    return ranked.withColumn(
        "weight", cycle[((col("position") - 1) % len(weights)).cast("int")]
    )


def _sample_extra_copies(
    doc_rates: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return ``(doc_id, source)`` for documents whose fractional copy is rounded up."""
    candidates = (
        doc_rates.filter((col("size") > 0) & (col("rate") % 1 > 0))
        .groupBy(*_DOCUMENT_KEYS, "rate", col("documents").alias("nodes"))
        .agg(F.sum("size").alias("words"))
        .select(
            "source",
            "nodes",
            _make_candidate(col("rate") % 1 * col("words")).alias("open"),
        )
    )
    selected_dfs, n_nodes = [], max_source_docs
    while n_nodes > 1:
        level = materialize(
            _reduce_level(candidates, fan_in, (seed, len(selected_dfs)))
        )
        selected_dfs.append(level.select(explode("won").alias("doc_id"), "source"))
        candidates = level.drop("won")
        n_nodes = -(-n_nodes // fan_in)
    rounded_up = candidates.filter(2 * col("open.mass") >= col("open.words"))
    return reduce(
        DataFrame.union, selected_dfs, rounded_up.select("open.doc_id", "source")
    )


def _make_candidate(mass: Column) -> Column:
    """Build a candidate struct, where ``mass`` is word count times extra-copy probability."""
    return struct("words", "doc_id", mass.alias("mass"))


def _reduce_level(
    candidates: DataFrame, fan_in: int, seeds: tuple[int, int]
) -> DataFrame:
    """Round all but one candidate in each tree node.

    Candidates are processed largest first, so that documents of similar size are paired.
    """
    salt = lit(str(seeds))
    n_nodes = ceil(col("nodes") / fan_in)
    node_id = pmod(xxhash64(salt, lit("node"), "open.doc_id"), n_nodes)
    queues = candidates.groupBy(
        "source", n_nodes.alias("nodes"), node_id.alias("node")
    ).agg(
        sort_array(collect_list(col("open").cast(_CANDIDATE_SCHEMA)), asc=False).alias(
            "queue"
        )
    )

    def merge_candidate(acc: Column, candidate: Column) -> Column:
        hash_bits = xxhash64(salt, lit("duel"), "source", candidate["doc_id"])
        uniform = shiftrightunsigned(hash_bits, 11) / 2.0**53
        return let(
            _pivotal_step(acc["open"], candidate, uniform),
            lambda pair: _record(acc, pair),
        )

    initial = struct(
        col("queue")[0].alias("open"), array().cast("array<long>").alias("won")
    )
    reduced = aggregate(F.slice("queue", 2, F.size("queue")), initial, merge_candidate)
    return queues.select("source", "nodes", inline(array(reduced)))


def _pivotal_step(pivot: Column, candidate: Column, uniform: Column) -> Column:
    """Choose the direction of the mass transfer so that both expected values are preserved."""
    gain = least(pivot["words"] - pivot["mass"], candidate["mass"])
    loss = least(candidate["words"] - candidate["mass"], pivot["mass"])
    return when(
        uniform * (gain + loss) < loss,
        struct(pivot.alias("taker"), candidate.alias("giver")),
    ).otherwise(struct(candidate.alias("taker"), pivot.alias("giver")))


def _record(acc: Column, pair: Column) -> Column:
    """Transfer mass until the recipient is rounded up or the donor is rounded down."""
    recipient, donor = pair["taker"], pair["giver"]
    mass = recipient["mass"] + donor["mass"]
    rounded_up = struct(
        donor.withField("mass", mass - recipient["words"]).alias("open"),
        array_append(acc["won"], recipient["doc_id"]).alias("won"),
    )
    rounded_down = struct(
        recipient.withField("mass", mass).alias("open"), acc["won"].alias("won")
    )
    return when(mass >= recipient["words"], rounded_up).otherwise(rounded_down)
