"""Main-text extraction by nearest-URL page differencing.

Pages that are adjacent in a site's URL order share a template. Each page's text lines are aligned
with those of its nearest neighbors by longest common subsequence, and the shared lines are removed.
Markup heuristics remove the boilerplate that differencing cannot detect, such as ads and comments
that differ on every page.

Duplicate pages reveal nothing about the template, so neighbors are chosen among *stories*, which
are clusters of near-duplicate pages. A line is *common* if it appears on at least 80% of a host's
distinct pages, and on at least three, and no other line of the page is more frequent. If over 80%
of a page's remaining text also recurs on the host, the longest such line is its story key. Any
other page forms its own story.

Join keys can be heavily skewed: one line, story or layout may cover a third of all pages. Each
aggregate on these keys therefore collects the salts of its rows and is joined back once per salt.
"""

from os.path import commonprefix
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from tillmark.llm.alignment import find_lcs_indices
from tillmark.llm.expressions import let, explode_salts, compute_salt, sanitize_text
from tillmark.llm.html_lines import extract_page_lines
from tillmark.operators.core.ordering import with_position
from tillmark.sources.scratch import materialize

_LINE_TYPE = pa.struct({"hash": pa.int64(), "size": pa.int32(), "is_prose": pa.bool_()})
_OUTLINE_TYPE = pa.struct(
    {
        **dict.fromkeys(("layout", "host", "frame"), pa.int64()),
        "path": pa.string(),
        "lines": pa.list_(_LINE_TYPE),
    }
)
_TEXTS_TYPE = pa.struct({"layout": pa.int64(), "texts": pa.list_(pa.string())})
_TEMPLATE_TYPE = pa.struct(
    {
        **dict.fromkeys(("circle", "story"), pa.int64()),
        **dict.fromkeys(("salts", "template"), pa.list_(pa.int64())),
    }
)
_MAJORITY_THRESHOLD = 0.8
_MIN_COMMON_PAGES = 3


def extract_main_text(
    pages: DataFrame, partners: int = 2, block_pages: int = 1024
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars, n_shared_lines)`` per ``(page_id, url, html)`` row.

    Each story is represented by its first path and compared with the ``partners`` neighbors that
    share the longest path prefix with it, with ties broken by distance in path order. This is done
    twice: across the whole host, and among its pages with the same first and last line, in case the
    host has several templates. A line is removed if it aligns with all neighbors in either group;
    lines marked up as prose must also be common. Removal is skipped where it would drop a page's
    story line or all of its lines. ``n_shared_lines`` counts the lines removed by differencing.

    Only line hashes are sorted, into ranges and then overlapping blocks of ``block_pages``, so a
    host of any size is spread over many tasks and the result does not depend on partitioning.
    Pages are parsed twice to avoid shuffling HTML. Each page, however long, is held in memory by
    one task, and alignment cost is the product of its recurring line count and its neighbor's.

    Null or empty HTML yields empty text. A page without a usable URL, or the only page on its host,
    is filtered by markup alone. Equal paths are ordered by ``page_id``, duplicate rows are
    preserved, and other columns are ignored.
    """
    if partners > block_pages:
        raise ValueError("partners must not exceed block_pages")
    salt = compute_salt(pages, "page_id", "url").alias("salt")
    outlines = pages.select(
        col("page_id").alias("id"),
        salt,
        _parse_page_fields(_OUTLINE_TYPE).alias("page"),
    )
    layouts = materialize(_deduplicate_layouts(outlines.select("id", "salt", "page.*")))
    clustered = materialize(_with_stories(_with_recurring_lines(layouts)))
    shared_lines = materialize(
        explode_salts(_find_shared_lines(clustered, partners, block_pages))
    )

    texts = pages.select(
        "page_id", "url", salt, _parse_page_fields(_TEXTS_TYPE).alias("page")
    )
    joined = texts.select("*", "page.*").join(shared_lines, ["layout", "salt"], "left")
    indices = transform("texts", lambda _, i: i)
    removed = coalesce("shared", array())
    content_lines = transform(array_except(indices, removed), lambda i: get("texts", i))
    text = let(
        array_join(content_lines, "\n"),
        lambda text: struct(
            text.alias("text"), length(text).cast("long").alias("n_chars")
        ),
    )
    n_shared_lines = F.size(removed).cast("long").alias("n_shared_lines")
    return joined.select("page_id", "url", inline(array(text)), n_shared_lines)


def _deduplicate_layouts(outlines: DataFrame) -> DataFrame:
    """Deduplicate a host's pages with identical lines, keeping the smallest ``address``."""
    address = F.min(struct("path", "id")).alias("address")
    first_values = (first(name).alias(name) for name in ("host", "frame", "lines"))
    layouts = outlines.groupBy("layout").agg(
        address, collect_set("salt").alias("salts"), *first_values
    )
    return layouts.where(F.size("lines") > 0)


def _with_recurring_lines(layouts: DataFrame) -> DataFrame:
    """Replace ``lines`` with their total ``size`` and the ``recurring`` subset.

    Only recurring lines can align. The host hash is counted as an extra line in every layout, which
    gives the number of layouts per host.
    """
    salted = layouts.withColumn("salt", compute_salt(layouts, "layout"))
    hashes = explode(array_union("lines.hash", array("host"))).alias("hash")
    counts = (
        salted.select(hashes, "salt")
        .groupBy("hash")
        .agg(count("*").alias("count"), collect_set("salt").alias("salts"))
    )
    page = struct(
        "address", "salts", "host", "frame", _total_size(col("lines")).alias("size")
    )
    lines = salted.select("layout", "salt", posexplode("lines").alias("number", "line"))
    hosts = salted.select(
        "layout", "salt", col("host").alias("hash"), page.alias("page")
    )
    line = when(isnull("page"), struct("number", "hash", "size", "is_prose", "count"))
    return (
        lines.select("layout", "salt", "number", "line.*")
        .unionByName(hosts, allowMissingColumns=True)
        .join(
            materialize(explode_salts(counts.where(col("count") > 1))), ["hash", "salt"]
        )
        .groupBy("layout")
        .agg(
            first("page", ignorenulls=True).alias("page"),
            F.max("count").alias("host_layouts"),
            sort_array(collect_list(line)).alias("recurring"),
        )
        .select("layout", "page.*", "host_layouts", "recurring")
    )


def _with_stories(layouts: DataFrame) -> DataFrame:
    """Add ``is_common`` to each recurring line, and a ``story`` key (a line or layout hash)."""

    def flag_common_lines(min_count: Column) -> Column:
        return transform(
            "recurring",
            lambda line: line.withField("is_common", line.count >= min_count),
        )

    thresholds = (
        array_max("recurring.count"),
        _MAJORITY_THRESHOLD * col("host_layouts"),
        lit(_MIN_COMMON_PAGES),
    )
    flagged = let(greatest(*thresholds), flag_common_lines)
    duplicated = F.filter("recurring", lambda line: ~line.is_common)
    content_size = col("size") - _total_size(col("recurring")) + _total_size(duplicated)
    sort_keys = transform(
        duplicated, lambda line: struct(line.size, line.hash.alias("hash"))
    )
    story = when(
        _total_size(duplicated) > _MAJORITY_THRESHOLD * content_size,
        array_max(sort_keys)["hash"],
    )
    return layouts.withColumn("recurring", flagged).withColumn(
        "story", coalesce(story, "layout")
    )


def _find_shared_lines(
    layouts: DataFrame, partners: int, block_pages: int
) -> DataFrame:
    """Return ``(layout, salts, shared)``, where ``shared`` holds the indices of lines to remove.

    Layouts with no lines to remove are omitted.
    """
    exploded = layouts.withColumn("circle", explode(array("host", "frame")))
    salted = exploded.withColumn("salt", compute_salt(layouts, "layout"))
    templates = materialize(
        explode_salts(_build_templates(salted, partners, block_pages))
    )
    indices = arrow_udf(_match_template_lines, "array<int>")(
        "recurring", "template", "story"
    )
    matched = salted.join(templates, ["circle", "story", "salt"]).withColumn(
        "places", indices
    )
    line = explode(transform("places", lambda i: get("recurring", i))).alias("line")
    lines = matched.select("layout", "salts", "size", line)
    removals = lines.groupBy("layout", "salts", "size").agg(
        collect_set("line").alias("gone")
    )
    leaves_text = _total_size(col("gone")) < col("size")
    return removals.where(leaves_text).select(
        "layout", "salts", col("gone.number").alias("shared")
    )


def _build_templates(layouts: DataFrame, partners: int, block_pages: int) -> DataFrame:
    """Build a template for each comparison group (``circle``) and story.

    The template is the lines that the story's first page shares with all its nearest neighbors.
    """
    first_page = F.min(
        struct("address.*", "layout", col("recurring.hash").alias("hashes"))
    )
    stories = layouts.groupBy("circle", "story").agg(
        first_page.alias("first"), collect_set("salt").alias("salts")
    )
    ordered = with_position(
        stories.select(
            "circle", "story", "salts", "first.path", "first.id", "first.hashes"
        ),
        ["circle", "path", "id", "story"],
    )
    offsets = (-partners, 0, partners)
    block_ids = [floor((col("position") + offset) / block_pages) for offset in offsets]
    with_overlap = ordered.withColumn(
        "block", explode(array_distinct(array(*block_ids)))
    )

    def infer_block_templates(block: pa.Table) -> pa.Table:
        rows = block.sort_by("position").to_pylist()
        results = []
        for i, page in enumerate(rows):
            if page["hashes"] and page["position"] // block_pages == page["block"]:
                candidates = (
                    rows[max(i - partners, 0) : i] + rows[i + 1 : i + 1 + partners]
                )
                if template := _infer_page_template(page, candidates, partners):
                    results.append(
                        (page["circle"], page["story"], page["salts"], template)
                    )
        return pa.Table.from_struct_array(pa.array(results, _TEMPLATE_TYPE))

    grouped = with_overlap.drop("id", "group_size").groupBy("block")
    return grouped.applyInArrow(infer_block_templates, from_arrow_type(_TEMPLATE_TYPE))


def _infer_page_template(
    page: dict, candidates: list[dict], partners: int
) -> list[int]:
    """Return the hashes of the page's lines that align with all its nearest neighbors.

    The common prefix only shrinks with distance in path order, so there is no better neighbor
    outside ``candidates``.
    """

    def distance_key(other: dict) -> tuple[int, int]:
        prefix = commonprefix([page["path"], other["path"]])
        return -len(prefix), abs(other["position"] - page["position"])

    neighbors = sorted(
        (row for row in candidates if row["circle"] == page["circle"]), key=distance_key
    )
    aligned = [
        set(find_lcs_indices(page["hashes"], row["hashes"]))
        for row in neighbors[:partners]
    ]
    return [page["hashes"][i] for i in sorted(set.intersection(*aligned or [set()]))]


def _match_template_lines(
    recurring: pa.Array, templates: pa.Array, stories: pa.Array
) -> pa.Array:
    """Return the indices of each page's recurring lines that its story's template removes."""

    def match_page(lines: list[dict], template: list[int], story: int) -> list[int]:
        if story in template:
            return []
        aligned = find_lcs_indices([line["hash"] for line in lines], template)
        return [i for i in aligned if lines[i]["is_common"] or not lines[i]["is_prose"]]

    rows = (
        [value.as_py() for value in row] for row in zip(recurring, templates, stories)
    )
    return pa.array([match_page(*row) for row in rows], pa.list_(pa.int32()))


def _total_size(lines: Column) -> Column:
    return aggregate(
        lines["size"], lit(0).cast("long"), lambda total, size: total + size
    )


def _parse_page_fields(fields: pa.StructType) -> Column:
    """Apply ``_parse_page`` to each row's ``url`` and ``html`` and return the given fields."""

    def parse_batch(urls: pa.Array, pages: pa.Array) -> pa.Array:
        parsed = (
            _parse_page(url.as_py(), html.as_py()) for url, html in zip(urls, pages)
        )
        return pa.array([tuple(map(page.get, fields.names)) for page in parsed], fields)

    return arrow_udf(parse_batch, from_arrow_type(fields))(
        sanitize_text("url"), sanitize_text("html")
    )


def _parse_page(url: str, html: str) -> dict:
    """Extract a page's non-boilerplate lines and the hashes used to compare it with other pages.

    Hashes are seeded with the host, so lines, frames and layouts never match across hosts.
    """
    lines = extract_page_lines(html)
    content_lines = [line for line in lines if not line.is_furniture]
    page = {"layout": _hash(url), "texts": [line.text for line in content_lines]}
    try:
        url_parts = urlsplit(url.strip())
    except ValueError:
        return page
    if not url_parts.hostname or not content_lines:
        return page
    host_hash = _hash(url_parts.hostname)
    frame_hash = _hash(f"{lines[0].text}\n{lines[-1].text}", host_hash)
    hashed = [
        (_hash(line.text, host_hash), len(line.text), line.is_prose)
        for line in content_lines
    ]
    page["layout"] = _hash(repr(hashed), frame_hash)
    return page | {
        "host": host_hash,
        "frame": frame_hash,
        "path": url_parts.path,
        "lines": hashed,
    }


def _hash(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1
