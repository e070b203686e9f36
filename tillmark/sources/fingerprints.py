"""Telling whether an input is still what it was, without reading its rows."""

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
# The numbers that a session gives to columns and subqueries as it meets them.
_EXPRESSION_ID_PATTERN = re.compile(r"#\d+")


def compute_fingerprint(*inputs: DataFrame) -> str | None:
    """A short text that changes with the files behind the frames, and with how they are derived.

    It is the same in every session, for files, catalog tables, views and queries alike. ``None``
    if rows come from anywhere but files, such as a database, or are drawn at random.
    """
    described, all_paths = [], set()
    for df in inputs:
        plan = df._jdf.queryExecution().optimizedPlan()
        plans = [plan, *_iter_scala_seq(plan.subqueriesAll())]
        leaves = [
            leaf for each in plans for leaf in _iter_scala_seq(each.collectLeaves())
        ]
        if not plan.deterministic() or not all(map(_is_file_relation, leaves)):
            return None
        paths = [sorted(_get_relation_paths(leaf)) for leaf in leaves]
        # The first spelling has the columns' names, and the second every literal as it is.
        spellings = (
            _EXPRESSION_ID_PATTERN.sub("", plan.toString()),
            plan.canonicalized().toString(),
        )
        described.append((spellings, paths))
        all_paths.update(*paths)
    files = _read_file_metadata(inputs[0], all_paths)
    states = files.agg(bit_xor(xxhash64(*files.columns))).first()[0]
    return sha256(repr((described, states)).encode()).hexdigest()[:32]


def list_input_files(df: DataFrame) -> DataFrame:
    """The ``path``, ``length`` and modification time of every file that a frame scans."""
    return _read_file_metadata(df, set(df.inputFiles()))


def _read_file_metadata(df: DataFrame, uris: set[str]) -> DataFrame:
    paths = [_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", unquote(uri)) for uri in uris]
    reader = df.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    return reader.load(paths).drop("content")


def _is_file_relation(leaf: JavaObject) -> bool:
    if leaf.nodeName() == "LogicalRelation":
        return leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    return leaf.nodeName() == "HiveTableRelation"


def _get_relation_paths(leaf: JavaObject) -> list[str]:
    if leaf.nodeName() == "LogicalRelation":
        return list(leaf.relation().inputFiles())
    return [leaf.tableMeta().location().toString()]


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(index) for index in range(sequence.size()))
