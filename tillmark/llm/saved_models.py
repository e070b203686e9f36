"""Save and load fitted models so that new data is processed exactly like the training data.

Each model directory contains a ``model.json`` that stores numbers at full precision. This file is
written last, and saving to a directory that already has one raises ``FileExistsError``.
"""

import json

import numpy as np
from pyspark.sql import SparkSession

from tillmark.llm.boosting import BoostedTrees, Tree
from tillmark.llm.spreads import ScatterStats
from tillmark.llm.url_filter import AffixStats, UrlModel
from tillmark.llm.whitening import Whitening
from tillmark.sources.files import Folder

_VALUES, _AFFIXES = "model.json", "affixes"


def save_whitening(spark: SparkSession, model: Whitening, model_dir: str) -> None:
    """Save a model returned by ``fit_whitening``."""
    values = {
        name: np.asarray(value).tolist() for name, value in model._asdict().items()
    }
    _write(_require_new_folder(spark, model_dir), "whitening", values)


def load_whitening(spark: SparkSession, model_dir: str) -> Whitening:
    """Load a saved model for use with ``whiten``."""
    values = _read(spark, model_dir, "whitening")
    count = values.pop("count")
    arrays = {name: np.array(value) for name, value in values.items()}
    shape = len(arrays["mean"]), len(arrays["deviations"])
    return Whitening(
        count, **arrays | {"directions": arrays["directions"].reshape(shape)}
    )


def save_scatter_stats(
    spark: SparkSession, stats: ScatterStats, model_dir: str
) -> None:
    """Save the result of ``compute_scatter_stats`` so that later fits need not rescan the data."""
    values = {
        name: np.asarray(value).tolist() for name, value in stats._asdict().items()
    }
    _write(_require_new_folder(spark, model_dir), "spread", values)


def load_scatter_stats(spark: SparkSession, model_dir: str) -> ScatterStats:
    """Load scatter statistics for use with ``merge_spreads`` and ``fit_whitening_from_stats``."""
    count, mean, error, r_factor = ScatterStats(**_read(spark, model_dir, "spread"))
    shape = len(r_factor), len(mean)
    return ScatterStats(
        count, np.array(mean), np.array(error), np.array(r_factor).reshape(shape)
    )


def save_codebooks(
    spark: SparkSession, codebooks: np.ndarray, scale: int, model_dir: str
) -> None:
    """Save the codebooks from ``quantize_vectors`` along with their fixed-point scale."""
    values = {
        "shape": codebooks.shape,
        "entries": codebooks.ravel().tolist(),
        "scale": scale,
    }
    _write(_require_new_folder(spark, model_dir), "codebooks", values)


def load_codebooks(spark: SparkSession, model_dir: str) -> tuple[np.ndarray, int]:
    """Load the codebooks and scale for use with ``encode_vectors``."""
    values = _read(spark, model_dir, "codebooks")
    return (
        np.array(values["entries"], np.int64).reshape(values["shape"]),
        values["scale"],
    )


def save_url_model(spark: SparkSession, model: UrlModel, model_dir: str) -> None:
    """Save a model from ``fit_url_model``. Executors write the affix table, which may be large."""
    target = _require_new_folder(spark, model_dir)
    model.affixes.records.write.parquet((target / _AFFIXES).path)
    values = {
        "bias": model.trees.bias,
        "trees": [
            ([*tree.splits.items()], [*tree.values.items()])
            for tree in model.trees.trees
        ],
        "blocked_share": model.affixes.blocked_share,
        "can_broadcast": model.affixes.can_broadcast,
    }
    _write(target, "URL model", values)


def load_url_model(spark: SparkSession, model_dir: str) -> UrlModel:
    """Load a saved model for use with ``classify_urls``."""
    values = _read(spark, model_dir, "URL model")
    trees = tuple(
        Tree({node: tuple(split) for node, split in splits}, dict(leaves))
        for splits, leaves in values["trees"]
    )
    records = spark.read.parquet((Folder(spark, model_dir) / _AFFIXES).path)
    affixes = AffixStats(records, values["blocked_share"], values["can_broadcast"])
    return UrlModel(BoostedTrees(values["bias"], trees), affixes)


def _require_new_folder(spark: SparkSession, model_dir: str) -> Folder:
    target = Folder(spark, model_dir)
    if (target / _VALUES).exists():
        raise FileExistsError(f"{target.path} already holds a model")
    return target


def _write(target: Folder, model_type: str, values: dict) -> None:
    (target / _VALUES).write_text(json.dumps({model_type: values}))


def _read(spark: SparkSession, model_dir: str, model_type: str) -> dict:
    model_file = Folder(spark, model_dir) / _VALUES
    payload = json.loads(model_file.read_text()) if model_file.exists() else {}
    if model_type not in payload:
        raise FileNotFoundError(f"no {model_type} at {model_dir}")
    return payload[model_type]
