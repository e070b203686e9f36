"""Discover and export model files on shared storage, and distribute them to executors."""

import json
from hashlib import sha256
from pathlib import PurePosixPath
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, struct

from tillmark.columns import MODEL
from tillmark.models.portable import TERM_FIELDS, is_model_file, load_predictor
from tillmark.operators.growth.predictions import PredictorFactory
from tillmark.sources.files import Folder
from tillmark.sources.scratch import create_temp_output_folder

_MAX_STEM_LENGTH = 200


def load_model(spark: SparkSession, path: str) -> Transformer | PredictorFactory:
    """Load a ``portable`` model file or a saved MLlib pipeline for use with ``predict_scores``.

    A model file is added as a session artifact: each executor fetches it once, and each worker
    loads it once. The artifact is a copy kept for the application's lifetime, so executors added
    later get the same model even if the original file has been replaced.
    """
    if not is_model_file(path):
        return PipelineModel.load(path)
    artifact_name = f"model-{uuid4().hex}{PurePosixPath(path).suffix}"
    staged_file = create_temp_output_folder(spark) / artifact_name
    Folder(spark, path).copy_to(staged_file)
    spark.addArtifact(quote(staged_file.path, safe=":/@"), file=True)
    return lambda: load_predictor(SparkFiles.get(artifact_name))


def find_models(folder: Folder) -> dict[str, str]:
    """Return a folder's model file paths, keyed by model name (the percent-decoded file stem)."""
    if not folder.exists():
        raise FileNotFoundError(f"no models at {folder.path}")
    files = [name for name in folder.children() if is_model_file(name)]
    paths = {unquote(PurePosixPath(name).stem): (folder / name).path for name in files}
    if len(paths) < len(files):
        raise ValueError(f"two files in {folder.path} hold models of the same name")
    return paths


def export_additive_models(terms: DataFrame, folder: Folder) -> dict[str, str]:
    """Write each model in ``terms`` to a JSON file and return the paths keyed by model name."""
    models = terms.groupBy(MODEL).agg(sort_array(collect_list(struct(*TERM_FIELDS))))
    paths = {}
    for name, model_terms in models.toLocalIterator():
        stem = quote(name, safe="").replace(".", "%2E")
        if not 0 < len(stem) <= _MAX_STEM_LENGTH:
            stem = sha256(name.encode()).hexdigest()
        file = folder / f"{stem}.json"
        file.write_text(
            json.dumps({"terms": [term.asDict() for term in model_terms]}, indent=1)
        )
        paths[name] = file.path
    return paths
