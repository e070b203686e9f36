"""Portable single-file growth models that can be created and used without Spark.

``.onnx``
    Any ONNX regressor that takes either one matrix of all features or one named tensor per feature
    it uses.
``.pkl``, ``.pickle``
    A pickled function, or an object with a ``predict`` method, that takes the feature matrix.
    Unpickling executes code, so the file must come from a trusted source. Its classes must be
    installed wherever it is loaded.
``.json``
    An additive model, ``{"terms": [...]}``, where each term has the fields in ``TERM_FIELDS``.
"""

import json
import pickle
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np

from tillmark.columns import MODEL_INPUTS

Predictor = Callable[[np.ndarray], np.ndarray]

TERM_FIELDS = ("feature", "lower_bound", "upper_bound", "base", "slope")

_ONNX_TYPES = {
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
    "tensor(int64)": np.int64,
}


def is_model_file(path: str) -> bool:
    """Return whether the path has a supported model file extension."""
    return Path(path).suffix.lower() in _LOADERS


def load_predictor(path: str, inputs: Sequence[str] = MODEL_INPUTS) -> Predictor:
    """Load a local model file as a function that scores each row of a matrix of ``inputs``."""
    predict = _LOADERS[Path(path).suffix.lower()](Path(path).read_bytes(), list(inputs))
    return lambda values: np.asarray(predict(values), np.float64).reshape(len(values))


def _load_onnx(content: bytes, inputs: list[str]) -> Predictor:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(content, options, ["CPUExecutionProvider"])
    tensors = session.get_inputs()
    if len(tensors) > 1 and (
        unknown := {tensor.name for tensor in tensors} - set(inputs)
    ):
        raise ValueError(
            f"the model asks for {sorted(unknown)}, which are not among {inputs}"
        )

    def prepare_input(values: np.ndarray, tensor: onnxruntime.NodeArg) -> np.ndarray:
        if tensor.name in inputs:
            values = values[:, inputs.index(tensor.name)].reshape(
                -1, *[1] * len(tensor.shape[1:])
            )
        return values.astype(_ONNX_TYPES[tensor.type])

    return lambda values: session.run(
        None, {t.name: prepare_input(values, t) for t in tensors}
    )[0]


def _load_pickle(content: bytes, inputs: list[str]) -> Predictor:
    model = pickle.loads(content)
    return getattr(model, "predict", model)


def _load_terms(content: bytes, inputs: list[str]) -> Predictor:
    """Load an additive JSON model, skipping terms with unknown features or non-finite values."""
    terms = [
        [term.get(name) for name in TERM_FIELDS]
        for term in json.loads(content)["terms"]
    ]
    valid_terms = [
        (None if feature is None else inputs.index(feature), *params)
        for feature, *params in terms
        if feature in (None, *inputs)
        and np.isfinite([param or 0 for param in params]).all()
    ]
    return partial(_sum_terms, valid_terms)


def _sum_terms(terms: list[tuple], values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values))
    for feature_index, lower, upper, base, slope in terms:
        if feature_index is None:
            total += base
            continue
        value = values[:, feature_index]
        in_bounds = (lower is None or value >= lower) & (upper is None or value < upper)
        with np.errstate(over="ignore", invalid="ignore"):
            total = np.where(in_bounds, total + base + slope * value, total)
    return total


_LOADERS = {
    ".onnx": _load_onnx,
    ".pkl": _load_pickle,
    ".pickle": _load_pickle,
    ".json": _load_terms,
}
