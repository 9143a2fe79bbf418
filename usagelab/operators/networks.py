"""Score rows with a small neural network that was trained elsewhere.

The file is a NumPy archive: ``weights_0, bias_0, weights_1, ...``, one pair
for each dense layer.  Hidden layers use tanh and the last one softmax.
"""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def network_bytes(layers: list[tuple[np.ndarray, np.ndarray]]) -> bytes:
    """The file of a network with these weights (inputs x outputs) and biases."""
    data = io.BytesIO()
    np.savez(data, **{f"{name}_{i}": part for i, layer in enumerate(layers) for name, part in zip(("weights", "bias"), layer)})
    return data.getvalue()


def load_network(data: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """The network as a function from a batch of inputs to probabilities."""
    with np.load(io.BytesIO(data)) as stored:
        layers = [(stored[f"weights_{i}"], stored[f"bias_{i}"]) for i in range(len(stored.files) // 2)]

    def predict(rows: np.ndarray) -> np.ndarray:
        for weights, bias in layers[:-1]:
            rows = np.tanh(rows @ weights + bias)
        scores = rows @ layers[-1][0] + layers[-1][1]
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)
    return predict


def score_with_network(df: DataFrame, path: str, features: str = "features", out_col: str = "probability") -> DataFrame:
    """Add the network's probabilities for the array column ``features``.

    The file is read from any storage that Spark reaches and sent to the
    executors once; each Python worker sets the network up once and then
    scores rows in batches.
    """
    spark = df.sparkSession
    data = bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with np.load(io.BytesIO(data)) as stored:
        width = len(stored["weights_0"])
    shared = spark.sparkContext.broadcast(data)
    predict = predict_batch_udf(lambda: load_network(shared.value), return_type=T.ArrayType(T.DoubleType()), batch_size=4096, input_tensor_shapes=[[width]])
    return df.withColumn(out_col, predict(features))
