"""Dense neural networks trained with Adam over a distributed table.

MLlib's perceptron has no rectified units or adaptive-moment optimizer, so the
trainer is written here: each step broadcasts the weights, every partition
computes the gradient of its rows in NumPy inside ``mapInPandas`` (Arrow
batches), Spark returns one partial gradient per partition, and the driver sums
them and takes the Adam step.  The driver holds only the weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def init_layers(sizes: list[int], seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(seed)
    layers = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        layers.append((rng.uniform(-limit, limit, (fan_in, fan_out)), np.zeros(fan_out)))
    return layers


def forward(layers, x: np.ndarray, output: str) -> list[np.ndarray]:
    acts = [x]
    for i, (w, b) in enumerate(layers):
        z = acts[-1] @ w + b
        if i < len(layers) - 1:
            acts.append(np.maximum(z, 0.0))
        elif output == "sigmoid":
            acts.append(1.0 / (1.0 + np.exp(-z)))
        else:
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            acts.append(e / e.sum(axis=1, keepdims=True))
    return acts


def gradients(layers, x: np.ndarray, y: np.ndarray, output: str):
    """Summed loss and gradients of binary or categorical cross-entropy over the rows."""
    acts = forward(layers, x, output)
    p = np.clip(acts[-1], 1e-15, 1 - 1e-15)
    if output == "sigmoid":
        loss = float(-np.sum(y * np.log(p[:, 0]) + (1 - y) * np.log(1 - p[:, 0])))
        delta = acts[-1] - y[:, None]
    else:
        onehot = np.zeros_like(p)
        onehot[np.arange(len(y)), y.astype(int)] = 1.0
        loss = float(-np.sum(onehot * np.log(p)))
        delta = acts[-1] - onehot
    grads = []
    for i in range(len(layers) - 1, -1, -1):
        w, _ = layers[i]
        grads.append((acts[i].T @ delta, delta.sum(axis=0)))
        if i > 0:
            delta = (delta @ w.T) * (acts[i] > 0)
    return loss, grads[::-1]


def _flatten(layers) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in layers])


def _unflatten(vec: np.ndarray, sizes: list[int]):
    layers, pos = [], 0
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        w = vec[pos:pos + fan_in * fan_out].reshape(fan_in, fan_out)
        pos += fan_in * fan_out
        b = vec[pos:pos + fan_out]
        pos += fan_out
        layers.append((w, b))
    return layers


def train(df: DataFrame, features: str, label: str, sizes: list[int], output: str, epochs: int,
          lr: float = 0.01, batches: int = 1, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Adam on cross-entropy; ``batches`` steps per epoch, rows assigned to batches by a seeded hash."""
    spark = df.sparkSession
    data = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"),
                     F.xxhash64(F.lit(seed), F.col(features)).alias("_h")).cache()
    layers = init_layers(sizes, seed)
    theta = _flatten(layers)
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    b1, b2, eps = 0.9, 0.999, 1e-7
    step = 0
    for epoch in range(epochs):
        for batch in range(batches):
            bc = spark.sparkContext.broadcast(theta)

            def partial(it, bc=bc):
                params = _unflatten(bc.value, sizes)
                total = np.zeros_like(bc.value)
                loss, n = 0.0, 0
                for pdf in it:
                    if len(pdf) == 0:
                        continue
                    x = np.stack(pdf["x"].to_numpy()).astype(float)
                    y = pdf["y"].to_numpy().astype(float)
                    lo, grads = gradients(params, x, y, output)
                    total += _flatten(grads)
                    loss += lo
                    n += len(pdf)
                yield pd.DataFrame({"g": [total.tolist()], "loss": [loss], "n": [n]})

            part = data
            if batches > 1:
                part = data.filter(F.pmod(F.col("_h") + F.lit(epoch * 7919), F.lit(batches)) == F.lit(batch))
            rows = part.select("x", "y").mapInPandas(partial, "g array<double>, loss double, n long").collect()
            bc.unpersist()
            n = sum(r["n"] for r in rows)
            if n == 0:
                continue
            g = np.sum([np.array(r["g"]) for r in rows], axis=0) / n
            step += 1
            m = b1 * m + (1 - b1) * g
            v = b2 * v + (1 - b2) * g * g
            mh = m / (1 - b1 ** step)
            vh = v / (1 - b2 ** step)
            theta = theta - lr * mh / (np.sqrt(vh) + eps)
    data.unpersist()
    return _unflatten(theta, sizes)


def predict(df: DataFrame, features: str, layers, output: str, keep: list[str]) -> DataFrame:
    """Class probabilities per row, computed in Arrow batches on the executors."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(layers)

    def score(it):
        for pdf in it:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[features].to_numpy()).astype(float)
            p = forward(bc.value, x, output)[-1]
            out = pdf[keep].copy()
            out["probs"] = [row.tolist() for row in p]
            yield out

    schema = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in keep) + ", probs array<double>"
    return df.select(*keep, features).mapInPandas(score, schema)
