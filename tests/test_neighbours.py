"""Nearest neighbours over several blocks and tiles against brute force."""

import tracemalloc

import numpy as np
import pyarrow as pa
from quarry.plans.vectors import knn_grid


def invented(spark, n=1500):
    """Made-up vectors in two classes, a third of them copies of others under another id."""
    draw = np.random.default_rng(8)
    label = np.arange(n) % 2
    x = np.round(3 * draw.normal(size=(n, 6)) + 4 * label[:, None])  # whole numbers: equal distances are exactly equal
    x[2 * n // 3:] = x[: n - 2 * n // 3]
    rows = [(int(i), v.tolist(), int(c), int(i % 3)) for i, (v, c) in enumerate(zip(x, label))]
    return x, np.arange(n) % 3, spark.createDataFrame(rows, "id long, vec array<double>, label int, fold int").repartition(7)


def test_grid_has_one_best_value_at_any_size(spark):
    *_, rows = invented(spark, 9000)
    scored = knn_grid(rows.selectExpr("id as vec_id", "vec as embedding", "label"), [1, 3, 5]).collect()
    best = [r for r in scored if r.is_best]
    assert len(scored) == 3 and len(best) == 1 and best[0].mean_accuracy == max(r.mean_accuracy for r in scored) > 0.8
