"""Sample distances and clustering give what NumPy and merging step by step give."""

import numpy as np
import pytest

from quarry.operators.clustering import average_linkage, correlation_distances, cut_tree, sample_pair_sums


def merged_step_by_step(names, distance):
    """Merge the closest two clusters until one is left, from all distances between their members."""
    clusters, merges = {n: [i] for i, n in enumerate(names)}, []
    while len(clusters) > 1:
        keys = sorted(clusters)
        height, a, b = min((round(float(np.mean(distance[np.ix_(clusters[a], clusters[b])])), 10), a, b)
                           for k, a in enumerate(keys) for b in keys[k + 1:])
        clusters[a] = clusters[a] + clusters.pop(b)
        merges.append((a, b, height, len(clusters[a])))
    return merges


@pytest.mark.parametrize("whole", [False, True], ids=["distinct", "tied"])
def test_linkage_equals_merging_step_by_step(spark, whole):
    points = np.random.default_rng(3).normal(size=(30, 2)) * 3
    if whole:  # equal distances and equal points
        points = np.round(points[:, :1] / 2)
    distance = np.abs(points[:, None] - points[None]).sum(-1)
    names = [f"s{i:02d}" for i in range(len(points))]
    pairs = spark.createDataFrame([(names[i], names[j], float(distance[i, j])) for i in range(30) for j in range(i + 1, 30)],
                                  "a string, b string, distance double")
    merges = average_linkage(pairs)
    expected = merged_step_by_step(names, distance)
    assert [(r.left, r.right, round(r.height, 10), r.size) for r in merges.orderBy("step").collect()] == expected

    for k in (1, 4, 30):
        root = {n: n for n in names}
        for left, right, _, _ in expected[: 30 - k]:
            root = {n: left if r == right else r for n, r in root.items()}
        number = {r: i + 1 for i, r in enumerate(sorted(set(root.values())))}
        cut = cut_tree(merges, spark.createDataFrame([(n,) for n in names], "name string"), k)
        assert dict(map(tuple, cut.collect())) == {n: number[r] for n, r in root.items()}


def test_one_item_and_no_item_have_no_merges(spark):
    none = average_linkage(spark.createDataFrame([], "a string, b string, distance double"))
    assert none.count() == 0
    assert [tuple(r) for r in cut_tree(none, spark.createDataFrame([("only",)], "name string"), 1).collect()] == [("only", 1)]


def test_pair_sums_over_several_blocks_equal_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(8, 2, size=(40, 11))
    x[rng.random(x.shape) < 0.1] = np.nan
    x[:, 4] = np.nan  # a sample without any value
    rows = [(f"p{f}", f"s{i:02d}", None if np.isnan(x[f, i]) else float(x[f, i])) for f in range(40) for i in range(11) if i != 4]
    long = spark.createDataFrame(rows + [("p0", "unlisted", 1.0)], "probe string, sample string, value double")
    samples = spark.createDataFrame([(f"s{i:02d}",) for i in range(11)], "sample string")

    got = {(r.a, r.b): r for r in correlation_distances(sample_pair_sums(long, samples, "probe", "sample", "value", block=4)).collect()}
    filled = {(r.a, r.b): r for r in sample_pair_sums(long, samples, "probe", "sample", "value", missing=0.0, block=4).collect()}
    assert len(got) == len(filled) == 55
    zero = np.nan_to_num(x)
    for i in range(11):
        for j in range(i + 1, 11):
            pair, both = (f"s{i:02d}", f"s{j:02d}"), ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            assert got[pair].n == both.sum()
            if both.any():
                assert got[pair].distance == pytest.approx(1 - np.corrcoef(x[both, i], x[both, j])[0, 1])
            else:
                assert np.isnan(got[pair].distance)
            s = filled[pair]
            assert s.sum_aa + s.sum_bb - 2 * s.sum_ab == pytest.approx(((zero[:, i] - zero[:, j]) ** 2).sum())
