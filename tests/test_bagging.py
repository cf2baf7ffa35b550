"""Bootstrap samples and the bagged trees that use them."""

import os

import numpy as np

from quarry.operators.ordering import bootstrap_counts
from quarry.plans import churn


def test_bootstrap_samples_have_exactly_the_stated_size(spark):
    rows = spark.range(500).withColumnRenamed("id", "key")
    drawn = [np.array([r.draws for r in bootstrap_counts(frame, "key", 7, 400, seed=3).orderBy("key").collect()])
             for frame in (rows.repartition(5), rows.coalesce(1))]
    assert drawn[0].shape == (500, 7) and drawn[0].sum(0).tolist() == [400] * 7
    assert (drawn[0] == drawn[1]).all()
    assert 0.4 < (drawn[0] == 0).mean() < 0.5  # exp(-0.8) = 0.45 of all rows are never drawn
    assert len({tuple(column) for column in drawn[0].T}) == 7


def test_draws_are_shuffled_once(spark, capsys):
    rows = spark.range(500).withColumnRenamed("id", "key")
    bootstrap_counts(rows, "key", 7, 400, seed=3).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(_q_pos" in plan and "member" not in "".join(x for x in plan.splitlines() if "Exchange" in x)


def test_out_of_bag_vote_beats_chance(spark, data_dir):
    row = churn.churn_bagging_oob(spark, os.path.join(data_dir, "sf0.01"), members=8).first()
    balance = {r.Churn: r.n for r in churn.churn_class_balance(spark, os.path.join(data_dir, "sf0.01")).collect()}
    share, total = max(balance.values()) / sum(balance.values()), sum(balance.values())
    assert row.members == 8 and 0.9 * 0.8 * total < row.oob_rows <= 0.8 * total
    assert min(row.oob_accuracy, row.test_accuracy) > share - 0.05
