"""Bagging: many copies of a base model, each fitted on its own bootstrap sample, decide by majority."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import bootstrap_counts
from quarry.operators.selection import ROWS_PER_TASK
from quarry.session import materialize, scratch_path


def sample_size(rows: int, share: float) -> int:
    """The whole part of ``share`` times ``rows``, with the share taken as it is written."""
    return int(Fraction(str(share)) * rows)


def bagged_predictions(train: DataFrame, test: DataFrame, build: Callable[[int], Estimator], key: str, members: int,
                       share: float, seed: int = 42, parallelism: int = 8) -> DataFrame:
    """``test`` with ``prediction``, the majority of ``members`` models for the labels 0 and 1; ties go to 0.

    ``build`` takes the size of a sample and returns any Spark ML classifier or pipeline.  Each member is fitted on
    rows drawn with replacement from ``train``, exactly the whole part of ``share`` times its row count.  A row
    drawn twice stands in the sample twice, so the classifier need not know weights.  ``key`` names a column of
    unique values; both tables are read once for each member, so pass stored ones.
    """
    size = sample_size(train.count(), share)
    if not size:
        raise ValueError("the samples would be empty")
    drawn = materialize(bootstrap_counts(train, key, members, size, seed), "bootstrap")
    votes = scratch_path(train.sparkSession, "votes")

    def vote(member: int) -> None:
        times = F.col("draws")[member].cast("int")
        sample = drawn.where(times > 0).withColumn("draw", F.explode(F.sequence(F.lit(1), times))).drop("draw", "draws")
        model = build(size).fit(sample.coalesce(size // ROWS_PER_TASK + 1))
        model.transform(test).select(key, "prediction").write.parquet(f"{votes}/member={member}")

    with ThreadPoolExecutor(parallelism) as pool:
        list(pool.map(vote, range(members)))
    shares = train.sparkSession.read.parquet(votes).groupBy(key).agg(F.avg("prediction").alias("prediction"))
    return test.join(shares.withColumn("prediction", (F.col("prediction") > 0.5).cast("double")), key)
