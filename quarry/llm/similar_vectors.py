"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours so far.  A round lets the neighbours
of each vector meet each other, since a neighbour's neighbour is likely a neighbour, and stops
paying once lists hardly change.  Meetings use vectors of one byte a component; every
link is checked in double precision.

A list can be full of links while more exist.  Within a component, all vectors meet block by
block, and only counts leave the tasks, never the pairs.  Between components, vectors with full
lists meet wherever the angles between their blocks allow a link.  An audit compares a fixed number
of vectors with all others; as long as it finds links that the search missed, the search goes on
with longer lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import staged

#: Vectors that meet in one task at once; larger groups are split at random.
MEETING = 64
BLOCK = 256
AUDITED = 2048
#: Blocks whose centres are compared in one task at once.
CENTRES = 2048
#: One-byte vectors misjudge a cosine by less than this.
COARSE = 0.03


def similar_vector_classes(vectors: DataFrame, threshold: float = 0.9, neighbours: int = 10,
                           missed: float = 0.01) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``threshold``; a component is what links
    connect, named by its smallest id.  The search ends when the audited vectors miss on average at
    most the share ``missed`` of their links to another component; those with few links and those
    with many are judged apart.  Vectors that are null or zero, hold a null
    or non-finite component, or have another length than most link with nothing.  Rows that repeat
    a vector are linked to each other.  Other columns are not read; an empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False)) \
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.select("vec_id", "embedding", F.when(sound, F.xxhash64("embedding")).alias("node"))
    usual = rows.where("node is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.withColumn("node", F.when(F.size("embedding") == (usual["n"] if usual else 0), F.col("node")))
    nodes = staged(rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .mapInArrow(_units, "node long, vec_id long, copies long, unit binary, coarse binary"), "vectors")

    lists = _first_lists(nodes, neighbours)
    while True:
        lists = _descend(lists, nodes, neighbours)
        links = _checked(lists.where(F.col("cosine") >= threshold - COARSE), nodes, threshold)
        components = connected_components(links)
        full = lists.where(F.col("least") >= threshold - COARSE).select(F.col("a").alias("node")).distinct()
        across = _links_across(nodes.select("node", "unit").join(full, "node").join(components, "node"), threshold)
        if not across.isEmpty():
            components = connected_components(links.union(across))
        true, lost = _audit(nodes, components, threshold)
        many = true > neighbours
        if all((lost[group] / true[group]).sum() <= missed * group.sum() for group in (many, ~many)):
            break
        neighbours *= 2

    components = staged(nodes.join(components, "node").select("component", "node", "copies", "unit"), "components")
    counts = _link_counts(components, threshold)
    told = (nodes.select("node", "vec_id", "copies").join(components.select("node", "component"), "node", "left").join(counts, "node", "left")
            .select("node", "vec_id", F.coalesce("component", "node").alias("component"),
                    (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    lowest = told.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    told = told.join(lowest, "component").select("node", "n_links", "component_id")
    return (rows.select("vec_id", "node").join(told, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1)
            x = x / np.abs(x).max(1, keepdims=True)
            x /= np.sqrt((x * x).sum(1, keepdims=True))
            step = np.abs(x).max(1, keepdims=True) / 127
            coarse = np.concatenate([step.astype("<f4").view(np.int8), np.rint(x / step).astype(np.int8)], 1)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["vec_id"], batch["copies"], pa.array([r.tobytes() for r in x], pa.binary()),
                 pa.array([r.tobytes() for r in coarse], pa.binary())], ["node", "vec_id", "copies", "unit", "coarse"])


def _matrix(column, kind) -> np.ndarray:
    column = list(column)
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1) if column else np.zeros((0, 0), kind)


def _coarse_matrix(column: list[bytes]) -> np.ndarray:
    whole = _matrix(column, np.int8)
    return whole[:, 4:].astype(np.float32) * whole[:, :4].copy().view("<f4")


def _first_lists(nodes: DataFrame, neighbours: int) -> DataFrame:
    """Lists from vectors that lie on the same side of random planes, for three sets of planes."""
    total = nodes.count()
    planes = max(int(np.log2(max(total / (MEETING / 2), 1))), 1)
    together = nodes.select("node", "coarse").mapInArrow(_sides(planes, 3), "group long, member long, coarse binary")
    return _best(_meet(together.withColumn("least", F.lit(-2.0)), neighbours), neighbours)


def _sides(planes: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _coarse_matrix(batch["coarse"].to_pylist())
                for table in range(tables):
                    normal = np.random.default_rng(table).standard_normal((x.shape[1], planes)).astype(np.float32)
                    side = (x @ normal > 0) @ (1 << np.arange(planes, dtype=np.int64)) * tables + table
                    yield pa.RecordBatch.from_arrays([pa.array(side), batch["node"], batch["coarse"]], ["group", "member", "coarse"])

    return run


def _meet(together: DataFrame, neighbours: int) -> DataFrame:
    """Let the members of each group meet: ``a``, ``b`` and their cosine, for the best ``b`` above ``least`` of ``a``."""
    sizes = together.groupBy("group").agg(F.ceil(F.count("*") / MEETING).alias("parts"))
    return (together.join(sizes, "group").groupBy("group", F.pmod(F.xxhash64("group", "member"), "parts").alias("part"))
            .agg(F.collect_list(F.struct("member", "coarse", "least")).alias("met")).select("met")
            .mapInArrow(_met(neighbours), "a long, b long, cosine float"))


def _met(neighbours: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
            members = batch["met"].flatten()
            node, least = members.field("member").to_numpy(), members.field("least").to_numpy(zero_copy_only=False)
            vectors = _coarse_matrix(members.field("coarse").to_pylist())
            ends = np.cumsum(batch["met"].value_lengths().to_numpy())
            for start, end in zip(np.r_[0, ends[:-1]], ends):
                if end - start < 2:
                    continue
                own, x = node[start:end], vectors[start:end]
                cosine = x @ x.T
                cosine[own[:, None] == own] = -3
                if len(own) > neighbours:
                    cosine[cosine < np.partition(cosine, -neighbours, 1)[:, [-neighbours]]] = -3
                a, b = np.nonzero(cosine > np.maximum(least[start:end, None], -2.5))
                out.append((own[a], own[b], cosine[a, b]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "cosine"])

    return run


def _best(pairs: DataFrame, neighbours: int) -> DataFrame:
    """The nearest ``neighbours`` of each ``a``, and ``least``, the cosine of the last once the list is full."""
    nearest = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    whole = Window.partitionBy("a")
    return staged(pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
                  .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours)
                  .withColumn("least", F.when(F.count("*").over(whole) >= neighbours, F.min("cosine").over(whole)).otherwise(-2.0))
                  .select("a", "b", "cosine", "least"), "neighbours")


def _descend(lists: DataFrame, nodes: DataFrame, neighbours: int) -> DataFrame:
    """Rounds of meetings until one changes under a hundredth of the list entries."""
    while True:
        meetings = (lists.select(F.col("a").alias("group"), F.col("b").alias("member"))
                    .union(lists.select(F.col("b").alias("group"), F.col("a").alias("member"))).distinct())
        least = lists.groupBy("a").agg(F.first("least").alias("least"))
        known = nodes.select(F.col("node").alias("member"), "coarse").join(
            least.withColumnRenamed("a", "member"), "member", "left").withColumn("least", F.coalesce("least", F.lit(-2.0)))
        found = _meet(meetings.join(known, "member"), neighbours)
        better = _best(lists.select("a", "b", "cosine").union(found), neighbours)
        changed = better.join(lists, ["a", "b"], "left_anti").count()
        lists = better
        if changed <= 0.01 * lists.count():
            return lists


def _checked(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose cosine in double precision is at least ``threshold``."""
    first, second = (nodes.select(F.col("node").alias(c), F.col("unit").alias(f"unit_{c}")) for c in "ab")
    distinct = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = (_matrix(batch["unit_a"].to_pylist(), "<f8") * _matrix(batch["unit_b"].to_pylist(), "<f8")).sum(1)
                yield batch.select(["a", "b"]).filter(pa.array(cosine >= threshold))

    return staged(distinct.join(first, "a").join(second, "b").select("a", "b", "unit_a", "unit_b")
                  .mapInArrow(run, "a long, b long"), "vector-links")


def _links_across(crowded: DataFrame, threshold: float) -> DataFrame:
    """A link (a, b) for every two blocks of different components that have one.

    ``crowded`` (node, unit, component) is cut into blocks of one component each.  Two blocks can only
    have a link if their centres are no further apart than their radii and the link's angle together.
    """
    sizes = crowded.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    crowded = staged(crowded.join(sizes, "component").select(
        F.xxhash64("component", F.pmod(F.xxhash64("node"), "parts")).alias("block"), "component", "node", "unit"), "crowded")
    balls = staged(crowded.groupBy("block", "component").agg(F.collect_list("unit").alias("units"))
                   .mapInArrow(_balls, "block long, component long, centre binary, radius double"), "balls")
    groups = max(-(-balls.count() // CENTRES), 1)
    own = F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int")
    near = (balls.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
            .groupBy(F.least("own", "other"), F.greatest("own", "other"))
            .agg(F.collect_list(F.struct("block", "component", "centre", "radius")).alias("met")).select("met")
            .mapInArrow(_near(np.arccos(threshold)), "low long, high long").distinct())
    met = (staged(near, "near-blocks").withColumn("block", F.explode(F.array("low", "high"))).join(crowded, "block")
           .groupBy("low", "high").agg(F.collect_list(F.struct("node", "component", "unit")).alias("met")).select("met"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["met"]:
                node, component = (group.values.field(c).to_numpy() for c in ("node", "component"))
                x = _matrix(group.values.field("unit").to_pylist(), "<f8")
                a, b = np.nonzero((x @ x.T >= threshold) & (component[:, None] != component))
                yield pa.RecordBatch.from_arrays([pa.array(node[a[:1]]), pa.array(node[b[:1]])], ["a", "b"])

    return staged(met.mapInArrow(run, "a long, b long"), "links-across")


def _balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The centre of each block, and the largest angle between it and a vector of the block."""
    for batch in batches:
        centres, radii = [], []
        for units in batch["units"]:
            x = _matrix(units.values.to_pylist(), "<f8")
            centre = x.mean(0)
            length = np.sqrt(centre @ centre)
            centre = centre / length if length > 1e-6 else x[0]
            centres.append(centre.tobytes())
            radii.append(float(np.arccos(np.clip(x @ centre, -1, 1)).max()))
        yield pa.RecordBatch.from_arrays([batch["block"], batch["component"], pa.array(centres, pa.binary()), pa.array(radii, pa.float64())],
                                         ["block", "component", "centre", "radius"])


def _near(angle: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["met"]:
                block, component, radius = (group.values.field(c).to_numpy() for c in ("block", "component", "radius"))
                x = _matrix(group.values.field("centre").to_pylist(), "<f8")
                apart = np.arccos(np.clip(x @ x.T, -1, 1))
                # Rounding moves small angles by less than 1e-6.
                a, b = np.nonzero((apart <= radius[:, None] + radius + angle + 1e-6) & (component[:, None] != component)
                                  & (block[:, None] < block))
                yield pa.RecordBatch.from_arrays([pa.array(block[a]), pa.array(block[b])], ["low", "high"])

    return run


def _audit(nodes: DataFrame, components: DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each audited vector that has links: how many, and how many of them lead to another component."""
    placed = nodes.select("node", "unit").join(components, "node", "left").select(
        "node", "unit", F.coalesce("component", "node").alias("component"))
    queries = placed.orderBy(F.xxhash64("node")).limit(AUDITED).toPandas()
    asked = nodes.sparkSession.sparkContext.broadcast(
        (queries["node"].to_numpy(np.int64), queries["component"].to_numpy(np.int64), _matrix(queries["unit"], np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, component, units = asked.value
        true, lost = np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                linked = (units @ _matrix(part["unit"].to_pylist(), "<f8").T >= threshold) & (node[:, None] != part["node"].to_numpy())
                true += linked.sum(1)
                lost += (linked & (component[:, None] != part["component"].to_numpy())).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(c[true > 0]) for c in (node, true, lost)], ["node", "true", "lost"])

    found = (placed.mapInArrow(run, "node long, true long, lost long").groupBy("node")
             .agg(F.sum("true").alias("true"), F.sum("lost").alias("lost")).toPandas())
    return found["true"].to_numpy(np.int64), found["lost"].to_numpy(np.int64)


def _link_counts(components: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``n``, the rows it is linked to within its component, from meetings of blocks."""
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    ready = (components.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    met = (ready.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
           .groupBy("component", "low", "high").agg(F.collect_list(F.struct("node", "copies", "unit", "block")).alias("met")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, group in zip(batch["low"].to_pylist(), batch["high"].to_pylist(), batch["met"]):
                members = group.values
                node, copies, block = (members.field(c).to_numpy() for c in ("node", "copies", "block"))
                x = _matrix(members.field("unit").to_pylist(), "<f8")
                linked = (x @ x.T >= threshold) & (node[:, None] != node)
                if low != high:
                    linked &= block[:, None] != block
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(linked @ copies)], ["node", "n"])

    return met.mapInArrow(run, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return similar_vector_classes(spark.read.parquet(f"{folder}/embeddings.parquet"))
