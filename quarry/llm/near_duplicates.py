"""Near-duplicate documents by DartMinHash signatures, banded joining and an exact check.

Every element of a weighted set (here a word shingle) owns a strip of the plane, as high as its
weight.  Darts hit the strips at random places, drawn from the element's hash alone, so equal
elements of different sets are hit by the same darts.  Each dart has a rank and belongs to one
coordinate of the signature, and a coordinate keeps its earliest dart.  Two sets agree in a
coordinate with a probability equal to their weighted Jaccard similarity.  A set needs about
k log k darts for k coordinates, however many elements it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import mixed, text_slices, word_hashes, word_shingles
from quarry.llm.staging import body, documents, staged

BANDS, ROWS = 16, 4
#: A block of texts that meets another holds about so many texts, and about so many shingles.
BLOCK, BLOCK_SHINGLES = 256, 500_000
#: A bucket of more blocks than this is reduced before its blocks meet.
MEETINGS = 32
#: Shingles that are compared at once.
COLUMNS = 4096


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """Signatures (sets x coordinates) of the sets that lie in a row in ``elements``; ``sizes`` are all at least 1."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    reach = (np.log(coordinates) + 2) * coordinates / np.bincount(owner, weights, len(sizes))
    signatures = np.zeros((len(sizes), coordinates), np.uint64)
    todo = np.arange(len(sizes))
    while len(todo):
        mine = np.isin(owner, todo) if len(todo) < len(sizes) else slice(None)
        dart, rank, hit = _throw(elements[mine], weights[mine], owner[mine], reach)
        cell = hit * coordinates + (dart % np.uint64(coordinates)).astype(np.int64)
        latest_first = np.argsort(-rank, kind="stable")
        found = np.zeros(signatures.size, np.uint64)
        found[cell[latest_first]] = dart[latest_first]  # the last written, the earliest dart, stays
        found = found.reshape(signatures.shape)
        signatures[todo] = found[todo]
        todo = todo[(found[todo] == 0).any(1)]  # a coordinate without a dart: throw further
        reach[todo] *= 2
    return signatures


def _throw(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray,
           reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All darts (id, rank, set) of a rank up to the set's reach.

    The strip of an element is cut at heights 1, 3, 7, ...; a layer of height h is hit at a rate
    of h per unit of rank.  Darts above the element's weight miss.
    """
    darts, ranks, owners = [], [], []
    height, base = 1.0, 0.0
    while len(elements):
        own, weight, of = elements, weights, owner
        rank, number = np.zeros(len(own)), 0
        while len(own):
            number += 1
            key = mixed(own + np.uint64((number << 8) + int(height).bit_length()))
            rank = rank - np.log(((key >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / height
            near = rank <= reach[of]
            own, weight, of, rank, key = own[near], weight[near], of[near], rank[near], key[near]
            dart = mixed(key + np.uint64(1)) | np.uint64(1 << 63)
            on = base + height * (mixed(dart) >> np.uint64(11)).astype(np.float64) * 2.0**-53 < weight
            darts.append(dart[on])
            ranks.append(rank[on])
            owners.append(of[on])
        base += height
        height *= 2
        taller = weights > base
        elements, weights, owner = elements[taller], weights[taller], owner[taller]
    return np.concatenate(darts), np.concatenate(ranks), np.concatenate(owners)


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, words: int = 5, by_count: bool = False) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest doc_id among its near-duplicates.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``similarity``, and a class is what links connect.  All texts that share a band of their
    signatures are compared, unless links already connect them.  With ``by_count`` a shingle weighs as
    often as it occurs when candidates are sought, which finds fewer texts that differ in how often
    they repeat themselves.  Texts with the same words in the same order are one text,
    whatever their case and white space; null texts and texts without words are equal to each
    other.  A class without any id has a null class_id.  Only ``doc_id`` and ``text`` are read; an
    empty table gives an empty result.
    """
    signed = staged(docs.select("doc_id", body().cast("binary").alias("text")).mapInArrow(
        _signed(words, by_count), "doc_id long, node long, bands array<long>, shingles array<int>"), "signed")
    texts = signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"),
                                       F.first(F.size("shingles")).alias("size"))
    buckets = texts.select("node", "size", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("leader")).where("n > 1")
    members = staged(buckets.join(staged(shared, "buckets"), "bucket").select("bucket", "node", "size", "n", "leader"), "members")
    candidates = members.select("node").distinct()
    sets = staged(_among(signed.select("node", "shingles"), candidates).groupBy("node")
                  .agg(F.first("shingles").alias("shingles")), "sets")

    links = similar_pairs(members.select(F.col("node").alias("a"), F.col("leader").alias("b")), sets, similarity)
    components = connected_components(links)
    apart = _apart(members.where("n > 2"), components)  # a bucket of two has had its only comparison
    homes, blocks = _blocks(apart)
    # Very large buckets shrink first, as their blocks would have to meet too many others: every text meets one
    # of the next component.  Components only merge, so a bucket that holds a single one is done.
    while not (crowded := blocks.where(F.expr("home = 0") & (F.col("parts") > MEETINGS))).isEmpty():
        large = apart.join(crowded, "bucket", "left_semi")
        pairs = large.join(_next_component(large), ["bucket", "component"]).select(F.col("node").alias("a"), "b")
        fresh = similar_pairs(pairs, sets, similarity)
        if fresh.isEmpty():
            break
        links = links.union(fresh)
        components = connected_components(links)
        apart = _apart(apart, components)
        homes, blocks = _blocks(apart)
    across = _links_across(apart, homes, blocks, sets, similarity)
    if not across.isEmpty():
        components = connected_components(links.union(across))

    classes = (texts.select("node", "doc_id").join(components, "node", "left")
               .select("node", "doc_id", F.coalesce("component", "node").alias("component")))
    lowest = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return (signed.select("doc_id", "node").join(classes.select("node", "component"), "node")
            .join(lowest, "component").select("doc_id", "class_id"))


def one_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """The documents whose id names their near-duplicate class: one of each class, with all its columns.

    Rows that share that id stay together.
    """
    classes = near_duplicate_classes(docs, **options)
    leading = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("leading")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(leading, F.col("row.doc_id").eqNullSafe(F.col("leading")), "left_semi").select("row.*")


def _among(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows whose node is among ``nodes``, which are distinct.  Most other rows are dropped before the shuffle.

    This is an inner join, as Spark would run a semi join before the bitmap and shuffle all rows for it.
    """
    return _maybe_among(rows, nodes).join(nodes, "node")


def _maybe_among(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows whose node is among ``nodes``, and few others, found without moving any row.

    A bitmap of the nodes' lowest 26 bits goes to every task.  It has 2^20 words at most, however many nodes there are.
    """
    word, bit = F.expr("shiftrightunsigned(node, 6) & 1048575"), F.expr("shiftleft(1L, cast(node & 63 as int))")
    words = nodes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (rows.withColumn("word", word).join(F.broadcast(words), "word")
            .where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits"))


def _next_component(labelled: DataFrame) -> DataFrame:
    """For each component in a bucket, a text ``b`` of the next one; buckets of one component are left out."""
    in_bucket = Window.partitionBy("bucket").orderBy("component")
    each = labelled.groupBy("bucket", "component").agg(F.min(F.struct(F.xxhash64("bucket", "node"), "node"))["node"].alias("one"))
    following = F.coalesce(F.lead("one").over(in_bucket), F.first("one").over(in_bucket))
    return staged(each.select("bucket", "component", "one", following.alias("b")).where("one != b").drop("one"), "next-components")


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their components."""
    labelled = members.select("bucket", "node", "size").join(components, "node", "left").select(
        "bucket", "node", "size", F.coalesce("component", "node").alias("component"))
    several = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return staged(labelled.join(several, "bucket", "left_semi"), "apart")


def _blocks(apart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The home of each component in a bucket, and the number of blocks (``parts``) of each home.

    A component that fills a block has a home of its own, as its texts need not meet each other.  The
    others share home 0, which is no component: only the text without words is node 0, and it has no bands.
    """
    homes = staged(apart.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size")).withColumn(
        "home", F.when(F.col("n") > BLOCK, F.col("component")).otherwise(F.lit(0))), "homes")
    parts = F.ceil(F.greatest(F.sum("n") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    return homes.select("bucket", "component", "home"), staged(homes.groupBy("bucket", "home").agg(parts.alias("parts")), "blocks")


def _links_across(apart: DataFrame, homes: DataFrame, blocks: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) that connect what similar texts of different components in a bucket connect.

    All such texts meet, block by block.  No more pairs than texts leave a meeting.
    """
    block = F.xxhash64("bucket", "home", "part")
    placed = apart.join(homes, ["bucket", "component"]).join(blocks, ["bucket", "home"]).withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts").cast("int")).select(block.alias("block"), "node", "component")
    each = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("bucket", "home", block.alias("low"))
    meetings = (each.join(each.select("bucket", F.col("home").alias("other"), F.col("low").alias("high")), "bucket")
                .where("low <= high and (home != other or home = 0)")
                .select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block")))
    met = (placed.join(meetings, "block").join(sets, "node").groupBy("low", "high")
           .agg(F.collect_list(F.struct("node", "component", "shingles")).alias("met")).select("met"))
    return staged(met.mapInArrow(_connected(similarity), "a long, b long").distinct(), "across")


def _connected(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for met in batch["met"]:
                node, component = (met.values.field(c).to_numpy() for c in ("node", "component"))
                shingles = met.values.field("shingles")
                sizes = shingles.value_lengths().to_numpy().astype(np.int64)
                common = common_elements(shingles.flatten().to_numpy(), sizes)
                linked = (common >= similarity * (sizes[:, None] + sizes - common)) & (component[:, None] != component)
                lowest, before = np.arange(len(node)), None
                while not np.array_equal(lowest, before):
                    before = lowest
                    lowest = np.minimum(before, np.where(linked, before, len(node)).min(1))
                moved = lowest != np.arange(len(node))
                found.append(np.stack([node[moved], node[lowest[moved]]]))
            a, b = np.concatenate(found, 1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def common_elements(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many elements each two of the sets share that lie in a row in ``elements``."""
    _, column, uses = np.unique(elements, return_inverse=True, return_counts=True)
    shared = uses > 1
    owner, column = np.repeat(np.arange(len(sizes)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sizes), len(sizes)))
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sizes), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has @ has.T
    return common


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the given Jaccard similarity."""
    distinct = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return staged(distinct.join(first, "a").join(second, "b")
                  .where(common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"), "similar")


def _signed(words: int, by_count: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, n_words = word_hashes(batch["text"])
            order = mixed(np.arange(1, len(hashes) + 1, dtype=np.uint64)
                          - np.repeat(np.cumsum(n_words) - n_words, n_words).astype(np.uint64))
            node = _sums(mixed(hashes ^ order), n_words)
            shingles, sizes = word_shingles(batch["text"], words)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            by_text = np.lexsort((shingles, owner))
            shingles, owner = shingles[by_text], owner[by_text]
            first = np.flatnonzero(np.r_[True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])][: len(owner)])
            weights = np.diff(np.r_[first, len(owner)]).astype(float) if by_count else np.ones(len(first))
            shingles, sizes = shingles[first], np.bincount(owner[first], minlength=len(sizes))
            full = sizes > 0
            bands = np.zeros((0, BANDS), np.uint64)
            if full.any():
                signature = dart_signatures(shingles, weights, sizes[full], BANDS * ROWS).reshape(-1, BANDS, ROWS)
                bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(signature), 0)
                for row in range(ROWS):
                    bands = mixed(bands * np.uint64(31) + signature[:, :, row])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(node.view(np.int64)), _lists(bands.ravel().view(np.int64), BANDS * full),
                 _lists((shingles >> np.uint64(32)).astype(np.uint32).view(np.int32), sizes)],
                ["doc_id", "node", "bands", "shingles"])

    return run


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: shingles of five words, similarity 0.8 or more."""
    return near_duplicate_classes(documents(spark, folder))
