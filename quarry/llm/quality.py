"""Quality classifier: perplexity under a modified Kneser-Ney bigram model of trusted text.

The vocabulary is the most frequent words of the trusted text, up to ``VOCABULARY``; every other word is
unknown, and costs the choice among all unknown words of that text besides.  Everything kept per
vocabulary word is of fixed size and travels to the documents, and so do the most
frequent word pairs, up to ``COMMON``.  The other pairs grow with the corpus and stay spread over shards: documents
send their remaining pairs there, packed, and get back sums of log probabilities.

Limits come from all trusted documents, by language: each is scored by a model that has not counted it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.shingles import text_slices, word_hashes
from quarry.llm.staging import body, documents, shuffle_partitions, staged

VOCABULARY = 16_382
COMMON = 300_000
#: Trusted documents are held out in so many parts, one after the other, to set the limits.
HELD_OUT = 5
#: So many words at the language's average are added to each document, which keeps short ones from extremes.
PRIOR_WORDS = 30
#: Trusted ids up to this number are sent to the documents; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
UNKNOWN, START, WIDTH = VOCABULARY, VOCABULARY + 1, VOCABULARY + 2


def quality_scores(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, slack: float = 1.1) -> DataFrame:
    """``doc_id``, ``lang``, ``document`` (hash of id and text), ``n_words``, ``perplexity``, ``highest`` and ``kept`` of every row.

    ``trusted`` lists the ids of trusted documents.  ``highest`` is ``slack`` times the ``quantile`` of
    perplexity among the trusted documents of the row's language, however few, each scored by a model
    without it; a null language is a language of its own.  Documents above it are not kept.  Texts
    without words, null texts included, have no perplexity and are kept, and so is every text of a
    language without trusted text.
    Repeated rows are scored alike; other columns are not read.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True))
    if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = (docs.select("doc_id", F.col("lang").cast("string").alias("lang"), body().alias("text"))
             .join(ids, "doc_id", "left")
             .select("doc_id", "lang", F.xxhash64("doc_id", "text").alias("document"), F.col("text").cast("binary").alias("text"),
                     F.when(F.col("trusted"), F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT))).alias("part")))
    total = _losses(texts, texts.where("part != 0"))
    held = total.where("part = 0")
    for part in range(1, HELD_OUT):
        held = held.union(_losses(texts.where(F.col("part") == part), texts.where(F.col("part") != part)))
    return _judged(total, held, quantile, slack)


def _losses(texts: DataFrame, counted: DataFrame) -> DataFrame:
    """The number of words and the loss of each of ``texts`` under a model of ``counted``."""
    spark = texts.sparkSession
    words = staged(counted.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    known = np.sort(_most_frequent(words, VOCABULARY)[0].view(np.uint64))
    pairs = staged(counted.mapInArrow(_pair_counts(known), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "word-pairs")
    model = spark.sparkContext.broadcast(_fit(pairs, known, max(words.count() - len(known), 1)))

    shards = shuffle_partitions(spark)
    scored = staged(texts.mapInArrow(_scored(model, shards), (
        "row long, doc_id long, lang string, document long, part long, n_words long, loss double, "
        "shard int, block long, rows binary, sizes binary, pairs binary")), "scored")
    asked = scored.where("shard is not null").select("shard", "block", "rows", "sizes", "pairs")
    rare = pairs.select(_shard(F.col("pair"), shards).alias("shard"), "pair", "n")
    answers = (asked.groupBy("shard").cogroup(rare.groupBy("shard")).applyInArrow(_answered(model), "block long, rows binary, losses binary")
               .groupBy("block").agg(F.collect_list(F.struct("rows", "losses")).alias("answers")).select("answers")
               .mapInArrow(_summed, "row long, more double"))
    return staged(scored.where("shard is null").join(answers, "row", "left").select(
        "doc_id", "lang", "document", "part", "n_words", (F.col("loss") + F.coalesce("more", F.lit(0.0))).alias("loss")), "losses")


def _judged(total: DataFrame, held: DataFrame, quantile: float, slack: float) -> DataFrame:
    held = held.where("n_words > 0")
    average = held.agg(F.sum("loss") / F.sum("n_words")).first()[0]
    own = held.groupBy(F.col("lang").alias("own")).agg((F.sum("loss") / F.sum("n_words")).alias("usual"))
    level = F.coalesce("usual", F.lit(average).cast("double"))
    perplexity = F.when(F.col("n_words") > 0, F.exp((F.col("loss") + PRIOR_WORDS * level) / (F.col("n_words") + PRIOR_WORDS)))
    slim, held = (x.join(own, F.col("lang").eqNullSafe(F.col("own")), "left").withColumn("perplexity", perplexity).drop("own", "usual")
                  for x in (total, held))
    limits = held.groupBy(F.col("lang").alias("own")).agg((slack * F.percentile_approx("perplexity", quantile, 10_000)).alias("highest"))
    return (slim.join(limits, F.col("lang").eqNullSafe(F.col("own")), "left")
            .select("doc_id", "lang", "document", "n_words", "perplexity", "highest",
                    F.coalesce(F.col("perplexity") <= F.col("highest"), F.lit(True)).alias("kept")))


@dataclass
class BigramModel:
    """What is kept per vocabulary word, and the probabilities of the most common pairs."""

    known: np.ndarray
    totals: np.ndarray
    discounts: np.ndarray
    left_over: np.ndarray
    alone: np.ndarray
    common: np.ndarray
    common_counts: np.ndarray
    unknown_words: int

    def losses(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """-log p(word | previous word) of pairs with their counts in the trusted text."""
        before, word = np.divmod(pairs, WIDTH)
        seen = np.maximum(counts - self.discounts[np.minimum(counts, 3)], 0) / np.maximum(self.totals[before], 1)
        return -np.log(seen + self.left_over[before] * self.alone[word]) + np.log(self.unknown_words) * (word == UNKNOWN)


def _discounts(n: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts 0, 1, 2 and 3 or more; n: how many pairs occur 1 to 4 times."""
    n = [max(x, 1) for x in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)])


def _fit(pairs: DataFrame, known: np.ndarray, unknown_words: int) -> BigramModel:
    exactly = [F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]
    discounts = _discounts(list(pairs.agg(*exactly).first()))
    totals, left_over, followed = np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH)
    # Both tables have at most one row for each vocabulary word.
    by_first = pairs.groupBy((F.expr(f"pair div {WIDTH}")).alias("before")).agg(
        F.sum("n"), *exactly[:2], F.count_if(F.col("n") > 2)).toPandas().to_numpy(np.int64)
    totals[by_first[:, 0]] = by_first[:, 1]
    left_over[by_first[:, 0]] = by_first[:, 2:] @ discounts[1:] / by_first[:, 1]
    by_last = pairs.groupBy((F.col("pair") % WIDTH).alias("word")).agg(F.count("*")).toPandas().to_numpy(np.int64)
    followed[by_last[:, 0]] = by_last[:, 1]
    alone = (np.maximum(followed - 0.75, 0) + np.minimum(followed, 0.75).sum() / WIDTH) / max(followed.sum(), 1)
    pair, n = _most_frequent(pairs, COMMON)
    order = np.argsort(pair)
    return BigramModel(known, totals, discounts, left_over, np.maximum(alone, 1e-12), pair[order], n[order], unknown_words)


def _most_frequent(table: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts n of all rows from some count on, the lowest (to an eighth of an octave) that leaves at most ``limit``."""
    level = F.floor(8 * F.log2("n"))
    lowest, total = None, 0
    for at, number in sorted(map(tuple, table.groupBy(level).count().collect()), reverse=True):
        total += number
        if total > limit:
            break
        lowest = at
    found = table.where(level >= lowest if lowest is not None else F.lit(False)).toArrow()
    return tuple(found.column(k).to_numpy().astype(np.int64) for k in (0, 1))


def _shard(pair, shards: int):
    return ((pair * 40_503) % 1_000_003 % shards).cast("int")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        word, n = np.unique(word_hashes(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _word_pairs(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word with the one before it as one number, and the number of words of each text."""
    hashes, n_words = word_hashes(texts)
    # ``known`` is sorted, so a word's number is its place there.
    word = np.searchsorted(known, hashes)
    word[(word == len(known)) | (known[np.minimum(word, len(known) - 1)] != hashes)] = UNKNOWN
    before = np.r_[START, word[:-1]][: len(word)]
    before[(np.cumsum(n_words) - n_words)[n_words > 0]] = START
    return before * WIDTH + word, n_words


def _pair_counts(known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            pair, n = np.unique(_word_pairs(batch["text"], known)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    return run


def _looked_up(pairs: np.ndarray, table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts of pairs by a sorted table, 0 for those it lacks."""
    if not len(table):
        return np.zeros(len(pairs), np.int64)
    at = np.minimum(np.searchsorted(table, pairs), len(table) - 1)
    return np.where(table[at] == pairs, counts[at], 0)


def _scored(model, shards: int):
    """A row for each document with the loss of its common pairs, and rows that ask the shards for the rest."""
    names = ["row", "doc_id", "lang", "document", "part", "n_words", "loss", "shard", "block", "rows", "sizes", "pairs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = model.value, TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            if not len(own.known):
                pairs, n_words = np.zeros(0, np.int64), np.zeros(batch.num_rows, np.int64)
            else:
                pairs, n_words = _word_pairs(batch["text"], own.known)
            counts = _looked_up(pairs, own.common, own.common_counts)
            row = np.repeat(np.arange(batch.num_rows), n_words)
            here = counts > 0
            loss = np.bincount(row[here], own.losses(pairs[here], counts[here]), batch.num_rows).astype(float)
            rows = number + np.arange(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *(batch[c] for c in names[1:5]), pa.array(n_words), pa.array(loss)]
                + [pa.nulls(batch.num_rows, t) for t in (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())], names)
            row, pairs = row[~here], pairs[~here]
            shard = pairs * 40_503 % 1_000_003 % shards
            order = np.argsort(shard, kind="stable")
            row, pairs, shard = row[order], pairs[order], shard[order]
            ask = []
            for one, start, end in zip(*_runs(shard)):
                first, end_ = _runs(row[start:end])[1:]
                ask.append((int(one), number, rows[row[start:end][first]].astype("<i8").tobytes(),
                            (end_ - first).astype("<u4").tobytes(), pairs[start:end].astype("<u4").tobytes()))
            if ask:
                types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(ask), t) for t in types]
                    + [pa.array(c, t) for c, t in zip(zip(*ask), (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names)
            number += batch.num_rows

    return run


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, first place and end of each run of equal values."""
    first = np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]][: len(sorted_values)])
    return sorted_values[first], first, np.r_[first[1:], len(sorted_values)][: len(first)]


def _answered(model):
    def run(asked: pa.Table, rare: pa.Table) -> pa.Table:
        table = np.stack([rare["pair"].to_numpy(), rare["n"].to_numpy()]) if rare.num_rows else np.zeros((2, 0), np.int64)
        table = table[:, np.argsort(table[0])]
        losses = []
        for sizes, pairs in zip(asked["sizes"].to_pylist(), asked["pairs"].to_pylist()):
            sizes, pairs = (np.frombuffer(x, "<u4").astype(np.int64) for x in (sizes, pairs))
            loss = model.value.losses(pairs, _looked_up(pairs, *table))
            losses.append(np.add.reduceat(loss, np.cumsum(sizes) - sizes).tobytes())
        return pa.table({"block": asked["block"], "rows": asked["rows"], "losses": pa.array(losses, pa.binary())})

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The answers of all shards to one block of documents, added up for each document."""
    for batch in batches:
        for answers in batch["answers"]:
            row = np.frombuffer(b"".join(answers.values.field("rows").to_pylist()), "<i8")
            loss = np.frombuffer(b"".join(answers.values.field("losses").to_pylist()), "<f8")
            rows, at = np.unique(row, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.bincount(at, loss))], ["row", "more"])


def good_documents(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """The documents that are not above their language's highest perplexity, with all their columns."""
    rejected = quality_scores(docs, trusted, **options).where("not kept").select("document").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id"), body()).alias("document"))
    return rows.join(rejected, "document", "left_anti").select("row.*")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that reviewers labelled as good and never as bad or toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = F.coalesce("toxic", F.lit(0)) if "toxic" in labels.columns else F.lit(0)
    return (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max(toxic).alias("toxic"))
            .where("quality = 1 and toxic = 0").select("doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether it is within its language's limit."""
    return quality_scores(documents(spark, folder), trusted_ids(spark, folder)).drop("document")
