"""Best-fit packing of documents into sequences by a configuration linear program.

Only the histogram of piece lengths decides how sequences are filled, and it has at most
``capacity`` entries on any corpus.  So the plan is made on the histogram: which contents
(configurations) a sequence may have, and how many sequences get each.  Spark counts the
lengths, ranks the pieces of each length, and looks up each piece's place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.staging import body, documents, staged
from quarry.llm.tokens import text_encoder, tokenizer_file

TEXTS_AT_ONCE = 500
#: Rounds of the multiplicative-weights solver; each adds one configuration.
ROUNDS = 300
#: How fast the price of an uncovered length rises.
RATE = 4.0


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Token pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    A document is the ids of its text and ``end_id``.  Only longer ones are cut, into pieces of
    ``capacity`` tokens and a rest.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset``; pieces fill a sequence without gaps.  A
    null text counts as empty, a null or repeated id is kept as it is, other columns are not
    read, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = staged(docs.select("doc_id", body().alias("text")).mapInArrow(
        _cut(tokenizer, end_id, capacity),
        "part int, place long, doc_id long, piece int, start long, length int, ids_crc32 long"), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        histogram[length] = n
    plan = spark.sparkContext.broadcast(_lookup(plan_sequences(histogram)))

    earlier = counts.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    ranked = pieces.join(earlier, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, length, sequence, number, offset = plan.value
        for batch in batches:
            own, rank = batch["length"].to_numpy().astype(np.int64), batch["rank"].to_numpy()
            at = np.searchsorted(first, own * 2**48 + rank, side="right") - 1
            rest = own * 2**48 + rank - first[at]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
                + [pa.array(sequence[at] + rest % number[at]), pa.array(offset[at] + rest // number[at] * length[at])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "rank").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def _cut(path: str, end_id: int, capacity: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)  # pieces of each length so far, which ranks them in this part
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = []
                texts = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()):
                    ids = encoder.encode(text) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start: start + 4 * capacity]
                        rows.append((part, int(seen[len(own) // 4]), doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                        seen[len(own) // 4] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int32(),
                                                                 pa.int64(), pa.int32(), pa.int64()))],
                    ["part", "place", "doc_id", "piece", "start", "length", "ids_crc32"])

    return run


Plan = list[tuple[list[tuple[int, int]], int]]  # contents as (length, how often), and the number of such sequences


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Contents of as few sequences as possible; ``histogram[l]`` pieces have length l.

    The linear program asks for the fewest sequences, fractions allowed, that hold all pieces.
    Multiplicative weights price each length by how far it is from being covered, and a knapsack
    finds the contents of the highest price, round after round.  A round's share is rounded to whole
    sequences that the pieces can fill, and the pieces left over are packed best-fit, longest first.
    """
    capacity = len(histogram) - 1
    left = histogram.copy()
    plan: Plan = []
    if left[capacity]:
        plan.append(([(capacity, 1)], int(left[capacity])))
        left[capacity] = 0
    fewest = -(-int((left * np.arange(capacity + 1)).sum()) // capacity)
    rounds = min(ROUNDS, fewest)  # each adds one whole sequence at least
    demand, covered = np.maximum(left, 1), np.zeros(capacity + 1)
    for turn in range(rounds):
        price = np.where(left > 0, np.arange(capacity + 1) * np.exp(RATE * ((turn + 1) / rounds - covered / demand)), 0.0)
        contents = _dearest_contents(price, capacity)
        number = min([fewest * (turn + 1) // rounds - fewest * turn // rounds, *(int(left[n]) // k for n, k in contents)])
        for n, k in contents:
            covered[n] += k * number
            left[n] -= k * number
        if number:
            plan.append((contents, number))
    return plan + _best_fit(left)


def _dearest_contents(price: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """Knapsack by dynamic programming: the contents of one sequence with the highest total price."""
    lengths = np.flatnonzero(price)
    own = price[lengths]
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fit = np.searchsorted(lengths, room, side="right")
        best[room] = best[room - 1]
        if fit:
            value = own[:fit] + best[room - lengths[:fit]]
            top = int(value.argmax())
            if value[top] > best[room]:
                best[room], last[room] = value[top], lengths[top]
    contents: dict[int, int] = {}
    room = capacity
    while room > 0:
        if last[room]:
            contents[int(last[room])] = contents.get(int(last[room]), 0) + 1
            room -= last[room]
        else:
            room -= 1
    return list(contents.items())


def _best_fit(left: np.ndarray) -> Plan:
    """Best-fit decreasing on the histogram; sequences with equal contents are one entry."""
    capacity = len(left) - 1
    open_with: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}  # by room left
    for length in np.flatnonzero(left)[::-1].tolist():
        number = int(left[length])
        while number:
            room = min((r for r in open_with if r >= length), default=None)
            if room is None:
                each = min(capacity // length, number)
                made = number // each
                open_with.setdefault(capacity - each * length, []).append(([(length, each)], made))
                number -= made * each
                continue
            contents, many = open_with[room].pop()
            each = min(room // length, number)
            made = min(many, number // each)
            if made < many:
                open_with[room].append((contents, many - made))
            if not open_with[room]:
                del open_with[room]
            open_with.setdefault(room - each * length, []).append((contents + [(length, each)], made))
            number -= made * each
    return [entry for entries in open_with.values() for entry in entries]


def _lookup(plan: Plan) -> list[np.ndarray]:
    """Arrays over (length, rank) ranges: the first key, length, first sequence, sequences and offset of each range."""
    given: dict[int, int] = {}
    rows, sequence = [], 0
    for contents, number in plan:
        offset = 0
        for length, each in contents:
            rows.append((length * 2**48 + given.get(length, 0), length, sequence, number, offset))
            given[length] = given.get(length, 0) + each * number
            offset += each * length
        sequence += number
    return list(np.array(sorted(rows), np.int64).reshape(-1, 5).T.copy())


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens for training."""
    return pack_documents(documents(spark, folder), tokenizer or tokenizer_file("word_bpe_49k.json"))
