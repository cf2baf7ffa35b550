"""Line deduplication over all documents, by sorting line hashes.

Each document sends one row for each distinct line: the hash of its key and where it stands.
Spark range-partitions these rows by (hash, document) and sorts them, so the documents of one
line stream past in order, and a line of a third of all documents is cut over many partitions.
A stream looks ahead only as far as the limit of documents.  Lines at a partition's edge may go
on next door; the few rows whose fate depends on that are settled by a small sum.  What returns
to the documents is a compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.llm.staging import body, documents, shuffle_partitions, staged

WHITE = b" \t\n\v\f\r"


def drop_common_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False,
                      min_length: int = 1) -> DataFrame:
    """Drop the lines whose key occurs in at least ``min_documents`` documents.

    A key is the line stripped of ASCII white space, with A-Z in lower case; keys under
    ``min_length`` characters never count.  With ``keep_first`` the line stays in one
    document, the first in the order of document hashes.  Returns the input's columns with ``text``
    rewritten, ``n_lines`` (before dropping) and ``n_dropped``; input columns of those two names
    are replaced.  A null or empty text is one empty line and comes back as the empty text.
    Rows that agree in ``doc_id`` and ``text`` count as one document, and all of them are
    rewritten.  An empty table gives an empty result.
    """
    held = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    document = F.xxhash64(F.col("doc_id"), body())
    lines = docs.select(document.alias("document"), body().cast("binary").alias("text")).mapInArrow(
        _line_rows(min_length), "high long, low long, document long, places binary")
    kept = (common_places(lines, min_documents, keep_first).groupBy("document")
            .agg(F.collect_set("places").alias("places")).mapInArrow(_bitmaps, "document long, kept binary"))
    fields = [f if f.name != "text" else StructField("text", StringType()) for f in docs.schema if f.name in held]
    joined = docs.select(F.struct(*held).alias("row"), document.alias("document")).join(kept, "document", "left")
    return joined.select("row", "kept").mapInArrow(
        _rewritten, StructType([StructField("row", StructType(fields)), StructField("n_lines", LongType()),
                                StructField("n_dropped", LongType())])).select("row.*", "n_lines", "n_dropped")


def common_places(lines: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """``document`` and ``places`` of the lines to drop, from one row for each line key and document."""
    keys = ["high", "low", "document"]
    streamed = staged(
        lines.repartitionByRange(shuffle_partitions(lines.sparkSession), *keys).sortWithinPartitions(*keys)
        .mapInArrow(_streamed(min_documents), "high long, low long, document long, places binary, "
                                              "part int, head boolean, settled boolean, number long"), "common-lines")
    edges = streamed.where("not settled")  # under 2 * min_documents rows from each partition
    totals = edges.groupBy("high", "low").agg(F.sum("number").alias("total"), F.min("part").alias("first_part"))
    chosen = edges.join(totals, ["high", "low"]).where(F.col("total") >= min_documents)
    within = streamed.where("settled")
    if keep_first:
        chosen = chosen.where("not (head and part = first_part)")
        within = within.where("not head")
    return within.select("document", "places").union(chosen.select("document", "places"))


def _line_rows(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, documents_, places = [], [], []
            for document, text in zip(batch["document"].to_pylist(), batch["text"]):
                found: dict[bytes, list[int]] = {}
                for place, line in enumerate(text.as_py().split(b"\n")):
                    key = line.strip(WHITE).lower()  # bytes.lower() changes A-Z only
                    if len(key) >= min_length and (min_length < 2 or len(key.decode()) >= min_length):
                        found.setdefault(xxhash.xxh3_128_digest(key), []).append(place)
                hashes += found
                documents_ += [document] * len(found)
                places += [np.array(p, "<u4").tobytes() for p in found.values()]
            halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(documents_, pa.int64()), pa.array(places, pa.binary())],
                ["high", "low", "document", "places"])

    return run


def _streamed(min_documents: int):
    """Pass on the rows of common lines; ``settled`` is false for rows that the next partition's rows may decide.

    The first row of a line in its partition is its ``head``.  It waits until the line ends, and at
    an edge it carries the ``number`` of the line's documents here.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        waiting: list[pa.RecordBatch] = []  # of the line that is still open: its head, or all its rows while they are few
        passed, opening, last = 0, True, None
        for batch in chain(batches, [None]):
            if batch is not None:
                if not batch.num_rows:
                    continue
                keys = _keys(batch)
                new = np.r_[last is None or (keys[:, 0] != last).any(), (keys[:, 1:] != keys[:, :-1]).any(0)]
                last = keys[:, -1]
                waiting.append(batch.filter(pa.array(new)))  # repeated rows of one document count once
            rows = pa.concat_batches(waiting) if waiting else None
            if rows is None or not rows.num_rows:
                continue
            keys = _keys(rows)[:2]
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)])
            numbers = np.diff(np.r_[starts, rows.num_rows])
            line = np.repeat(np.arange(len(starts)), numbers)
            numbers[0] += passed
            common = numbers >= min_documents
            head = np.zeros(rows.num_rows, bool)
            head[starts] = True
            edge = np.zeros(len(starts), bool)
            edge[0] |= opening
            still_open = np.zeros(len(starts), bool)
            (edge if batch is None else still_open)[-1] = True
            settled = common[line] & ~(head & edge[line])
            out = np.flatnonzero((settled | edge[line]) & ~(still_open[line] & (head | ~common[line])))
            yield pa.RecordBatch.from_arrays(
                [*rows.take(pa.array(out)).columns, pa.array(np.full(len(out), part, np.int32)), pa.array(head[out]),
                 pa.array(settled[out]), pa.array(np.where(head, numbers[line], 0)[out])],
                ["high", "low", "document", "places", "part", "head", "settled", "number"])
            if batch is not None:
                waiting = [rows.slice(starts[-1], 1 if common[-1] else None)]
                passed = int(numbers[-1]) - 1 if common[-1] else 0
                opening = opening and len(starts) == 1

    return run


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch[c].to_numpy() for c in ("high", "low", "document")])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each line up to the last dropped one, set for lines to keep, compressed."""
    for batch in batches:
        bitmaps = []
        for places in batch["places"].to_pylist():
            dropped = np.frombuffer(b"".join(places), "<u4")
            keep = np.ones(int(dropped.max()) + 1, bool)
            keep[dropped] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes() + len(keep).to_bytes(8, "little")))
        yield pa.RecordBatch.from_arrays([batch["document"], pa.array(bitmaps, pa.binary())], ["document", "kept"])


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, texts, n_lines, n_dropped = batch["row"], [], [], []
        at = row.type.get_field_index("text")
        for text, bitmap in zip(row.field(at).to_pylist(), batch["kept"].to_pylist()):
            text = text or ""
            n_lines.append(text.count("\n") + 1)
            n_dropped.append(0)
            if bitmap:
                raw = zlib.decompress(bitmap)
                keep = np.unpackbits(np.frombuffer(raw[:-8], np.uint8))[: int.from_bytes(raw[-8:], "little")].tolist()
                lines = text.split("\n")
                text = "\n".join([x for x, k in zip(lines, keep) if k] + lines[len(keep):])
                n_dropped[-1] = len(keep) - sum(keep)
            texts.append(text)
        columns = row.flatten()
        columns[at] = pa.array(texts, row.type.field(at).type)
        rewritten = pa.StructArray.from_arrays(columns, [f.name for f in row.type])
        yield pa.RecordBatch.from_arrays([rewritten, pa.array(n_lines), pa.array(n_dropped)], ["row", "n_lines", "n_dropped"])


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after dropping the lines that ten or more documents share, as counts and a digest."""
    return drop_common_lines(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
