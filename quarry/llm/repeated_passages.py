"""Remove passages that occurred earlier in the corpus, by sorting suffixes that may be repeated.

Sorting every suffix of a corpus would move it many times over.  Equal strings of ``LENGTH`` bytes
share their anchor, though: the place in them where a hash of ``SEED`` bytes is lowest.  So every string is
represented by its anchor, and only strings whose anchor's hash occurs again can be repeated.  Those
are sorted in groups of one anchor hash and offset, deep-shallow: a multikey sort on the first bytes
splits most groups, and tries that look only at branching places settle groups with longer common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from quarry.llm.shingles import byte_offsets, mixed, text_bytes, text_slices
from quarry.llm.staging import body, documents, staged

LENGTH = 100
SEED = 16
#: Bytes by which strings are sorted before tries take over.
SHALLOW = 16
#: Strings that are sorted at once.
AT_ONCE = 400_000
_PLACE_BITS = np.uint64(31)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of ``LENGTH`` bytes that also starts earlier.

    Earlier means in a document of smaller (doc_id, text hash), null ids first, or before it in the same
    document; strings never cross documents and are judged on the input.  Returns the input's
    columns without ``text``, and ``kept`` (the remaining bytes, which may cut a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs); input columns of those names are
    replaced.  A null text counts as empty.  Rows that repeat both id and text are one document.
    An empty table gives an empty result.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    held = [c for c in docs.columns if c not in (*added, "text")]
    name = [F.coalesce("doc_id", F.lit(-2**63)).cast("long").alias("doc"), F.xxhash64(body()).alias("twin")]
    texts = docs.select(*name, body().cast("binary").alias("text"))

    place = "hash long, doc long, twin long, place int, low int, high int"
    anchors = texts.mapInArrow(_anchors, place).repartition("hash").sortWithinPartitions("hash").mapInArrow(_repeated, place)
    by_text = staged(anchors, "anchors").groupBy("doc", "twin").agg(F.collect_list(F.struct("hash", "place", "low", "high")).alias("anchors"))
    around = texts.join(by_text, ["doc", "twin"]).mapInArrow(_surroundings, place + ", around binary")
    spans = staged(around.repartition("hash").sortWithinPartitions("hash").mapInArrow(
        _earlier_strings, "doc long, twin long, start int, stop int"), "spans")
    spans = spans.groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    whole = docs.select(F.struct(F.lit(0), *held).alias("row"), body().cast("binary").alias("text"), *name).join(spans, ["doc", "twin"], "left")
    rows = whole.select("row", "text", "spans")
    result = StructType([rows.schema["row"], StructField("kept", BinaryType()), *[StructField(c, LongType()) for c in added[1:]]])
    return rows.mapInArrow(_without_spans, result).select(*[F.col("row")[c].alias(c) for c in held], *added)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of all strings; ``low`` and ``high`` bound how far before the anchor its strings start."""
    reach = LENGTH - SEED + 1
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch["text"])
        n = len(data)
        string_ends = np.repeat(offsets[1:], np.diff(offsets))  # of the document that each byte is in
        starts = np.flatnonzero(np.arange(n) + LENGTH <= string_ends)
        if not len(starts):
            continue
        words = np.ndarray(n + 8, "<u8", np.concatenate([data, np.zeros(16, np.uint8)]), strides=(1,))
        hashes = mixed(words[:n] * np.uint64(0x9E3779B97F4A7C15) + mixed(words[8:]))
        lowest = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[: len(lowest) - (reach - width)], lowest[reach - width:])
        anchor = (lowest[starts] & np.uint64(2**31 - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[first[1:], len(anchor)] - 1
        at = anchor[first]
        of = np.searchsorted(offsets, at, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[at].view(np.int64)), batch["doc"].take(pa.array(of)), batch["twin"].take(pa.array(of)),
             *(pa.array(x.astype(np.int32)) for x in (at - offsets[of], at - starts[last], at - starts[first]))],
            ["hash", "doc", "twin", "place", "low", "high"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, those whose hash occurs more than once."""
    waiting, before = None, None  # the last row so far, and the hash of the row before it
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if waiting is None else pa.concat_batches([waiting, batch])
        hashes = rows["hash"].to_numpy()
        same = np.r_[hashes[0] == before if before is not None else False, hashes[1:] == hashes[:-1]]
        yield rows.slice(0, len(hashes) - 1).filter(pa.array((same[:-1] | same[1:])))
        waiting, before = rows.slice(len(hashes) - 1), hashes[-2] if len(hashes) > 1 else before
    if waiting is not None and waiting["hash"][0].as_py() == before:
        yield waiting


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor with the bytes that its strings cover."""
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch["text"])
        anchors = batch["anchors"].flatten()
        of = np.repeat(np.arange(batch.num_rows), batch["anchors"].value_lengths().to_numpy())
        place, low, high = (anchors.field(c).to_numpy().astype(np.int64) for c in ("place", "low", "high"))
        start = offsets[of] + place - high
        size = high - low + LENGTH
        ends = np.cumsum(size)
        around = data[np.repeat(start - (ends - size), size) + np.arange(int(size.sum()))]
        column = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32).tobytes()), pa.py_buffer(around.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [anchors.field("hash"), batch["doc"].take(pa.array(of)), batch["twin"].take(pa.array(of)),
             *(anchors.field(c) for c in ("place", "low", "high")), column],
            ["hash", "doc", "twin", "place", "low", "high", "around"])


def _earlier_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by hash, the stretches of text covered by strings that started earlier."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes = batch["hash"].to_numpy()
        last = int(np.searchsorted(hashes, hashes[-1]))
        if last or (waiting and waiting[-1]["hash"][0].as_py() != hashes[0]):
            yield from _stretches(pa.concat_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield from _stretches(pa.concat_batches(waiting))


def _stretches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if not rows.num_rows:
        return
    hashes, doc, twin, place, low, high = (rows[c].to_numpy().astype(np.int64) for c in ("hash", "doc", "twin", "place", "low", "high"))
    data = np.concatenate([text_bytes(rows["around"])[0], np.zeros(8, np.uint8)])
    offsets = byte_offsets(rows["around"])
    offsets -= offsets[0]
    earliest_first = np.lexsort((place, twin, doc))
    step = np.stack([doc, twin, place])[:, earliest_first]
    rank = np.empty(len(doc), np.int64)
    rank[earliest_first] = np.cumsum(np.r_[False, (step[:, 1:] != step[:, :-1]).any(0)])
    group = np.cumsum(np.r_[False, hashes[1:] != hashes[:-1]])
    # Strings can only be equal if they start equally far before their anchors, so those distances are taken in turn.
    width = max(AT_ONCE // len(doc), 1)
    for nearest in range(0, LENGTH, width):
        a, b = np.maximum(low, nearest), np.minimum(high, nearest + width - 1)
        number = np.maximum(b - a + 1, 0)
        if not number.any():
            continue
        row = np.repeat(np.arange(len(doc)), number)
        before = b[row] - (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number))
        kind = equal_strings(data, offsets[row] + high[row] - before, group[row] * LENGTH + before)
        order = np.argsort(kind, kind="stable")
        heads = np.flatnonzero(np.r_[True, kind[order][1:] != kind[order][:-1]])
        first = np.repeat(np.minimum.reduceat(rank[row][order], heads), np.diff(np.r_[heads, len(order)]))
        later = np.zeros(len(row), bool)
        later[order] = rank[row][order] > first
        row, start = row[later], (place[row] - before)[later]
        if len(row):
            new = np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)]
            at = np.flatnonzero(new)
            stop = start[np.r_[at[1:], len(row)] - 1] + LENGTH
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row[at]]), pa.array(twin[row[at]]), pa.array(start[at].astype(np.int32)), pa.array(stop.astype(np.int32))],
                ["doc", "twin", "start", "stop"])


def equal_strings(data: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """A number for each string of ``LENGTH`` bytes of ``data``, equal for equal strings of one group.

    ``data`` has 8 more bytes at its end.
    """
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    kind = np.arange(len(start))
    todo = kind
    keys = [group, *(words[start + at].astype(np.uint64) for at in range(0, SHALLOW, 8))]
    depths = [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8]
    while len(todo):
        # Strings that agree in all keys stay together; a string left alone is done.
        order = np.lexsort(keys[::-1])
        todo, keys = todo[order], [k[order] for k in keys]
        new = np.r_[True, np.any([k[1:] != k[:-1] for k in keys], 0)]
        alone = new & np.r_[new[1:], True]
        group_of = np.cumsum(new)[~alone]
        todo = todo[~alone]
        if not len(todo):
            break
        # Each group's first string is the path of a trie; the others leave it at their first differing word.
        first = np.flatnonzero(np.r_[True, group_of[1:] != group_of[:-1]])
        leader = np.repeat(todo[first], np.diff(np.r_[first, len(todo)]))
        branch, value = np.full(len(todo), -1), np.zeros(len(todo), np.uint64)
        for depth in depths[::-1]:
            own = words[start[todo] + depth].astype(np.uint64)
            differs = own != words[start[leader] + depth]
            branch[differs], value[differs] = depth, own[differs]
        left = branch >= 0
        kind[todo[~left]] = leader[~left]
        todo, keys = todo[left], [group_of[left], branch[left], value[left]]
    return kind


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            text = text.as_py()
            pieces, at, removed, runs, stop = [], 0, 0, 0, -1
            if spans.is_valid:
                both = np.stack([spans.values.field("start").to_numpy(), spans.values.field("stop").to_numpy()])
                for start, end in both[:, np.argsort(both[0], kind="stable")].T.tolist():
                    if start > stop:
                        runs += 1
                        pieces.append(text[at:start])
                    removed += max(end - max(start, stop, 0), 0)
                    at = stop = max(stop, end)
            kept.append(b"".join([*pieces, text[at:]]))
            counts.append((len(text), removed, runs))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (zip(*counts) if counts else ([], [], [])))],
            ["row", "kept", "n_bytes", "n_removed", "n_spans"])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removing passages of 100 bytes or more that occurred earlier, as counts and a digest."""
    return drop_repeated_passages(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
