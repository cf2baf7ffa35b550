"""Token archive: documents as canonical Huffman codes of their token ids.

An archive is a folder with two tables.

``codebook``: ``token``, ``length``.  Codes are canonical: tokens sorted by (length, token)
take consecutive codes, so the lengths alone define them.  No code is longer than
``MAX_LENGTH`` bits; a decoder reads one table of 2 ** MAX_LENGTH entries.

``blocks``, in folders ``part=0, 1, ...`` that follow each other in ascending document order:
``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``checkpoints`` and
``bits``.  ``bits`` is the document's code stream, first bit highest, in 8-byte words.
``checkpoints`` holds the bit offset of every ``BLOCK``-th token as little-endian unsigned
64-bit integers.  Each block can be decoded alone, which is how one document's blocks, and those
of many documents, are decoded side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.staging import body, documents, shuffle_partitions, staged
from quarry.llm.tokens import text_encoder, tokenizer_file
from quarry.session import scratch_path

MAX_LENGTH = 20
BLOCK = 512
TEXTS_AT_ONCE = 500


def write_archive(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every whole text, followed by ``end_id``, into an archive at ``path``.

    Documents are ordered by ``doc_id``, then text; null ids come first.  A null text counts
    as empty, so it is stored as the end id alone.  Other columns are not read.
    """
    spark = docs.sparkSession
    ordered = (docs.select("doc_id", body().alias("text"))
               .repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text"))
    encoded = staged(ordered.mapInArrow(
        _tokenized(tokenizer, end_id), "part int, doc_id long, before long, n_tokens long, ids binary"), "ids")

    # At most one row for each token of the vocabulary, whatever the size of the corpus.
    counted = encoded.select("ids").mapInArrow(_counts, "token long, n long").groupBy("token").agg(F.sum("n")).toPandas()
    tokens, counts = counted["token"].to_numpy(np.int64), counted["sum(n)"].to_numpy(np.int64)
    lengths = code_lengths(counts, MAX_LENGTH)
    book = spark.createDataFrame([(int(t), int(n)) for t, n in zip(tokens, lengths)], "token long, length int")
    book.coalesce(1).write.parquet(f"{path}/codebook")

    # One row for each part.
    parts = Window.orderBy("part")
    offsets = (encoded.groupBy("part").agg(F.sum("n_tokens").alias("n"))
               .select("part", (F.sum("n").over(parts) - F.col("n")).alias("offset")))
    (encoded.join(F.broadcast(offsets), "part")
     .select("part", "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")
     .mapInArrow(_coded(tokens, lengths),
                 "part int, doc_id long, start long, n_tokens long, checkpoints binary, bits binary")
     .sortWithinPartitions("part", "start").write.partitionBy("part").parquet(f"{path}/blocks"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every document."""
    book = spark.read.schema("token long, length int").parquet(f"{path}/codebook").toPandas()
    blocks = spark.read.schema("doc_id long, start long, n_tokens long, checkpoints binary, bits binary, part int") \
        .parquet(f"{path}/blocks").drop("part")
    return blocks.mapInArrow(_decoded(book["token"].to_numpy(np.int64), book["length"].to_numpy(np.int64)),
                             "doc_id long, start long, n_tokens long, ids binary")


def _tokenized(path: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = text_encoder(path), TaskContext.get().partitionId(), 0
        for batch in _slices(batches):
            ids = [encoder.encode(text) + end for text in batch["text"].to_pylist()]
            n = np.array([len(x) // 4 for x in ids], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), part, np.int32)), batch["doc_id"], pa.array(before + np.cumsum(n) - n),
                 pa.array(n), pa.array(ids, pa.binary())], ["part", "doc_id", "before", "n_tokens", "ids"])
            before += int(n.sum())

    return run


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in _slices(batches):
        found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4"), minlength=len(counts))
        found[: len(counts)] += counts
        counts = found
    tokens = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts[tokens])], ["token", "n"])


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over ``longest`` bits, by package-merge.

    Each round pairs up the cheapest items of the last round and merges the pairs with the
    symbols.  A symbol's code is as long as the number of rounds in which it is taken.
    """
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    if len(counts) > 2**longest:
        raise ValueError(f"{len(counts)} symbols have no prefix code of at most {longest} bits")
    order = np.argsort(counts, kind="stable")
    symbols = counts[order]
    items, rounds = symbols, [np.ones(len(symbols), bool)]
    for _ in range(longest - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([symbols, pairs])
        by_cost = np.argsort(merged, kind="stable")
        items = merged[by_cost]
        rounds.append(by_cost < len(symbols))
    lengths, taken = np.zeros(len(symbols), np.int64), 2 * len(symbols) - 2
    for is_symbol in reversed(rounds):
        own = int(is_symbol[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.empty_like(lengths)
    out[order] = lengths
    return out


def canonical_codes(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the tokens by (length, token), and their codes in that order."""
    order = np.lexsort((tokens, lengths))
    steps = np.left_shift(1, MAX_LENGTH - lengths[order])
    return order, (np.cumsum(steps) - steps) >> (MAX_LENGTH - lengths[order])


def _coded(tokens: np.ndarray, lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, codes = canonical_codes(tokens, lengths)
        code_of, length_of = np.zeros(tokens.max(initial=0) + 1, np.uint64), np.zeros(tokens.max(initial=0) + 1, np.uint8)
        code_of[tokens[order]], length_of[tokens[order]] = codes, lengths[order]
        for batch in _slices(batches):
            streams = pack_bits(np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4"),
                                batch["n_tokens"].to_numpy(), code_of, length_of)
            checkpoints, bits = zip(*streams)
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("part", "doc_id", "start", "n_tokens")]
                + [pa.array(checkpoints, pa.binary()), pa.array(bits, pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "checkpoints", "bits"])

    return run


def pack_bits(ids: np.ndarray, n_tokens: np.ndarray, code_of: np.ndarray,
              length_of: np.ndarray) -> list[tuple[bytes, bytes]]:
    """Checkpoints and code stream of each document; ``ids`` holds their tokens in a row, at least one each."""
    lengths, codes = length_of[ids].astype(np.int64), code_of[ids]
    ends = np.cumsum(n_tokens)
    starts = ends - n_tokens
    bits = np.cumsum(lengths) - lengths
    used = np.add.reduceat(lengths, starts)
    words = (used + 63) // 64
    first_word = np.cumsum(words) - words
    position = bits + np.repeat(first_word * 64 - bits[starts], n_tokens)
    word, room = position >> 6, 64 - (position & 63) - lengths
    inside = room >= 0
    high = np.where(inside, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
    heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    out = np.zeros(int(words.sum()) + 1, np.uint64)
    out[word[heads]] = np.add.reduceat(high, heads)  # codes do not overlap, so adding them joins them
    over = ~inside
    out[word[over] + 1] += codes[over] << (64 + room[over]).astype(np.uint64)
    stream = out.astype(">u8").tobytes()
    relative = position - np.repeat(first_word * 64, n_tokens)
    return [(relative[s:e:BLOCK].astype("<u8").tobytes(), stream[8 * w: 8 * (w + n)])
            for s, e, w, n in zip(starts, ends, first_word, words)]


def _decoded(tokens: np.ndarray, lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, _ = canonical_codes(tokens, lengths)
        repeats = np.left_shift(1, MAX_LENGTH - lengths[order])
        token_at = np.repeat(tokens[order].astype("<u4"), repeats)
        length_at = np.repeat(lengths[order].astype(np.uint8), repeats)
        for batch in _slices(batches):
            n_tokens = batch["n_tokens"].to_numpy()
            ids = unpack_bits(batch["checkpoints"].to_pylist(), batch["bits"].to_pylist(), n_tokens, token_at, length_at)
            ends = 4 * np.cumsum(n_tokens)
            whole = ids.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"],
                 pa.array([whole[e - 4 * n: e] for e, n in zip(ends, n_tokens)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])

    return run


def unpack_bits(checkpoints: list[bytes], bits: list[bytes], n_tokens: np.ndarray, token_at: np.ndarray,
                length_at: np.ndarray) -> np.ndarray:
    """All tokens of the documents in a row; each step decodes one token of every block."""
    blocks = -(-n_tokens // BLOCK)
    first_byte = np.cumsum([0] + [len(b) for b in bits[:-1]])
    position = np.frombuffer(b"".join(checkpoints), "<u8").astype(np.int64) + 8 * np.repeat(first_byte, blocks)
    number = np.arange(len(position)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    left = np.minimum(np.repeat(n_tokens, blocks) - number * BLOCK, BLOCK)
    target = np.repeat(np.cumsum(n_tokens) - n_tokens, blocks) + number * BLOCK
    longest_first = np.argsort(-left, kind="stable")
    position, left, target = position[longest_first], left[longest_first], target[longest_first]
    active = np.searchsorted(-left, -np.arange(BLOCK), side="left")  # blocks with more than t tokens
    stream = np.frombuffer(b"".join(bits) + bytes(8), np.uint8)
    window = np.ndarray(len(stream) - 3, ">u4", stream, strides=(1,))  # the 32 bits from every byte on
    out = np.empty(int(n_tokens.sum()), "<u4")
    for t, n in enumerate(active):
        if not n:
            break
        at = position[:n]
        entry = (window[at >> 3].astype(np.int64) >> (32 - MAX_LENGTH - (at & 7))) & (2**MAX_LENGTH - 1)
        out[target[:n] + t] = token_at[entry]
        position[:n] = at + length_at[entry]
    return out


def archived_token_checksums(spark: SparkSession, folder: str, tokenizer: str | None = None,
                             end_id: int = 2) -> DataFrame:
    """Archive the token ids of all documents, read the archive back and give each document's place and checksum."""
    path = scratch_path(spark, "archive")
    write_archive(documents(spark, folder), tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id, path)
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
