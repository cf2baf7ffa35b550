"""Word shingles of whole batches of texts as 64-bit hashes, in array operations without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken in slices of about this many bytes, at least one text at a time.
SLICE_BYTES = 2_000_000
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = mixed(_LOWER.astype(np.uint64) + np.uint64(1))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Batches cut so that the binary column holds about ``SLICE_BYTES`` each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = byte_offsets(batch[column])
        at = 0
        while at < batch.num_rows:
            end = max(int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1, at + 1)
            yield batch.slice(at, end - at)
            at = end


def byte_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in a row, and where each text begins (one more entry: the end)."""
    offsets = byte_offsets(texts)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of words of each text.

    A word is a run of bytes other than ASCII white space; A-Z count as a-z.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    white = _WHITE[data]
    begins = ~white
    begins[1:] &= white[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = ~white[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    place = np.arange(len(data))
    since = place - np.maximum.accumulate(np.where(begins, place, 0))
    powers = np.multiply.accumulate(np.full(int(since.max()) + 1, _BASE))
    value = _BYTE[data] * powers[since]
    value[white] = 0
    return mixed(np.add.reduceat(value, starts)), np.diff(np.searchsorted(starts, offsets))


def word_shingles(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``words`` words, and their number in each text.

    A text of fewer words is one shingle; one without words has none.
    """
    hashes, n_words = word_hashes(texts)
    n = np.where(n_words > 0, np.maximum(n_words - words + 1, 1), 0)
    first = np.repeat(np.cumsum(n_words) - n_words, n) + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    last = np.repeat(np.cumsum(n_words), n)
    out = np.zeros(len(first), np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for k in range(words):
        out = (out * _BASE) + np.where(first + k < last, padded[first + k], np.uint64(0))
    return mixed(out), n
