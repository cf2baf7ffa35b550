"""How the tokens of two vocabularies line up over a corpus.

Equal texts are brought together by a shuffle on the full text, and each distinct text is tokenised and
aligned once, whatever the number of its copies; what it adds to corpus-wide counts is weighted by
them.  Both vocabularies cut a text before white space, so a text's alignment is that of its words
in a row, and a worker aligns a recurring word once.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from quarry.llm.staging import documents, staged
from quarry.llm.tokens import tokenizer_file

UNIT = re.compile(r"[ \n]+[^ \n]*")
#: White space that may form tokens with its neighbours; texts that hold any are aligned as a whole.
OTHER_WHITE = re.compile(r"[^\S \n]")
#: Units that a worker remembers, twice: the current ones and those before them.
REMEMBERED = 250_000
#: Texts whose links are counted together hold about so many characters.
BLOCK = 8_000_000

MEASURES = "n_a long, n_b long, n_groups long, n_links long"


def token_alignment(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """One row per document about the tokens of space + text in two vocabularies, A (byte-level BPE) and B (sentencepiece).

    Byte offsets where a token of A and one of B both end cut the tokens into groups (``n_groups``;
    ``groups_sha256`` digests "a1,a2|b1;a3|b2", the ids of all groups in order).  The two tokens that end
    there are linked (``n_links``).  The count of an id pair is the number of its links in all documents:
    ``count_sum`` adds it up over a document's links, and ``n_best`` counts the links whose B token has no
    pair of a higher count.  A text that is null or empty, or whose tokens do not spell it, has no
    tokens: its numbers are 0 and its digest is ''.  Strings of special tokens are plain text.
    Repeated rows stay repeated; no documents give no rows.
    """
    has_text = F.coalesce(F.col("text"), F.lit("")) != ""
    distinct = docs.where(has_text).groupBy("text").agg(F.count("*").alias("copies"))
    aligned = staged(distinct.mapInArrow(
        _aligned(byte_vocabulary, piece_vocabulary),
        f"block long, key binary, {MEASURES}, groups_sha256 string, links binary, pairs array<long>, times array<long>"), "aligned")

    asked = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "ask")).select(
        "block", "place", F.col("ask.pairs").alias("pair"), F.col("ask.times").alias("times"))
    counts = staged(asked.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    of_b = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    highest = counts.groupBy(of_b).agg(F.max("count").alias("highest"))
    rated = counts.select("pair", "count", of_b).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.join(rated, "pair").select(F.col("block").alias("of"), "place", "count", "best")
    measured = staged(aligned.drop("pairs", "times").groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(
        _measured, f"key binary, {MEASURES}, n_best long, count_sum long, groups_sha256 string"), "measured")

    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return docs.select("doc_id", F.when(has_text, F.unhex(F.md5("text"))).alias("key")).join(measured, "key", "left").select(
        "doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


class Aligner(dict):
    """For each unit, white space and the word behind it: its groups, its links, and the numbers of its tokens in A and B.

    None stands for a unit whose tokens do not spell it.  A link is a * 2^32 + b in eight bytes.
    """

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.older: dict = {}
        self.a = Tokenizer.from_file(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        decoded = _bytes_of_letters()
        self.a_bytes = {i: bytes(map(decoded.__getitem__, t)) if all(c in decoded for c in t) else t.encode()
                        for t, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        #: Whether no piece reaches over the start of a unit.
        self.cuts = not any("▁" in p.lstrip("▁") or ("\n" in p and p != "\n") for p in pieces)

    def align(self, text: str) -> list[tuple] | None:
        """The parts of a text's alignment, or None if its tokens do not spell it."""
        if self.cuts and not OTHER_WHITE.search(text):
            parts = [self[unit] for unit in UNIT.findall(" " + text)]
            if None not in parts:
                return parts
        whole = self._unit(" " + text)
        return None if whole is None else [whole]

    def __missing__(self, unit: str) -> tuple | None:
        found = self.older[unit] if unit in self.older else self._unit(unit)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[unit] = found
        return found

    def _unit(self, unit: str) -> tuple | None:
        a = self.a.encode(unit, add_special_tokens=False).ids
        # The model puts a space before its input: it stands for the unit's own, or goes again.
        b = self.b.encode(unit[1:]) if unit[0] == " " else self.b.encode(unit)[1:]
        of_a, of_b = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(of_a) == b"".join(of_b) == unit.encode():
            return None
        groups, links, start_a, start_b, at_a, at_b, i = [], [], 0, 0, 0, 0, 0
        for j, token in enumerate(of_b):
            at_b += len(token)
            while at_a < at_b:
                at_a += len(of_a[i])
                i += 1
            if at_a == at_b:
                groups.append(f"{','.join(map(str, a[start_a:i]))}|{','.join(map(str, b[start_b:j + 1]))}")
                links.append(a[i - 1] << 32 | b[j])
                start_a, start_b = i, j + 1
        return ";".join(groups), struct.pack(f"<{len(links)}q", *links), len(a), len(b)


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, as letters from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    """The worker's aligner, kept between tasks."""
    return Aligner(byte_vocabulary, piece_vocabulary)


def _aligned(byte_vocabulary: str, piece_vocabulary: str):
    """One row per text; the first row of a block also lists its distinct links and how often they occur with all copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(byte_vocabulary, piece_vocabulary)
        rows, links, copies, size = [], [], [], 0
        for batch in batches:
            for text, n in zip(batch["text"], batch["copies"].to_pylist()):
                text = text.as_py()
                parts = known.align(text)
                if parts is None:
                    continue
                groups, linked, n_a, n_b = zip(*parts)
                groups = ";".join(groups).encode()
                links.append(np.frombuffer(b"".join(linked), "<i8"))
                copies.append(n)
                n_links = len(links[-1])
                rows.append((hashlib.md5(text.encode()).digest(), sum(n_a), sum(n_b), n_links, n_links, hashlib.sha256(groups).hexdigest()))
                size += len(text)
                if size >= BLOCK:
                    yield _block(rows, links, copies)
                    rows, links, copies, size = [], [], [], 0
        if rows:
            yield _block(rows, links, copies)

    return run


def _block(rows: list[tuple], links: list[np.ndarray], copies: list[int]) -> pa.RecordBatch:
    sizes = np.fromiter(map(len, links), np.int64, len(links))
    pairs, place = np.unique(np.concatenate(links), return_inverse=True)
    times = np.bincount(place, np.repeat(np.array(copies, float), sizes), len(pairs)).astype(np.int64)
    places = [p.astype("<i4").tobytes() for p in np.split(place, np.cumsum(sizes)[:-1])]
    first = [None] * (len(rows) - 1)
    block = int.from_bytes(rows[0][0][:8], "little", signed=True)  # texts are distinct, and so are blocks
    key, n_a, n_b, n_groups, n_links, digest = zip(*rows)
    columns = {"block": pa.array([block] * len(rows), pa.int64()), "key": pa.array(key, pa.binary()), "n_a": pa.array(n_a), "n_b": pa.array(n_b),
               "n_groups": pa.array(n_groups), "n_links": pa.array(n_links), "groups_sha256": pa.array(digest), "links": pa.array(places, pa.binary()),
               "pairs": pa.array([pairs, *first], pa.list_(pa.int64())), "times": pa.array([times, *first], pa.list_(pa.int64()))}
    return pa.RecordBatch.from_pydict(columns)


def _measured(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up a block's answers over the links of each of its texts."""
    place = answers["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = answers["count"].to_numpy(), answers["best"].to_numpy(zero_copy_only=False)
    links = [np.frombuffer(x, "<i4") for x in texts["links"].to_pylist()]
    sums = pa.array([int(count[x].sum()) for x in links], pa.int64())
    bests = pa.array([int(best[x].sum()) for x in links], pa.int64())
    held = texts.select(["key", "n_a", "n_b", "n_groups", "n_links"])
    return held.append_column("n_best", bests).append_column("count_sum", sums).append_column("groups_sha256", texts["groups_sha256"])


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    return token_alignment(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
