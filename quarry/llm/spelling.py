"""Spelling variants: words one edit apart, found over a reduced alphabet and verified on the words themselves.

A reduced word has each letter replaced by one of a few symbols.  Words one edit apart have reduced
words at most one edit apart, so the one-edit neighbourhoods of the reduced words, joined with the
reduced vocabulary, hold every pair of near words.  With few symbols a neighbourhood is small, with
many symbols few other words fall into it; the result is the same with any number.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.shingles import text_slices
from quarry.llm.staging import body, documents, staged

RUN = r"[a-zÀ-ÿ]{%d,}"
#: Distinct words that a task counts before it passes its counts on.
COUNTED = 200_000
#: Words above this length travel as a digest, so that a long word is not copied into each of its neighbours.
LONG = 40
#: Neighbours that are generated at once.
AT_ONCE = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def word_counts(docs: DataFrame, min_length: int = 7, typing_errors: int | None = None) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words of at least ``min_length`` letters.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.  With
    ``typing_errors`` about one in so many words of a document loses a letter in all its places there;
    the crc32 of "<doc_id>:<word>" decides which word and which letter.  That gives a corpus whose
    variants are known.  A null text has no words, and a null doc_id counts as an empty one.
    """
    counted = docs.select("doc_id", body().cast("binary").alias("text")).mapInArrow(
        _counted(min_length, typing_errors), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame, symbols: int = 7) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of distinct words exactly one inserted, deleted or replaced letter apart.

    ``words`` has ``word`` and ``n``, each word once; ``n`` and ``near_n`` come back with the pairs.
    Each pair of reduced words is sought from one side only: from the longer word by a deletion, or else
    from the one whose replaced symbol is the smaller.
    """
    letters = F.char_length("word")
    one_edit = "levenshtein(a, b, 1) = 1 and (char_length(a) != char_length(b) or not same or a < b)"
    pairs = _met(words.where(letters <= LONG).withColumn("name", F.col("word")), symbols).where(one_edit)
    digests = words.where(letters >= LONG).withColumn("name", F.sha2("word", 256))
    texts = digests.select("name", "word")
    long_pairs = (_met(digests, symbols).withColumnsRenamed({"a": "digest_a", "b": "digest_b"})
                  .join(texts.toDF("digest_a", "a"), "digest_a").join(texts.toDF("digest_b", "b"), "digest_b")
                  .where(one_edit).where((F.char_length("a") > LONG) | (F.char_length("b") > LONG)))
    pairs = pairs.select("a", "b", "n_a", "n_b").union(long_pairs.select("a", "b", "n_a", "n_b"))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _met(named: DataFrame, symbols: int) -> DataFrame:
    """Names ``a`` and ``b`` of words whose reduced words are at most one edit apart; those of ``same`` reduced words meet in both orders."""
    fields = "key long, name string, n long"
    near = named.mapInArrow(_neighbourhood(symbols), fields).toDF("key", "a", "n")
    own = named.mapInArrow(_reduced(symbols), fields).toDF("key", "b", "n_b")
    return near.join(own, "key").select("a", "b", F.abs("n").alias("n_a"), "n_b", (F.col("n") < 0).alias("same"))


def spelling_forms(words: DataFrame, times: int = 10, symbols: int = 7) -> DataFrame:
    """For every word its usual ``form``: the near word of largest count, if that is ``times`` the word's own or more.

    Ties go to the smallest near word in code-point order.  ``root`` follows the forms from the word to
    the last one and is the word itself without a form; ``n_near`` counts near words, and ``form_n`` is the count
    of the form.  ``words`` has ``word`` and ``n``, each word once; no words give no rows.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants, so times is at least 2")
    words = staged(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = staged(words.join(near, "word", "left").withColumn("fits", -F.col("best.less") >= times * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.expr("case when fits then best.near end").alias("form"), F.expr("case when fits then -best.less end").alias("form_n")), "forms")
    # Counts grow along a chain of forms, so it ends; each round doubles the steps taken.
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _counted(min_length: int, typing_errors: int | None):
    run_of_letters = re.compile(RUN % min_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in text_slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = Counter(run_of_letters.findall(text.as_py().lower().decode()))  # bytes.lower() changes A-Z only
                if typing_errors:
                    seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word in [w for w in found if not zlib.crc32(w.encode(), seed) % typing_errors]:
                        at = zlib.crc32(word.encode(), seed) % len(word)
                        total[word[:at] + word[at + 1:]] += found.pop(word)
                total.update(found)
            if len(total) > COUNTED:
                yield _rows(total, min_length)
                total = Counter()
        yield _rows(total, min_length)

    return run


def _rows(total: Counter[str], min_length: int) -> pa.RecordBatch:
    kept = {w: n for w, n in total.items() if len(w) >= min_length}
    return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])


def _by_length(batches: Iterator[pa.RecordBatch], symbols: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Words of one length at a time, their symbols (words x letters, from 1) and the powers that weigh the places."""
    for batch in batches:
        words = batch["word"].to_pylist()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == length)
            size = max(1, AT_ONCE // (length * symbols))
            powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(length, _BASE, np.uint64)])
            for part in np.split(same, range(size, len(same), size)):
                letters = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), "<u4").reshape(len(part), length)
                yield batch.take(pa.array(part)), letters.astype(np.uint64) % np.uint64(symbols) + np.uint64(1), powers


def _reduced(symbols: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, letters, powers in _by_length(batches, symbols):
            yield _keyed(words, np.arange(len(letters)), (letters * powers[:-1]).sum(1, dtype=np.uint64), words["n"])

    return run


def _neighbourhood(symbols: int):
    """Keys of the reduced word itself (with a negative n), of its deletions, and of its replacements by larger symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, letters, powers in _by_length(batches, symbols):
            terms = letters * powers[:-1]
            whole = terms.sum(1, dtype=np.uint64)
            n = words["n"].to_numpy()
            yield _keyed(words, np.arange(len(letters)), whole, pa.array(-n))
            # Letters behind the deleted one move up by a place.  In a run of equal symbols any deletion gives the same word.
            up_to = np.cumsum(terms, 1, dtype=np.uint64)
            shorter = up_to - terms + (whole[:, None] - up_to) * _INVERSE
            word, at = np.nonzero(np.c_[letters[:, 1:] != letters[:, :-1], np.ones(len(letters), bool)])
            yield _keyed(words, word, shorter[word, at], pa.array(n[word]))
            for more in range(1, symbols):
                word, at = np.nonzero(letters + np.uint64(more) <= symbols)
                yield _keyed(words, word, whole[word] + np.uint64(more) * powers[at], pa.array(n[word]))

    return run


def _keyed(words: pa.RecordBatch, of: np.ndarray, key: np.ndarray, n: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), words["name"].take(pa.array(of)), n], ["key", "name", "n"])


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Usual forms of all words of seven letters or more that occur twice or more, with typing errors set into the texts."""
    return spelling_forms(word_counts(documents(spark, folder), typing_errors=31).where("n >= 2"))
