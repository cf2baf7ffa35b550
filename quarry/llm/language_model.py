"""A hashed maximum-entropy language model, trained on part of a corpus and scoring all of it.

The softmax is factored by classes: P(word | history) = P(class | history) * P(word | class).  The most
frequent words are classes of their own; all others are hashed by their last two bytes, which
mostly tell the language and the kind of word.  Three features of the history have weights for
each class: the class of the word before, a skip feature (the last frequent word before that one),
and the hashed pair of both.  The word factor has one weight for each word, whose best value is known
from counts over the whole training text, so the vocabulary grows with the corpus.

Histories recur: a corpus has far fewer pairs of features than words.  Training text is therefore
counted by history and class once, and each gradient step goes over these counts on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.shingles import mixed, text_bytes, text_slices, word_hashes
from quarry.llm.staging import body, documents, staged

#: Class 0 is the end of a text, classes 1 to FREQUENT are single words.
CLASSES, FREQUENT = 256, 120
#: Buckets of the hashed pair of features.
PAIRS = 4096
#: Gradient steps, the part of a weight's deviation that a step removes, and the occurrences that hold a weight back.
STEPS, RATE, PRIOR = 12, 0.4, 20.0
#: Texts whose words are looked up together hold about so many words.
BLOCK = 1_500_000
#: Histories whose classes are predicted at once.
AT_ONCE = 4096
END = np.uint64(0)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def is_held_out(doc_id: str = "doc_id", parts: int = 7, part: int = 2) -> Column:
    """Whether a document is kept out of training: the crc32 of its id as text decides.  A null id counts as empty."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts == part


def scored_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: log10 probabilities of its text under word counts and under the model.

    A token is a run of bytes other than ASCII white space, with A-Z in lower case, and each text closes
    with one end token; a null text is empty.  The model learns from the documents where ``held_out`` is
    false.  ``n_known`` counts tokens that occur in training text, ``train_tokens`` all tokens of that
    text.  ``base_score`` is the add-one unigram score, in which all unknown words share one word's
    part; ``score`` is the model's.  Repeated rows count and come back as often as they occur, and
    no documents give no rows.
    """
    texts = staged(docs.select("doc_id", held_out.alias("held_out"), body().cast("binary").alias("text")).mapInArrow(
        _indexed, "block long, doc_id long, held_out boolean, places binary, "
                  "words array<struct<word: long, times: long, kind: int>>"), "indexed")
    asked = texts.where("words is not null").select("block", F.posexplode("words").alias("place", "asked")).select("block", "place", "asked.*")
    counts = staged(asked.groupBy("word").agg(F.sum("times").alias("n"), F.min("kind").alias("kind")), "word-counts")
    frequent = [r.word for r in counts.where("kind > 0 and n > 0").orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    own = docs.sparkSession.createDataFrame([(w, k + 1) for k, w in enumerate(frequent)], "word long, own int")
    classed = counts.join(F.broadcast(own), "word", "left").select("word", "n", F.coalesce("own", "kind").alias("class"))
    sizes = np.zeros((2, CLASSES))
    for row in classed.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("words")).collect():
        sizes[:, row["class"]] = row["n"], row["words"]

    answers = asked.select("block", "place", "word").join(classed, "word").select(F.col("block").alias("of"), "place", "n", "class")
    numbers = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double"
    classes = staged(texts.drop("words").groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(
        _looked_up(sizes), f"{numbers}, word_score double, classes binary"), "classes")
    weights = _trained(classes.where("not held_out"), sizes[0])
    return classes.mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(weights)), f"{numbers}, score double").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(sizes[0].sum())).cast("long").alias("train_tokens"), "base_score", "score")


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text with the places of its tokens in the block's list of distinct words, which the first row holds."""
    tokens, kinds, rows, size = [], [], [], 0
    for batch in text_slices(batches):
        hashes, n_words = word_hashes(batch["text"])
        ends = np.cumsum(n_words)
        hashes[hashes == END] = 1
        tokens.append(np.insert(hashes, ends, END))
        kinds.append(np.insert(_kinds(batch["text"]), ends, 0))
        rows.append((batch["doc_id"], batch["held_out"], n_words + 1))
        size += len(tokens[-1])
        if size >= BLOCK:
            yield _block(tokens, kinds, rows)
            tokens, kinds, rows, size = [], [], [], 0
    if rows:
        yield _block(tokens, kinds, rows)


def _kinds(texts: pa.Array) -> np.ndarray:
    """The class of each word if it is not frequent, from its last two bytes."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int32)
    white, first, last = _WHITE[data], np.zeros(len(data) + 1, bool), np.ones(len(data), bool)
    first[offsets] = True
    last[:-1] = white[1:] | first[1:-1]
    at = np.flatnonzero(last & ~white)
    letters = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    before = np.where(white[at - 1] | first[at], 0, letters[at - 1]).astype(np.uint64)
    return (FREQUENT + 1 + (mixed(before * np.uint64(256) + letters[at]) % np.uint64(CLASSES - FREQUENT - 1)).astype(np.int64)).astype(np.int32)


def _block(tokens: list[np.ndarray], kinds: list[np.ndarray], rows: list[tuple]) -> pa.RecordBatch:
    doc_id, held_out = (pa.concat_arrays(x) for x in list(zip(*rows))[:2])
    sizes = np.concatenate([x[2] for x in rows])
    words, first, place = np.unique(np.concatenate(tokens), return_index=True, return_inverse=True)
    in_training = np.repeat(~held_out.to_numpy(zero_copy_only=False), sizes)
    times = np.bincount(place[in_training], minlength=len(words))
    listed = pa.StructArray.from_arrays([pa.array(words.view(np.int64)), pa.array(times), pa.array(np.concatenate(kinds)[first])], ["word", "times", "kind"])
    ends = np.minimum(np.arange(len(sizes) + 1), 1) * len(words)
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed, mask=pa.array(np.arange(len(sizes)) > 0))
    # Blocks of equal tokens share their name, and then also their answers.
    digest = xxhash.xxh3_64(words.tobytes())
    digest.update(place.tobytes())
    block = int.from_bytes(digest.digest(), "little", signed=True)
    places = [p.astype("<i4").tobytes() for p in np.split(place, np.cumsum(sizes)[:-1])]
    return pa.RecordBatch.from_arrays([pa.array([block] * len(sizes), pa.int64()), doc_id, held_out, pa.array(places, pa.binary()), lists],
                                      ["block", "doc_id", "held_out", "places", "words"])


def _looked_up(sizes: np.ndarray):
    """The classes of each text's tokens, and the sums that need word counts only.  ``sizes`` holds each class's tokens and words."""
    of_all = np.log10(sizes.sum() + 1)
    of_class = np.log10(sizes.sum(0) + 1)  # one more: a class's unknown words

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        at = answers["place"].to_numpy()
        n, kind = np.zeros(len(at)), np.zeros(len(at), np.uint8)
        n[at], kind[at] = answers["n"].to_numpy(), answers["class"].to_numpy()
        place, n_tokens, starts = _joined(texts["places"], "<i4")
        score, kinds = np.log10(n + 1), kind[place]
        sums = [np.add.reduceat(x, starts) for x in ((n > 0)[place].astype(np.int64), (score - of_all)[place], (score - of_class[kind])[place])]
        classes = pa.array([k.tobytes() for k in np.split(kinds, starts[1:])], pa.binary())
        return pa.table([texts["doc_id"], texts["held_out"], pa.array(n_tokens), *map(pa.array, sums), classes],
                        ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "word_score", "classes"])

    return run


def _joined(column: pa.ChunkedArray | pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of a binary column in a row, and the size and start of each of its rows."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate(parts), sizes, np.cumsum(sizes) - sizes


def _histories(kinds: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each token the class before it and the last frequent word before that, as one number; 0 stands for none."""
    at, first = np.arange(len(kinds)), np.repeat(starts, sizes)
    before = np.where(at > first, np.roll(kinds, 1), 0).astype(np.int64)
    last = np.maximum.accumulate(np.where((kinds > 0) & (kinds <= FREQUENT), at, -1))
    last = np.r_[-1, -1, last][: len(kinds)]
    return before * (FREQUENT + 1) + np.where(last >= first, kinds[last], 0)


def _features(history: np.ndarray) -> list[np.ndarray]:
    """The rows of the weights that speak for a history."""
    pair = (mixed(history.astype(np.uint64) + np.uint64(1)) % np.uint64(PAIRS)).astype(np.int64)
    return [history // (FREQUENT + 1), CLASSES + history % (FREQUENT + 1), CLASSES + FREQUENT + 1 + pair]


def _log_shares(weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Natural logarithms of P(class | history); the last row of ``weights`` belongs to every history."""
    scores = weights[-1] + sum(weights[f] for f in features)
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _trained(training: DataFrame, tokens: np.ndarray) -> np.ndarray:
    """Weights (features x classes) after ``STEPS`` gradient steps over all training text.

    A step moves a weight by the difference between how often its feature and class occur together and
    how often the model expects them to, relative to the larger of the two.  Executors sum the
    differences; the driver gets one number for each weight, whatever the size of the corpus.
    """
    context = training.sparkSession.sparkContext
    counted = training.select("classes").mapInArrow(_counted, "history int, class int, n long")
    counts = staged(counted.groupBy("history", "class").agg(F.sum("n").alias("n")).repartitionByRange(8, "history"), "histories")
    weights = np.zeros((CLASSES + FREQUENT + 1 + PAIRS + 1, CLASSES), np.float32)
    weights[-1] = np.log(tokens + 0.5)
    for _ in range(STEPS):
        shared = context.broadcast(weights)
        rows = "feature int, observed binary, expected binary"
        step = counts.mapInArrow(_compared(shared), rows).repartition(8, "feature").mapInArrow(_added, rows).toArrow()
        observed, expected = (np.frombuffer(b"".join(step[c].to_pylist()), "<f4").reshape(-1, CLASSES) for c in ("observed", "expected"))
        weights = weights.copy()
        weights[step["feature"].to_numpy()] += RATE * (observed - expected) / (np.maximum(observed, expected) + PRIOR)
        shared.unpersist()
    return weights


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES * (FREQUENT + 1) * CLASSES, np.int64)
    for batch in batches:
        if batch.num_rows:
            kinds, sizes, starts = _joined(batch["classes"], "u1")
            total += np.bincount(_histories(kinds, sizes, starts) * CLASSES + kinds, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array((seen // CLASSES).astype(np.int32)), pa.array((seen % CLASSES).astype(np.int32)), pa.array(total[seen])],
                                     ["history", "class", "n"])


def _compared(shared):
    """How often each feature occurs with each class in these counts, and how often the model expects it to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        observed, expected = np.zeros(weights.shape, np.float32), np.zeros(weights.shape, np.float32)
        for batch in batches:
            history, of = np.unique(batch["history"].to_numpy(), return_inverse=True)
            n = np.zeros((len(history), CLASSES), np.float32)
            np.add.at(n, (of, batch["class"].to_numpy()), batch["n"].to_numpy())
            for start in range(0, len(history), AT_ONCE):
                features, part = _features(history[start: start + AT_ONCE]), n[start: start + AT_ONCE]
                model = np.exp(_log_shares(weights, features)) * part.sum(1, keepdims=True)
                for feature in features:
                    np.add.at(observed, feature, part)
                    np.add.at(expected, feature, model)
        yield _by_feature(observed, expected)

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    observed, expected = np.zeros((2, CLASSES + FREQUENT + 1 + PAIRS + 1, CLASSES), np.float32)
    for batch in batches:
        for total, column in ((observed, "observed"), (expected, "expected")):
            np.add.at(total, batch["feature"].to_numpy(), np.frombuffer(b"".join(batch[column].to_pylist()), "<f4").reshape(-1, CLASSES))
    yield _by_feature(observed, expected)


def _by_feature(observed: np.ndarray, expected: np.ndarray) -> pa.RecordBatch:
    seen = np.flatnonzero(expected.any(1))
    return pa.RecordBatch.from_arrays(
        [pa.array(seen.astype(np.int32)), *(pa.array([row.tobytes() for row in x[seen]], pa.binary()) for x in (observed, expected))],
        ["feature", "observed", "expected"])


def _scored(shared):
    """Scores of whole batches of texts; the softmax is computed once for each history that the batch holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            kinds, sizes, starts = _joined(batch["classes"], "u1")
            code = _histories(kinds, sizes, starts)
            held = np.flatnonzero(np.bincount(code))
            row = np.zeros(held[-1] + 1, np.int64)
            row[held] = np.arange(len(held))
            logs = np.concatenate([_log_shares(shared.value, _features(part)) for part in np.split(held, range(AT_ONCE, len(held), AT_ONCE))])
            score = np.add.reduceat(logs[row[code], kinds].astype(float), starts) / np.log(10) + batch["word_score"].to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(score)], [*batch.schema.names[:5], "score"])

    return run


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model of six sevenths of all documents."""
    return scored_documents(documents(spark, folder), is_held_out())
