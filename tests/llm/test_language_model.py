import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.language_model import CLASSES, FREQUENT, PAIRS, _features, _histories, _log_shares, is_held_out, scored_documents


def tokens(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()) + [None]


def test_counts_and_base_scores_equal_a_plain_computation(spark, corpus):
    rows = [(r.doc_id, r.text) for r in corpus.collect()]
    held = [zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2 for i, _ in rows]
    seen = Counter(t for (_, text), out in zip(rows, held) if not out for t in tokens(text))
    total, kinds = sum(seen.values()), len(seen)
    expected = sorted(
        (-1 if i is None else i, out, len(tokens(text)), sum(t in seen for t in tokens(text)), total,
         round(sum(math.log10((seen[t] + 1) / (total + kinds + 1)) for t in tokens(text)), 6)) for (i, text), out in zip(rows, held))
    found = scored_documents(corpus, is_held_out()).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:5], round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_model_predicts_held_out_text_better_than_word_counts(spark):
    draw = np.random.default_rng(3)
    # Invented languages: words of one text all come from one of them.
    languages = [["".join(draw.choice(list(letters), 5)) + end for _ in range(300)] for letters, end in (("abcd", "en"), ("efgh", "ion"), ("ijkl", "ux"))]
    docs = [(i, " ".join(draw.choice(languages[i % 3], 80))) for i in range(600)]
    rows = scored_documents(spark.createDataFrame(docs, "doc_id long, text string"), is_held_out()).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.8 * math.log10(3)  # to know the language is worth log10(3) a word, but for the first one


def test_shares_of_classes_add_up_to_one():
    draw = np.random.default_rng(5)
    weights = draw.normal(size=(CLASSES + FREQUENT + 1 + PAIRS + 1, CLASSES)).astype(np.float32)
    kinds = np.array([5, 200, 7, 0, 9, 0], np.uint8)
    history = _histories(kinds, np.array([4, 2]), np.array([0, 4]))
    assert history.tolist() == [0, 5 * 121, 200 * 121 + 5, 7 * 121 + 5, 0, 9 * 121]
    assert np.exp(_log_shares(weights, _features(history))).sum(1) == pytest.approx(np.ones(6), abs=1e-4)


def test_no_documents_and_no_training_text(spark, empty):
    assert scored_documents(empty, is_held_out()).count() == 0
    alone = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = scored_documents(alone, F.lit(True)).collect()[0]
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
