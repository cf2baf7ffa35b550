import re
import zlib
from collections import Counter

from quarry.llm.spelling import near_words, spelling_forms, word_counts


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(counts, times):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_counts_and_forms_equal_a_plain_computation(spark, corpus):
    counts = Counter()
    for row in corpus.collect():
        for word in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in word)
            h = zlib.crc32(f"{'' if row.doc_id is None else row.doc_id}:{word}".encode())
            counts[word if h % 31 else word[: h % len(word)] + word[h % len(word) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    words = word_counts(corpus, min_length=3, typing_errors=31)
    # Runs of three letters that lose one are too short, as are all runs below three.
    assert {(r.word, r.n) for r in words.where("n >= 2").collect()} == set(counts.items())
    for symbols in (2, 7):
        assert {tuple(r) for r in spelling_forms(words.where("n >= 2"), times=3, symbols=symbols).collect()} == plain_forms(counts, 3)


def test_ties_chains_and_long_words(spark, empty):
    long = "ab" * 300
    counts = {"receive": 1000, "recieve": 3, "receeve": 3, "receives": 100, "receivess": 10, "receivesss": 1, "xeceive": 1000, "zeceive": 1,
              long: 50, long + "c": 2, long[:7] + long[8:]: 5, "ÿeceive": 1, "aaaaaaaa": 5, "aaaaaaa": 50, "×÷×÷×÷×": 1}
    found = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == plain_forms(counts, 10)
    assert spelling_forms(word_counts(empty)).count() == 0


def test_each_pair_is_found_once(spark):
    words = [a + b + c + d for a in "abhi" for b in "abhi" for c in ["", "a", "h"] for d in "ao"]
    frame = spark.createDataFrame([(w, 1) for w in set(words)], "word string, n long")
    pairs = [(r.word, r.near) for r in near_words(frame.distinct(), symbols=7).collect()]
    assert sorted(pairs) == sorted((a, b) for a in set(words) for b in set(words) if one_edit(a, b))
