"""Each operator against a plain computation of the same thing in memory."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import fingerprints, line_dedup, near_duplicates, packing, quality, repeated_passages, token_archive
from quarry.llm.tokens import text_encoder, tokenizer_file


def ordered(rows):
    return sorted(rows, key=str)


def pairs(corpus):
    return [(r["doc_id"], r["text"] or "") for r in corpus.select("doc_id", "text").collect()]


def in_order(corpus):
    return sorted(pairs(corpus), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))


class Sets(dict):
    """Disjoint sets."""

    def root(self, x):
        while self.setdefault(x, x) != x:
            x = self[x]
        return x

    def join(self, a, b):
        self[self.root(a)] = self.root(b)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(corpus, name):
    path = tokenizer_file(name)
    plain = Tokenizer.from_file(path)
    texts = [t for _, t in pairs(corpus)] + ["a  b", " a\n  b ", "it's ßÉ, ÿ. 12.5", "x<|endoftext|> y", "é .", "\n \n", "ΟΣ Σ",
                                             "one.\nTwo!!\nit's", "a\n\nb\t\nc", "é!\u0301 a\u0301.\nb", "x'.s y_? ×÷ª²!"]
    for text in texts:
        assert np.frombuffer(text_encoder(path).encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_archive_round_trip(spark, corpus, empty, tmp_path):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    token_archive.write_archive(corpus, tokenizer, 2, str(tmp_path / "archive"))
    found = token_archive.read_archive(spark, str(tmp_path / "archive")).collect()
    plain, expected, start = Tokenizer.from_file(tokenizer), [], 0
    for doc_id, text in in_order(corpus):
        ids = plain.encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert ordered((r[0], r[1], r[2], np.frombuffer(r[3], "<u4").tolist()) for r in found) == ordered(expected)
    token_archive.write_archive(empty, tokenizer, 2, str(tmp_path / "none"))
    assert token_archive.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = 2 ** np.arange(40)
    for longest in (6, 12, 40):
        lengths = token_archive.code_lengths(counts, longest)
        assert lengths.max() <= longest and (2.0**-lengths).sum() == 1 and (np.diff(lengths) <= 0).all()


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines(corpus, empty, keep_first):
    where = defaultdict(set)
    for row in pairs(corpus):
        for line in row[1].split("\n"):
            where[line.strip(" \t\n\v\f\r").lower()].add(row)
    common = {key for key, rows in where.items() if key and len(rows) >= 10}
    assert common
    found = line_dedup.drop_common_lines(corpus.withColumn("n_lines", F.lit("clash")), keep_first=keep_first).collect()
    assert len(found) == corpus.count() and set(found[0].asDict()) == {*corpus.columns, "n_lines", "n_dropped"}
    if keep_first:
        left = Counter(line.strip(" \t\n\v\f\r").lower() for r in {(r["doc_id"], r["text"]) for r in found} for line in set(r[1].split("\n")))
        assert all(left[key] == 1 for key in common)
    else:
        kept = [(i, [x for x in t.split("\n") if x.strip(" \t\n\v\f\r").lower() not in common], t.count("\n") + 1) for i, t in pairs(corpus)]
        assert ordered((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found) == \
            ordered((i, "\n".join(k), n, n - len(k)) for i, k, n in kept)
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_near_duplicate_classes(corpus, empty):
    shingles = {}
    for row in pairs(corpus):
        words = tuple(row[1].lower().split())
        shingles[row] = (words, {words[k: k + 5] for k in range(max(len(words) - 4, 1))} if words else set())
    classes, rows = Sets(), list(shingles)
    for k, a in enumerate(rows):
        for b in rows[:k]:
            both = len(shingles[a][1] & shingles[b][1])
            if shingles[a][0] == shingles[b][0] or (both and both >= 0.8 * len(shingles[a][1] | shingles[b][1])):
                classes.join(a, b)
    lowest = {}
    for row in rows:
        if row[0] is not None:
            lowest[classes.root(row)] = min(row[0], lowest.get(classes.root(row), row[0]))
    found = near_duplicates.near_duplicate_classes(corpus).collect()
    assert ordered(map(tuple, found)) == ordered((row[0], lowest.get(classes.root(row))) for row in pairs(corpus))
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_columns_of_the_input_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "one text", 5, 6), (2, "one text", 7, 8), (3, None, 9, 9)], "doc_id long, text string, leading int, document int")
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "one text", 5, 6), (3, None, 9, 9)]
    assert quality.good_documents(docs.withColumn("lang", F.lit("en")), docs.select("doc_id")).columns == [*docs.columns, "lang"]


@pytest.mark.parametrize("meetings", [32, 1])
def test_near_duplicates_are_found_within_a_large_template_family(spark, monkeypatch, meetings):
    monkeypatch.setattr(near_duplicates, "MEETINGS", meetings)
    monkeypatch.setattr(near_duplicates, "BLOCK", 64)
    # Made-up forms: any two have about 0.7 of their shingles in common, but the few that are hardly filled in have 0.85.
    template = " ".join(f"t{k}" for k in range(144))
    texts = [" ".join([template, *(f"o{k}x{n}" for n in range(12 if k % 75 == 7 else 36))]) for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(map(tuple, near_duplicates.near_duplicate_classes(docs).collect()))
    assert found == {k: 7 if k % 75 == 7 else k for k in range(300)}


def test_dart_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(1)
    a, b = rng.uniform(0.1, 5, 200), rng.uniform(0.1, 5, 200)
    elements = near_duplicates.mixed(np.arange(1, 201, dtype=np.uint64))
    signatures = near_duplicates.dart_signatures(np.r_[elements, elements], np.r_[a, b], np.array([200, 200]), 4096)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_repeated_passages(corpus, empty):
    first, expected = {}, []
    rows = in_order(corpus)
    for doc_id, text in rows:
        data = text.encode()
        for at in range(len(data) - 99):
            first.setdefault(data[at: at + 100], (doc_id, text, at))
    for doc_id, text in rows:
        data = text.encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if first[data[at: at + 100]] != (doc_id, text, at):
                covered[at: at + 100] = True
        runs = int((np.diff(np.r_[0, covered.astype(int)]) == 1).sum())
        expected.append((doc_id, np.frombuffer(data, np.uint8)[~covered].tobytes(), len(data), int(covered.sum()), runs))
    ids = Counter(i for i, _ in set(rows))
    found = repeated_passages.drop_repeated_passages(corpus).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    # Texts under one id follow each other by hash, so they are left out here.
    assert ordered((r[0], bytes(r[1]), *r[2:]) for r in found if ids[r[0]] == 1) == ordered(r for r in expected if ids[r[0]] == 1)
    assert repeated_passages.drop_repeated_passages(empty).count() == 0


def test_fingerprints_measure_common_paragraphs(corpus, empty):
    def pieces(text):
        return {line[k: k + 128] for line in text.split("\n") for k in range(0, len(line), 128)}

    def share(a, b):
        return len(a & b) / len(a | b) if a | b else 1.0

    rows, expected = in_order(corpus), []
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                         round(share(pieces(text), pieces(edited)), 9), round(share(pieces(text), pieces(after)), 9)))
    found = fingerprints.fingerprint_drift(corpus).collect()
    assert ordered((r[0], r[1], r[2], round(r[5], 9), round(r[6], 9)) for r in found) == ordered(expected)
    assert fingerprints.fingerprint_drift(empty).count() == 0


def test_packing_places_every_piece_once_without_gaps(corpus, empty):
    path = tokenizer_file("word_bpe_49k.json")
    found = packing.pack_documents(corpus, path, capacity=256).toPandas()
    plain, expected = Tokenizer.from_file(path), []
    for doc_id, text in pairs(corpus):
        ids = np.array(plain.encode(text, add_special_tokens=False).ids + [0], "<u4")
        expected += [(doc_id, n, at, len(ids[at: at + 256]), zlib.crc32(ids[at: at + 256].tobytes())) for n, at in enumerate(range(0, len(ids), 256))]
    told = found[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)
    assert ordered((None if r[0] != r[0] else int(r[0]), *map(int, r[1:])) for r in told) == ordered(expected)
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == (pieces["length"].cumsum() - pieces["length"]).tolist() and pieces["length"].sum() <= 256
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 256) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_linear_program_beats_best_fit_where_lengths_pair_up():
    lengths = np.random.default_rng(0).integers(600, 1100, 50_000)
    histogram = np.bincount(lengths, minlength=2049)
    plan = packing.plan_sequences(histogram)
    packed = np.zeros_like(histogram)
    for contents, number in plan:
        assert sum(n * k for n, k in contents) <= 2048
        for n, k in contents:
            packed[n] += k * number
    assert (packed == histogram).all() and sum(n for _, n in plan) < sum(n for _, n in packing._best_fit(histogram.copy()))


def test_small_tables_are_packed_by_the_program_too():
    histogram = np.bincount([14, 21, 21, 25, 27, 27, 29, 36, 46, 54], minlength=101)  # 300 in all
    assert sum(n for _, n in packing.plan_sequences(histogram)) == 3
    assert sum(n for _, n in packing._best_fit(histogram.copy())) == 4
    assert packing.plan_sequences(np.zeros(101, np.int64)) == []


def test_texts_without_candidates_are_left_out_before_any_shuffle(spark, capsys):
    rows = spark.range(20000).select(F.xxhash64("id").alias("node"), "id")
    kept = near_duplicates._maybe_among(rows, rows.where("id % 10 = 0").select("node"))
    kept.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(node" not in plan
    ids = {r.id for r in kept.collect()}
    assert ids >= set(range(0, 20000, 10)) and len(ids) < 2100


def test_only_texts_with_candidates_are_shuffled_for_the_exact_join(spark, capsys):
    rows = spark.range(20000).select(F.xxhash64("id").alias("node"), "id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more candidates than fit a broadcast
    try:
        kept = near_duplicates._among(rows, rows.where("id % 10 = 0").select("node").distinct())
        kept.explain()
        plan = capsys.readouterr().out
        assert -1 < plan.find("SortMergeJoin") < plan.find("BroadcastHashJoin")  # the bitmap comes first, so stands below
        assert sorted(r.id for r in kept.collect()) == list(range(0, 20000, 10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
