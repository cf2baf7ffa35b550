import hashlib
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from quarry.llm.token_alignment import token_alignment
from quarry.llm.tokens import tokenizer_file

BYTES, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
ODD = ["a  b", " lead and trail ", "tab\there", "mark ▁ lost", "<|endoftext|> and </s>", "end\n", "\n\n\nthree", "nul\x00\x1c x", "日本 語 😀", "don't stop", "\r\nwin"]


def plain(texts):
    """Whole texts, token by token, with offsets from the tokens' bytes."""
    a_model, b_model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    decoded = {chr(b): b for b in letters} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters)}
    vocabulary = {i: t for t, i in a_model.get_vocab().items()}
    counts, out = Counter(), []
    for text in texts:
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        a_bytes = [bytes(decoded[c] for c in vocabulary[i]) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(b_model.id_to_piece, b))]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            out.append(None)
            continue
        a_ends, b_ends = ([sum(map(len, t[: k + 1])) for k in range(len(t))] for t in (a_bytes, b_bytes))
        groups, links, i, j = [], [], 0, 0
        for end in sorted({*a_ends} & {*b_ends}):
            m, n = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
            links.append((a[m - 1], b[n - 1]))
            i, j = m, n
        counts.update(links)
        out.append((len(a), len(b), groups, links))
    return counts, out


def test_equals_whole_text_alignment(spark, corpus):
    texts = [r.text[:3000] if r.text else r.text for r in corpus.select("text").collect()] + ODD * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    counts, expected = plain(texts)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = {r.doc_id: r for r in token_alignment(docs, BYTES, PIECES).collect()}
    assert len(found) == len(texts)
    for k, row in enumerate(expected):
        if row is None:
            assert tuple(found[k]) == (k, 0, 0, 0, 0, 0, 0, ""), texts[k]
            continue
        n_a, n_b, groups, links = row
        assert tuple(found[k]) == (
            k, n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest()), texts[k]
    assert expected[texts.index("mark ▁ lost")] is None and expected[texts.index("a  b")] is not None


def test_without_documents(spark, empty):
    assert token_alignment(empty, BYTES, PIECES).count() == 0
