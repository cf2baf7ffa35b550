import random

import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def corpus(spark):
    """Invented texts with copies, near copies, shared lines and passages, and rows that are null, empty or repeated."""
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(400)]

    def text(n):
        return "".join(draw.choice(words) + draw.choice([" "] * 9 + ["\n"]) for _ in range(n)).strip()

    texts = [text(draw.randint(1, 150)) for _ in range(120)]
    for k in range(30):
        own = texts[k].split(" ")
        own[len(own) // 2] = "changed"
        texts.append(" ".join(own))
    texts += texts[:5] * 3
    shared, passage = "All Rights reserved ", text(60)
    texts = [t + f"\n{shared}" if k % 8 == 0 else t for k, t in enumerate(texts)]
    texts = [t[:20] + passage + t[20:] if k % 11 == 0 else t for k, t in enumerate(texts)]
    texts += [None, "", "", " \n\t\n ", "x", text(4000), "ab " * 900, "\n" * 30]
    rows = [(k * 3, t, draw.choice(["en", "fr", None]), "big" if k % 3 else f"s{k % 7}", len(t or ""), k) for k, t in enumerate(texts)]
    rows += [rows[4], rows[4], (None, "without an id", None, None, None, None), (9, "same id as another", "en", "s1", 18, 0)]
    draw.shuffle(rows)
    schema = "doc_id long, text string, lang string, source string, n_chars long, place int"
    return spark.createDataFrame(rows, schema).repartition(5).cache()


@pytest.fixture(scope="session")
def empty(corpus):
    return corpus.limit(0)
