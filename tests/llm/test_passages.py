"""Removal of repeated passages against a count of all windows."""

import random
from collections import Counter

import pytest

from manyfold.llm.passages import remove_repeated_passages


def plain(texts, size):
    words = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - size + 1) if count[tuple(w[i:i + size])] > 1 for k in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("size, letters", [(35, 400), (12, 40), (12, 3)])
def test_what_is_left_equals_a_count_of_all_windows(spark, size, letters):
    rng = random.Random(size + letters)
    draw = lambda n: [f"w{rng.randrange(letters)}" for _ in range(n)]
    shared = [draw(rng.randint(size - 5, 3 * size)) for _ in range(12)]
    line = draw(size - 3)  # very common, but a little too short on its own
    texts = []
    for i in range(150):
        words = draw(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            part = list(rng.choice(shared))
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = "new"
            words += part[rng.randint(0, 4):] + (line if i % 3 else []) + draw(rng.randint(0, 5))
        texts.append(" ".join(words))
    texts += texts[:5] + [texts[7]] * 40 + [None, "", "same " * 200, "one two " * size, " ".join(draw(size))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, phrase string")
    rows = {r["doc_id"]: r for r in remove_repeated_passages(docs, min_words=size).collect()}
    assert [(r["n_words"], sum(f["length"] for f in r["factors"]), r["kept"]) for _, r in sorted(rows.items())] == plain(texts, size)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text), (None, text), (3, None), (4, "short")], "doc_id long, text string")
    assert sorted((r["n_words"], r["kept"]) for r in remove_repeated_passages(docs).collect()) == [(0, ""), (1, "short"), (50, ""), (50, "")]
    assert remove_repeated_passages(docs.where("false")).count() == 0
