"""Runs of words against their definition."""

import random

import numpy as np
import pytest

from manyfold.llm import periodic_runs
from manyfold.llm.periodic_runs import Extensions, find_runs


def plain_runs(words, least=12):
    out = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p) and not any((s, n) == (i, j + p - i) for s, n, _ in out):
                out.append((i, j + p - i, p))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def some_texts(rng, count):
    for i in range(count):
        words = []
        while len(words) < rng.choice([0, 20, 60, 150]):
            piece = rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 8])], k=rng.randint(1, 25))
            words += piece * rng.choice([1, 1, 2, 3, 5]) + piece[:rng.randint(0, len(piece))]
        yield words


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_runs_equal_their_definition(spark, monkeypatch, chunk):
    monkeypatch.setattr(periodic_runs, "CHUNK", chunk)
    texts = list(some_texts(random.Random(chunk), 60 if chunk == 7 else 600))
    codes = [0] * len(texts)
    starts, lengths, flat = [], [], []
    for i, words in enumerate(texts):
        flat.append(i + 1)
        starts.append(len(flat))
        lengths.append(len(words))
        flat += [10_000 + ord(w) for w in words]
    flat.append(len(texts) + 1)
    found = [[] for _ in codes]
    for text, *run in zip(*(x.tolist() for x in periodic_runs.word_runs(np.array(flat, np.uint32), np.array(starts), np.array(lengths)))):
        found[text].append(tuple(run))
    assert found == [plain_runs(words) for words in texts]


def test_extensions_equal_plain_comparison():
    rng = random.Random(1)
    for size in (1, 2, 14, 60, 300):
        codes = [rng.randint(5, 6) for _ in range(size)] + [1]
        extend = Extensions(np.array(codes, np.uint32))
        pairs = [(i, j) for i in range(size) for j in range(size) if i != j][:20_000]
        if pairs:
            i, j = np.array(pairs).T
            plain = [next(k for k in range(size + 1) if codes[a + k:a + k + 1] != codes[b + k:b + k + 1]) for a, b in pairs]
            assert extend(i, j).tolist() == plain


def test_texts_through_spark(spark):
    texts = [" ".join(w) for w in some_texts(random.Random(2), 100)]
    texts += [None, "", " \t\n", "word " * 40_000, "é  x " * 15 + "end", "one two", "one two"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in find_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else plain_runs(words)
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert (rows[i]["n_words"], rows[i]["collapsed"]) == (len(words), plain_collapsed(words, runs))
    assert find_runs(docs.where("false")).count() == 0
