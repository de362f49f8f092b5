"""Results of the text operators against brute force, plain regular expressions, SQL and held-out accuracy."""

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from manyfold.llm import (decontaminate, exact_dedup, language, line_quality, lm_scoring, mixing, personal_data, secret_scan,
                          simhash, warc)


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


PERSONAL = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
            (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
            (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
            (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]


def test_personal_data_rules_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("0123 9.@-+a( )x", k=rng.randint(1, 40)))
        plain = sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(PERSONAL) for m in re.finditer(p, text) if good(m[0]))
        assert personal_data.rule_spans(text) == plain


def test_random_field_splits_numbers_that_run_into_each_other(spark):
    # Invented numbers that pass the check sum of cards.
    cards = [n for n in (str(4000000000000000 + 7919 * i) for i in range(700)) if luhn(n)]
    phone = "+1 (555) 555-0100"
    texts = [f"call {phone} or pay with {cards[i]} in version {i}.{i % 7} from 10.0.{i}.1" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = personal_data.fit_personal_data_model(docs)
    found = personal_data.find_personal_data(spark.createDataFrame([(1, " ".join(["pay", cards[-1], cards[-2], "now"]))], docs.schema), weights).first()
    assert (found["n_card"], found["base_spans"], found["spans"]) == (0, "", "card:4:20,card:21:37")


def test_secret_rules_equal_plain_patterns(spark):
    # Made-up strings that look like secrets.
    rng = random.Random(2)
    pieces = ["token", "API_KEY", "password", '"', " ", ":", "=", "AKIA", "ABCDEFGHIJKL1234", "0123456789abcdef", "deadbeefdeadbeef", "é\n", "\U0001f600", "x"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(2000)]
    assign = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rules = [("assign", assign, 2, 8), ("access", re.compile("(AKIA[A-Z0-9]+)"), 1, 16), ("hex", re.compile("([0-9a-f]+)"), 1, 32)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secret_scan.find_secrets(rows, [0.0] * secret_scan.CODES ** 2).collect():
        spans = sorted((m.start(), k, m.end(), name) for k, (name, p, g, n) in enumerate(rules)
                       for m in p.finditer(texts[r["doc_id"]]) if len(m[g]) >= n)
        assert r["base_spans"] == r["spans"] == ",".join(f"{name}:{s}:{e}" for s, _, e, name in spans)


def test_markov_models_tell_random_strings_from_identifiers(spark):
    words = "customer account manager service request handler connection settings internal payment".split()
    names = ["_".join(p) for size in (3, 4, 5, 6) for p in combinations(words, size)]
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    ratios = secret_scan.fit_log_ratios(secret_scan.labelled_strings(docs))
    new = [(1, "see " + "_".join(words[::-3])), (2, "see kT9xQ2vLr8ZpW3mYb7NcD5hJ")]  # the second is a made-up key
    found = {r["doc_id"]: r["spans"] for r in secret_scan.find_secrets(spark.createDataFrame(new, docs.schema), ratios).collect()}
    assert found == {1: "", 2: "random:4:28"}


def test_exact_copies_equal_sql(spark, odd_folder):
    got = {tuple(r) for r in exact_dedup.document_duplicates(spark, odd_folder).collect()}
    with duckdb.connect() as con:
        con.execute(f"CREATE TABLE documents AS SELECT * FROM read_parquet('{odd_folder}/documents.parquet')")
        assert got == set(con.execute(exact_dedup.DOCUMENT_DUPLICATES_SQL).fetchall())


def test_fingerprints_and_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    base = [[f"w{rng.randint(0, 500)}" for _ in range(60)] for _ in range(15)]
    texts = [" ".join(w if rng.random() > 0.01 else "new" for w in base[i % 15]) for i in range(150)] + ["", "One two"]
    monkeypatch.setattr(simhash, "WIDE_BUCKET", 3)  # so that the second cover is used too

    def plain(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    fps, group = [plain(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if (fps[i] ^ fps[j]).bit_count() <= 4:
                group[i] = group[j] = min(group[i], group[j])
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in got} == dict(enumerate(zip(fps, group)))


@pytest.mark.parametrize("shift", [0, 3])
def test_masks_cover_every_small_difference(shift):
    masks, rng = simhash.covering_masks(4, shift), random.Random(4)
    for _ in range(20_000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not int(m) & difference for m in masks)


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(n))
    items = [prose(rng.randint(15, 60)) for _ in range(50)]

    def edited(text):
        text = list(text)
        for _ in range(len(text) // 40):
            text[rng.randrange(len(text))] = rng.choice(["", "z", "qe"])
        return "".join(text)

    docs = [(i, f"{prose(100)} {edited(items[i % 50])} {prose(100)}") for i in range(200)] + [(i, prose(250)) for i in range(200, 300)]
    found = decontaminate.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert all(r["item_id"] == r["doc_id"] % 50 and r["doc_id"] < 200 for r in found) and len(found) >= 190


def in_a_row(texts):
    parts = [t.encode() for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


@pytest.mark.parametrize("size", [300, 3000])
def test_passages_with_all_allowed_edits_are_found(size):
    rng = random.Random(10)
    prose = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(n // 5))[:n].strip()
    items = [prose(size) for _ in range(60)]
    matcher = decontaminate.Matcher(list(enumerate(items)), 0.05, 0.95, 40)

    def edited(text):
        text = list(text)
        for at in rng.sample(range(len(text)), int(0.05 * len(text))):
            text[at] = rng.choice(["", rng.choice("etaoin"), text[at] + "s"])
        return "".join(text)

    found = {(doc, k) for doc, k, _ in matcher.matches(*in_a_row([f"{prose(400)} {edited(t)} {prose(400)}" for t in items]))}
    assert found <= {(i, i) for i in range(60)} and len(found) >= 54


def test_matches_do_not_depend_on_the_other_documents(spark):
    item = "what is the largest planet that circles the sun, and how many moons has it got"
    edited = item.replace("largest", "larges").replace("moons", "moon")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    for more in ([], [(2, "some other text " * 50)]):
        found = decontaminate.benchmark_matches(spark.createDataFrame([(1, edited), *more], "doc_id long, text string"), items).collect()
        assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found] == [(1, 1, 2)]


@pytest.mark.parametrize("letters, joint", [("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往", ""), ("etaoinshrdlu ", "\u2014"), ("etaoinshrdlu ", "\u00ab")])
def test_unchanged_passages_without_a_space_before_them_are_found(letters, joint):
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choices(letters, k=n)).strip()
    items = [" ".join(prose(90).split()) for _ in range(20)]
    matcher = decontaminate.Matcher(list(enumerate(items)), 0.05, 0.95, 40)
    texts = in_a_row([f"{prose(200)}{joint}{t}{joint}{prose(200)}" for t in items])
    assert set(matcher.matches(*texts)) == {(i, i, 0) for i in range(20)}


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "cat"), (3, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Quiz: who wrote\nHamlet"), (2, "who wrote hamlets"), (3, "A cat, and a cat."), (4, "concat cats"), (5, "cat")],
                                 "doc_id long, text string")
    found = decontaminate.benchmark_matches(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 1, 0), (3, 2, 0), (5, 2, 0)]


def test_held_out_accuracy(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    lang = language.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert lang.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
    quality = line_quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.95


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(6)
    scores, pairs, firsts = rng.normal(size=(7, 2)), rng.normal(size=(2, 2)), np.array([0, 4, 5, 7])
    share, _ = line_quality.marginals(scores, pairs, firsts)
    for s, e in zip(firsts, firsts[1:]):
        total = np.zeros((e - s, 2))
        for path in np.ndindex(*[2] * (e - s)):
            weight = np.exp(sum(scores[s + i, y] for i, y in enumerate(path)) + sum(pairs[a, b] for a, b in zip(path, path[1:])))
            total[np.arange(e - s), path] += weight
        assert np.allclose(share[s:e], total / total.sum(axis=1, keepdims=True))


def test_rates_reach_targets(spark):
    rng = np.random.default_rng(7)
    rows = [(int(n), p.tolist()) for n, p in zip(rng.integers(1, 500, 400), rng.dirichlet([0.3, 0.3, 0.3], 400))]
    members = spark.createDataFrame(rows, "n_tokens long, posterior array<double>")
    for targets in ([0.8, 0.15, 0.05], [0.2, 0.2, 0.6]):
        got = members.withColumn("rate", mixing.fit_rates(members, targets)).collect()
        reached = sum(np.array(r["posterior"]) * r["n_tokens"] * r["rate"] for r in got) / sum(r["n_tokens"] for r in got)
        assert min(r["rate"] for r in got) >= 0 and np.allclose(reached, targets, atol=1e-3)


def test_target_text_scores_below_other_text(spark):
    ours, theirs = "the ship sails over the sea", "a bank lends money to a firm"
    docs = spark.createDataFrame([(1, ours), (2, theirs)] * 20, "doc_id long, text string")
    model = lm_scoring.fit_pair_models(docs.where("doc_id = 1"), docs)
    got = {r["doc_id"]: r["loss_difference"] for r in lm_scoring.score_documents(docs, model).collect()}
    assert got[1] < 0 < got[2]


@pytest.mark.parametrize("share", [0.03, 1.0])
@pytest.mark.parametrize("apart", [False, True])
def test_rare_words_and_pairs_count_in_full(spark, share, apart):
    rng = random.Random(9)
    draw = lambda n: [" ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randint(1, 30))) for _ in range(n)]
    ours, theirs = draw(40), draw(80)
    scored = draw(30) + ["never seen"] if apart else theirs
    pairs = lambda texts: Counter(p for t in texts for p in zip(["", *t.split()], t.split()))
    sides = [pairs(ours), pairs(theirs)]
    totals, distinct = [sum(s.values()) for s in sides], len({w for s in sides for _, w in s})

    def loss(text, side, total):
        scale, words, contexts = min(totals) / total, Counter(), Counter()
        for (before, word), n in side.items():
            words[word] += n * scale
            contexts[before] += n * scale
        overall = lambda w: (words[w] + 0.5) / (total * scale + 0.5 * (distinct + 1))
        p = [(side[a, w] * scale + 5 * overall(w)) / (contexts[a] + 5) for a, w in zip(["", *text.split()], text.split())]
        return -np.log(p).mean()

    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    background = table(theirs)
    models = lm_scoring.fit_pair_models(table(ours), background, frequent_share=share)
    got = lm_scoring.score_documents(table(scored) if apart else background, models).collect()
    assert len(got) == len(scored)
    for r in got:
        assert np.allclose([r["target_loss"], r["background_loss"]], [loss(scored[r["doc_id"]], s, n) for s, n in zip(sides, totals)])


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(8)
    for _ in range(300):
        runs = [sorted((rng.randint(0, 9), i, j) for j in range(rng.randint(0, 6))) for i in range(rng.randint(0, 7))]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)
