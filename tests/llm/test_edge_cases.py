"""Every text operator on nulls, empty and very long texts, repeated rows, clashing column names and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

from manyfold.llm import (decontaminate, exact_dedup, language, line_quality, lm_scoring, mixing, personal_data, secret_scan,
                          simhash, warc)

PROSE = "the cat sat on the mat and looked at the dog while the rain fell on the old stone house by the river"
LONG = "word " * 40_000
SCHEMA = "doc_id long, text string, lang string, source string, id long, fp string, key string, bucket string, spans string, word string"
ROWS = [(1, None), (2, ""), (3, PROSE), (4, PROSE.upper()), (5, LONG), (6, "x" * 150_000), (7, "7" * 50_000), (8, "\n\n\n"), (9, PROSE), (9, PROSE),
        (10, "a@" * 20_000), (11, "ünï ©ode \U0001f600 " * 5),
        (12, "from 1.2.3².4 or ١.٢.٣.٤ to 1.2.3.\u0968"), (13, "0" * 5_000 + ".1.2.3 " + "9" * 5_000), (14, "\u0301 \u0301\u0302")]


def odd_rows(spark):
    return spark.createDataFrame([(i, t, "en" if t and i % 2 else None, *["clash"] * 1, i, *["clash"] * 5) for i, t in ROWS], SCHEMA)


def languages(docs):
    return language.identify_language(docs, language.fit_language_model(docs))


def quality(docs):
    return line_quality.score_quality(docs, line_quality.fit_line_model(docs, labels(docs)))


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic")).distinct()


OPERATORS = {
    "language": languages,
    "exact copies": exact_dedup.mark_duplicates,
    "personal data": lambda d: personal_data.find_personal_data(d, personal_data.fit_personal_data_model(d)),
    "secrets": lambda d: secret_scan.find_secrets(d, secret_scan.fit_log_ratios(secret_scan.labelled_strings(d))),
    "mixing": lambda d: mixing.mix_to_targets(d, mixing.labelled_domains(labels(d)), mixing.TARGETS),
    "near copies": simhash.near_duplicates,
    "quality": quality,
    "language models": lambda d: lm_scoring.score_documents(d, lm_scoring.fit_pair_models(d.where("doc_id < 5"), d)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, name):
    got = sorted(r["doc_id"] for r in OPERATORS[name](odd_rows(spark)).collect())
    assert got == sorted(i for i, _ in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](odd_rows(spark).where("false")).count() == 0


def test_benchmark_search_on_odd_rows(spark):
    items = spark.createDataFrame([(1, PROSE), (2, PROSE), (3, None), (4, "short"), (None, PROSE)], "item_id long, text string")
    found = decontaminate.benchmark_matches(odd_rows(spark), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, k) for i in (3, 4, 9) for k in (1, 2)} and len(found) == 6
    assert decontaminate.benchmark_matches(odd_rows(spark), items.where("false")).count() == 0
    assert decontaminate.benchmark_matches(odd_rows(spark).where("false"), items).count() == 0


def test_archives_of_odd_pages(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "http://a b/\r\nc", "", "x"), (3, "http://[bad", "WARC/1.0\r\n\r\n\r\n\r\n", "x"),
                                   (4, "http://www.a.org", LONG, "x"), (5, "http://a.org", LONG, "x")], "page_id long, url string, html string, digest string")
    at = F.timestamp_seconds(F.lit(1_700_000_000))
    warc.write_archives(pages, str(tmp_path / "some"), at)
    rows = {r["page_id"]: r for r in warc.merged_index(warc.read_archives(spark, str(tmp_path / "some"))).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in rows.items()} == {
        1: ("response", None, 0), 2: ("revisit", 1, 0), 3: ("response", None, 16), 4: ("response", None, len(LONG)), 5: ("revisit", 4, len(LONG))}
    assert rows[4]["url_key"] == rows[5]["url_key"] == "org,a)/"
    warc.write_archives(pages.where("false"), str(tmp_path / "none"), at)
    assert warc.merged_index(warc.read_archives(spark, str(tmp_path / "none"))).count() == 0


def test_random_characters_stop_no_operator(spark):
    rng = random.Random(12)
    kinds = ["0123456789²³٣५", ".@-+() ", "aZé\u0301ßİı", "\n\r\t\x00\x0b\x85\u2028", "中の\U0001f600\ufeff", "=:\"'_/"]
    texts = ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").persist()
    for name, operator in OPERATORS.items():
        assert operator(docs).count() == len(texts), name


def test_marks_alone_have_no_language(spark):
    docs = odd_rows(spark).union(odd_rows(spark).where("doc_id = 3").withColumn("lang", F.lit("en")))
    found = {r["doc_id"]: r["lang_pred"] for r in languages(docs).collect()}
    assert found[14] == found[8] == found[7] == language.UNKNOWN != found[3]
