"""Secrets in text: fixed rules, and strings that look random to a pair of character Markov models.

Everything runs as DataFrame expressions. Offsets count code points, with the end exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from manyfold.llm.text import bounded_sample


@dataclass(frozen=True)
class Rule:
    """A pattern, and the length that its checked group must reach for a match to count."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "(AKIA[A-Z0-9]+)", 1, 16),
    Rule("hex", "([0-9a-f]{32,})", 1, 32),
)
#: Strings that the Markov models judge. All-digit ones are numbers, not keys.
CANDIDATE = Rule("random", "([A-Za-z0-9+/_=-]{16,})", 1, 16)
#: Log-likelihood ratio from which a string counts as random: odds of about 3,000 to 1.
LEAST_RATIO = 8.0
CODES = 128
#: Weight, in observations, of a character's overall frequency in its frequency after another one.
PRIOR = 10.0


def _spans(text: Column, rule: Rule, keep) -> Column:
    """Start, end and text of all leftmost matches whose checked group is long enough and passes ``keep``."""
    # Each piece is a match with the text before it, so lengths add up to offsets. The rest of the text is a piece too:
    # without that, the search would start again at every character after the last match.
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s).*?(?:{rule.pattern}|\z)"), F.lit(0))
    pieces = F.transform(pieces, lambda p: F.struct(
        F.length(p).alias("all"), F.length(F.regexp_extract(p, rule.pattern, 0)).alias("own"),
        F.regexp_extract(p, rule.pattern, rule.group).alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def add(done: Column, p: Column) -> Column:
        end = done["at"] + p["all"]
        span = F.struct((end - p["own"]).alias("start"), end.alias("end"), p["value"].alias("value"))
        counts = (F.length(p["value"]) >= rule.least) & keep(p["value"])
        return F.struct(end.alias("at"), F.when(counts, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    return F.aggregate(pieces, start, add, lambda done: done["found"])


def _named(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                                                 F.lit(kind).alias("kind")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def log_ratio(value: Column, table: Column) -> Column:
    """Sum over neighbouring characters of the log-likelihood ratio of random strings to ordinary identifiers."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    step = lambda done, code: F.struct(
        code.alias("before"), (done["sum"] + F.coalesce(F.get(table, done["before"] * CODES + code), F.lit(0.0))).alias("sum"))
    return F.aggregate(codes, F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum")), step, lambda done: done["sum"])


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 5000) -> DataFrame:
    """(value, is_random): training strings for the Markov models.

    Random ones are the secrets that the rules find in about ``max_rows`` texts, and digests of those texts in hexadecimal
    and base 64. Ordinary ones are the other words of the same texts.
    """
    rows = bounded_sample(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), "id", max_rows)
    digest = F.sha2("text", 256)
    secret = F.concat(*[F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)) for r in RULES])
    secret = F.filter(secret, lambda v: (F.length(v) >= 16) & v.rlike("[0-9]"))
    plain = F.filter(F.regexp_extract_all("text", F.lit("([A-Za-z0-9_-]{4,})"), F.lit(1)), lambda v: ~v.rlike("[0-9a-f]{16}|AKIA"))
    both = rows.where("text is not null").select(F.explode(F.array(
        F.struct(F.concat(secret, F.array(digest, F.base64(F.unhex(digest)))).alias("values"), F.lit(True).alias("is_random")),
        F.struct(plain.alias("values"), F.lit(False).alias("is_random")))).alias("s"))
    return both.select(F.explode("s.values").alias("value"), "s.is_random")


def fit_log_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character given the one before it, from labelled (value, is_random) strings.

    Character pairs are counted by Spark; only one count per pair and label is collected. Without strings of both kinds all
    ratios are 0, which makes nothing random.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c))
    pairs = F.zip_with(F.concat(F.array(F.lit(0)), codes), codes, lambda before, c: before * CODES + c)
    strings = strings.groupBy("value", "is_random").agg(F.count("*").alias("n"))
    counts = strings.select("is_random", "n", F.explode(pairs).alias("pair")).where("pair is not null").groupBy("is_random", "pair").agg(F.sum("n").alias("n")).collect()
    seen = {kind: {r["pair"]: r["n"] for r in counts if r["is_random"] == kind} for kind in (True, False)}
    if not all(seen.values()):
        return [0.0] * (CODES * CODES)
    alphabet = 66

    def log_share(kind: bool) -> list[float]:
        before, own = [0] * CODES, [1] * CODES
        for pair, n in seen[kind].items():
            before[pair // CODES] += n
            own[pair % CODES] += n
        total = sum(own) - CODES + alphabet
        # A rare character before leaves the next one to its overall frequency.
        return [math.log((seen[kind].get(p, 0) + PRIOR * own[p % CODES] / total) / (before[p // CODES] + PRIOR))
                for p in range(CODES * CODES)]

    return [a - b for a, b in zip(log_share(True), log_share(False))]


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_assign, n_access, n_hex, base_spans, spans) per row.

    The counts and ``base_spans`` hold what the rules find. ``spans`` adds strings of kind ``random`` that overlap none of
    those. Spans read kind:start:end, in order of start. Null counts as empty and gives empty strings and zeros. Repeated rows
    give repeated results, an empty table an empty one. Other columns are not read.
    """
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    text, none = F.col("text"), F.array().cast("array<struct<start:int,end:int,value:string>>")
    is_random = lambda v: v.rlike("[A-Za-z]") & (log_ratio(v, table) >= LEAST_RATIO)
    low = F.lower(text)
    # Cheap tests spare most texts the search for offsets.
    worth = {"assign": low.contains("passw") | low.contains("secret") | low.contains("token") | low.contains("api"),
             "access": text.contains("AKIA"), "hex": text.rlike("[0-9a-f]{32}")}
    likely = F.exists(F.regexp_extract_all(text, F.lit(CANDIDATE.pattern), F.lit(1)), is_random)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("id", *[F.when(worth[r.kind], _spans(text, r, lambda v: F.lit(True))).otherwise(none).alias(r.kind) for r in RULES],
                       F.when(likely, _spans(text, CANDIDATE, is_random)).otherwise(none).alias("found"))
    base = F.concat(*[_named(F.col(r.kind), r.kind, i) for i, r in enumerate(RULES)])
    rows = rows.select("id", *[F.size(r.kind).cast("long").alias(f"n_{r.kind}") for r in RULES], base.alias("base"), "found")
    new = F.filter("found", lambda s: ~F.exists("base", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    return rows.select(F.col("id").alias(id_col), *[f"n_{r.kind}" for r in RULES], _joined(F.col("base")).alias("base_spans"),
                       _joined(F.concat("base", _named(new, CANDIDATE.kind, len(RULES)))).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a digest of the spans that the rules find."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_secrets(docs, fit_log_ratios(labelled_strings(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
