"""Personal data in text: fixed rules, and further spans from a semi-Markov conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from manyfold.llm.text import bounded_sample, sliced

KINDS = ("email", "ip", "card", "phone")
#: Tokens in the longest entity, and characters of context around a digit or @ that can belong to one.
MAX_TOKENS, REACH = 12, 64
#: Log odds that a segment must have over plain text, beyond what the model gives it.
MARGIN = 2.0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match of these always opens at the first digit of a run, which the look-behind tells without trying the others.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN, _TOKEN, _BREAK = re.compile("[0-9@]"), re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]"), re.compile(r"\s")

Span = tuple[int, int, int]  # start, place in KINDS, end


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, 0, done
        at = text.find("@", max(at + 1, done))


def _is_octet(part: str) -> bool:
    """Whether ASCII digits alone make a number of at most 255, with any number of zeros before it."""
    value = part.lstrip("0")
    return part.isascii() and part.isdigit() and len(value) < 4 and int(value or 0) < 256


def rule_spans(text: str) -> list[Span]:
    """What the rules find, kinds apart, in order of start and then kind."""
    found = list(_emails(text))
    if _SIGN.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
                  if 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def windows(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches around digits and @ outside the ``taken`` spans, where an entity could lie."""
    at, start, end, spans = 0, -1, -1, iter([*taken, (len(text), 0, len(text))])
    span = next(spans)
    while sign := _SIGN.search(text, at):
        at = sign.start()
        while span[2] <= at < len(text):
            span = next(spans)
        if span[0] <= at:
            at = span[2]
            continue
        left = at
        while left > max(at - REACH, end, 0) and not text[left - 1].isspace():
            left -= 1
        stop = _BREAK.search(text, at, at + REACH)
        right = stop.start() if stop else min(at + REACH, len(text))
        if left <= end + 1 and start >= 0:
            end = right
        else:
            if start >= 0:
                yield start, end
            start, end = left, right
        at = right
    if start >= 0:
        yield start, end


def span_features(text: str, start: int, end: int) -> list[float]:
    """Features of a whole candidate segment, which no single token shows."""
    span = text[start:end]
    digits, parts = _digits(span), span.split(".")
    n, marks = len(digits), set(span) - set("0123456789")
    before, after = text[start - 1:start], text[end:end + 1]
    address = len(parts) == 4 and all(len(p) < 4 and _is_octet(p) for p in parts)
    mail = _DOMAIN.search(span)
    return [1.0, n / 10, "@" in span, bool(mail) and mail.start() > 0 and mail.end() == len(span), address, len(parts) == 4 and not address,
            marks <= {" ", "-"} and 12 <= n <= 19, 12 <= n <= 19 and marks <= {" ", "-"} and passes_luhn(digits),
            span[0] == "+" and 9 <= n <= 15 and marks <= set("+ ().-"), span[0] != "+" and 9 <= n <= 15, n < 7, n > 19,
            any(c.isalpha() for c in marks), bool(before) and (before.isalnum() or before in "+@"), after.isalnum() or after == "@",
            after in ("-", ".") and text[end + 1:end + 2].isalnum(), before in ("-", ".") and text[max(start - 2, 0):start - 1].isalnum()]


def segments(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
    """Token bounds of a window, its candidate segments (first token, last token + 1), and their features."""
    bounds = [m.start() for m in _TOKEN.finditer(text, start, end)] + [end]
    places, features = [], []
    for i in range(len(bounds) - 1):
        if text[bounds[i]].isalnum() or text[bounds[i]] in "+(":
            for j in range(i + 1, min(i + MAX_TOKENS, len(bounds) - 1) + 1):
                if text[bounds[j] - 1].isalnum() and _SIGN.search(text, bounds[i], bounds[j]):
                    places.append((i, j))
                    features.append(span_features(text, bounds[i], bounds[j]))
    return bounds, places, np.array(features, float)


def best_segments(text: str, start: int, end: int, weights: np.ndarray) -> list[Span]:
    """The most likely segmentation of a window: boundaries and kinds chosen together, linear in its length."""
    bounds, places, features = segments(text, start, end)
    if not places:
        return []
    scores = features @ weights - MARGIN
    kinds = scores.argmax(axis=1)
    into: dict[int, list[int]] = {}
    for k, (_, j) in enumerate(places):
        into.setdefault(j, []).append(k)
    best, choice = [0.0] * len(bounds), [-1] * len(bounds)
    for t in range(1, len(bounds)):
        best[t] = best[t - 1]
        for k in into.get(t, ()):
            if (total := best[places[k][0]] + scores[k, kinds[k]]) > best[t]:
                best[t], choice[t] = total, k
    found, t = [], len(bounds) - 1
    while t > 0:
        if choice[t] < 0:
            t -= 1
        else:
            i, j = places[choice[t]]
            found.append((bounds[i], int(kinds[choice[t]]), bounds[j]))
            t = i
    return found[::-1]


def fit_segment_weights(examples: list[tuple[str, list[Span]]], rounds: int = 200) -> np.ndarray:
    """Weights (feature, kind) that maximise the likelihood of the known segmentation of each text.

    The sums over all segmentations run over every text at once, one token position at a time.
    """
    windows_, owners, gold, features = [], [], [], []
    for text, spans in examples:
        bounds, places, f = segments(text, 0, len(text))
        if places and len(bounds) <= 4 * MAX_TOKENS:
            known = {(s, e): k for s, k, e in spans}
            gold += [known.get((bounds[i], bounds[j]), -1) for i, j in places]
            owners += [(len(windows_), i, j) for i, j in places]
            features.append(f)
            windows_.append(len(bounds) - 1)
    width = len(span_features("0", 0, 1))
    if not windows_:
        return np.full((width, len(KINDS)), -1.0)
    x, gold, (owner, first, last) = np.concatenate(features), np.array(gold), np.array(owners).T
    target, steps, n = np.eye(len(KINDS) + 1)[gold][:, :-1], max(windows_), len(windows_)
    weights, mean, square = np.zeros((3, width, len(KINDS)))
    for step in range(1, rounds + 1):
        scores = x @ weights
        table = np.full((n, steps + 1, MAX_TOKENS + 1), -np.inf)  # window, end, length
        table[owner, last, last - first] = np.logaddexp.reduce(scores, axis=1)
        ahead, back = np.zeros((2, n, steps + 1))
        for t in range(1, steps + 1):
            size = min(t, MAX_TOKENS)
            ahead[:, t] = np.logaddexp(ahead[:, t - 1], np.logaddexp.reduce(ahead[:, t - size:t][:, ::-1] + table[:, t, 1:size + 1], axis=1))
        for t in range(steps - 1, -1, -1):
            size = np.arange(1, min(steps - t, MAX_TOKENS) + 1)
            back[:, t] = np.logaddexp(back[:, t + 1], np.logaddexp.reduce(back[:, t + size] + table[:, t + size, size], axis=1))
        share = np.exp(scores + (ahead[owner, first] + back[owner, last] - ahead[owner, -1])[:, None])
        slope = x.T @ (target - share) / n - 1e-3 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def fit_personal_data_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 10_000,
                            max_windows: int = 3000) -> np.ndarray:
    """Learn from stretches of about ``max_rows`` texts in which the rules leave nothing undecided.

    A stretch with an @, a + number or over 19 digits outside the rules' spans is left out, since entities that run into each
    other fail the rules. A card number with a wrong check sum is decided: it is none.
    """
    rows = bounded_sample(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), "id", max_rows)

    def examples(batches):
        for batch in sliced(batches, "text"):
            out = []
            for text in batch.column("text").to_pylist():
                spans = rule_spans(text)
                for start, end in windows(text, []):
                    inside = [s for s in spans if s[0] < end and s[2] > start]
                    start, end = min([start, *(s[0] for s in inside)]), max([end, *(s[2] for s in inside)])
                    rest = "".join(" " if any(s <= i < e for s, _, e in inside) else text[i] for i in range(start, min(end, start + 500)))
                    if not re.search(r"@|\+[0-9]|(?:[0-9][ -]?){20}", rest):
                        out.append((text[start:end], ",".join(f"{s - start}:{k}:{e - start}" for s, k, e in inside)))
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.string()) for i in (0, 1)], names=["text", "spans"])

    found = rows.mapInArrow(examples, "text string, spans string").distinct()
    chosen = found.orderBy(F.xxhash64("text"), "text").limit(max_windows).collect()
    known = [(r["text"], [tuple(map(int, s.split(":"))) for s in r["spans"].split(",") if s]) for r in chosen]
    # Neighbours joined by a space show where one entity ends and the next begins.
    entities = [(text, spans) for text, spans in known if spans]
    joined = [(f"{a} {b}", [*of_a, *((s + len(a) + 1, k, e + len(a) + 1) for s, k, e in of_b)])
              for (a, of_a), (b, of_b) in zip(entities, entities[1:])]
    return fit_segment_weights(known + joined)


def find_personal_data(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_email, n_ip, n_card, n_phone, base_spans, spans) per row.

    The counts and ``base_spans`` hold what the rules find. ``spans`` adds what the random field finds in the rest of the
    text. Spans read kind:start:end in code points, end exclusive, in order of start and then kind. Null counts as empty and
    gives zeros and empty strings. Repeated rows give repeated results, an empty table an empty one. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    joined = lambda spans: ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)

    def find(batches):
        for batch in sliced(batches, "text"):
            counts, base, full = np.zeros((len(KINDS), batch.num_rows), np.int64), [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                spans = rule_spans(text)
                for _, k, _ in spans:
                    counts[k, i] += 1
                more = [s for start, end in windows(text, sorted(spans)) for s in best_segments(text, start, end, weights)]
                more = _apart(more, spans) if spans else more
                base.append(joined(spans))
                full.append(joined(sorted(spans + more)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, counts), pa.array(base, pa.string()), pa.array(full, pa.string())],
                                             names=["id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(find, f"id {id_type}, {', '.join(f'n_{k} long' for k in KINDS)}, base_spans string, "
                                 "spans string").withColumnRenamed("id", id_col)


def _apart(new: list[Span], old: list[Span]) -> list[Span]:
    """New spans that overlap none of the old ones; both in order of start."""
    starts, ends = np.array([s[0] for s in old]), np.maximum.accumulate([s[2] for s in old])
    before = np.searchsorted(starts, [s[2] for s in new])
    return [s for s, n in zip(new, before) if n == 0 or ends[n - 1] <= s[0]]


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a digest of the spans that the rules find."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_personal_data(docs, fit_personal_data_model(docs))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
