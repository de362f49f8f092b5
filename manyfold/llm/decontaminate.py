"""Benchmark passages in a corpus, found within an edit distance.

Windows of each document are mapped from edit distance to Hamming distance by random walks over their characters, which
fall back into step soon after an edit. Samples of the walked characters are the keys under which windows meet benchmark
items, and an exact edit distance decides every meeting.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from manyfold.llm.text import SPACE, plain, plain_texts, sliced

#: First bytes by which unchanged short items are looked up, and the shortest grams of the filter.
GRAM = 8
LONGEST_GRAM = 12
SAMPLES = 6
#: The filter has at least sixteen places for each byte of benchmark text, within these powers of two.
LEAST_BITS, MOST_BITS = 18, 27
LENGTH_RATIO = 1.25
#: Benchmark text that one scan of the corpus looks for at a time.
BLOCK_BYTES = 16 << 20
#: Bytes of windows that are walked at a time.
WALK_BYTES = 8 << 20
#: Whether each character below U+0800 is white space, punctuation or a symbol. Plain text has none of those in ASCII.
SEPARATES = np.array([i > 127 and unicodedata.category(chr(i))[0] in "PSZ" for i in range(0x800)])
#: Items of twice this many bytes or more are sought by pieces of about this size.
PIECE = 250
#: Bits of the filter; length classes beyond share the last one.
CLASS_BITS = 16
#: Edited copies, and repetitions for each, from which the number of repetitions follows.
COPIES, TRIALS = 100, 128


def gram_size(edit_share: float, min_chars: int) -> int:
    """The longest grams, up to 12 bytes, of which an edited item of any length from ``min_chars`` on must keep one."""
    edits = int(edit_share * min_chars)
    more = math.inf if edit_share <= 0 else (edits + 1) / edit_share / (edits + 2)
    return max(GRAM, int(min(LONGEST_GRAM, min_chars / (edits + 1), more)))


def grams(text: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Places in a table of 2 ** ``bits`` of all grams of ``size`` (8 to 16) bytes, one for each start."""
    if len(text) < size:
        return np.zeros(0, np.uint32)
    n, text = len(text) - size + 1, np.ascontiguousarray(text)
    words = np.ndarray((n,), "<u8", text.data, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    if size > 8:
        words ^= words >> np.uint64(32)
        words += np.ndarray((n,), "<u8", text.data, size - 8, (1,))
        words *= np.uint64(0xD6E8FEB86659FD93)
    return (words >> np.uint64(64 - bits)).astype(np.uint32)


def openings(text: np.ndarray) -> np.ndarray:
    """Where a window can start: at and after white space and punctuation of any script, and at characters from U+0800 on.

    Those characters include all scripts written without spaces.
    """
    opens = text != SPACE
    opens[1:] &= text[:-1] == SPACE
    lead = np.flatnonzero(text >= 0xC2)
    if len(lead):
        first, second = text[lead].astype(np.int64), text[np.minimum(lead + 1, len(text) - 1)]
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        apart = (size > 2) | SEPARATES[(first & 31) << 6 | second & 63]
        after = (lead + size)[apart]
        opens[lead[apart]] = True
        after = after[after < len(text)]
        opens[after[text[after] != SPACE]] = True
    return opens


def infix_distance(item: bytes, text: bytes) -> int:
    """Smallest edit distance between the item and any part of the text, by bit-parallel dynamic programming."""
    size, full, high = len(item), (1 << len(item)) - 1, 1 << (len(item) - 1)
    place: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        place[c] |= 1 << i
    up, down, cost, best = full, 0, size, size
    for c in text:
        same = place.get(c, 0)
        x = same | down
        zero = ((((x & up) + up) ^ up) | x) & full
        plus, minus = down | (full & ~(zero | up)), up & zero
        cost += bool(plus & high) - bool(minus & high)
        best = min(best, cost)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (full & ~(zero | plus)), plus & zero
    return best


def walk_keys(text: np.ndarray, starts: np.ndarray, steps: np.ndarray, seed: int) -> np.ndarray:
    """Keys (start, repetition): characters that a random walk from each start reads at the sampled steps.

    A walk reads a character and moves on or stays by a random bit that depends on step and character. ``steps`` holds
    the sampled steps per repetition. ``text`` must go on for as many bytes as there are steps.
    """
    times, last = len(steps), int(steps.max()) + 1
    moves = np.random.default_rng(seed).integers(0, 2, (last, times, 256), np.uint8).reshape(last, -1)
    base = (np.arange(times) * 256)[None, :]
    at = np.repeat(starts[:, None], times, axis=1)
    keys = np.zeros((len(starts), times), np.uint64)
    sampled = np.zeros((last, times), bool)
    sampled[steps, np.arange(times)[:, None]] = True
    for j in range(last):
        read = text[at]
        for r in np.flatnonzero(sampled[j]):
            keys[:, r] = keys[:, r] * np.uint64(257) + read[:, r]
        at += moves[j][base + read]
    return keys


@dataclass
class LengthClass:
    """Pieces of similar length, with the walks and keys by which windows of that length find their items."""

    shortest: int
    longest: int
    reach: int
    least_grams: int
    steps: np.ndarray
    seed: int
    found: list[dict[int, list[tuple[int, int]]]]
    known: list[np.ndarray] = field(init=False)

    def __post_init__(self):
        self.known = [np.array(sorted(keys), np.uint64) for keys in self.found]


class Matcher:
    """Finds items (id, text) in documents. Built once per block of items and sent to the tasks."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, recall: float, min_chars: int):
        prepared = [(i, plain(np.frombuffer(t.encode(), np.uint8))[0].tobytes().strip()) for i, t in items if t]
        self.short: dict[int, dict[int, list[tuple[int, bytes]]]] = defaultdict(lambda: defaultdict(list))
        for i, t in prepared:
            if 0 < len(t) < max(min_chars, GRAM):
                self.short[min(len(t), GRAM)][int.from_bytes(t[:GRAM], "little")].append((i, t))
        self.short = {size: dict(known) for size, known in self.short.items()}
        prepared = sorted(((i, t) for i, t in prepared if len(t) >= max(min_chars, GRAM)), key=lambda x: (len(x[1]), x[0]))
        self.items, self.gram = prepared, gram_size(edit_share, min_chars)
        self.edits = [self._allowed(t, edit_share) for _, t in prepared]
        self.bits = min(max(sum(len(t) for _, t in prepared).bit_length() + 5, LEAST_BITS), MOST_BITS)
        self.table = np.zeros(1 << self.bits, np.uint16)
        self.classes: list[LengthClass] = []
        pieces = sorted(((k, *cut) for k, (_, t) in enumerate(prepared) for cut in self._cuts(t)), key=lambda x: x[2] - x[1])
        members: list[tuple[int, int, int]] = []
        for piece in [*pieces, None]:
            if members and (piece is None or piece[2] - piece[1] > LENGTH_RATIO * (members[0][2] - members[0][1])):
                self._add_class(members, edit_share, recall)
                members = []
            members.append(piece)

    def _allowed(self, text: bytes, edit_share: float) -> int:
        """The edit bound of a text, so that one of its grams at least is kept."""
        return max(0, min(int(edit_share * len(text)), (len(text) - self.gram) // self.gram))

    def _kept(self, text: bytes, edits: int) -> int:
        """Grams of a text that any other within so many edits keeps: an edit spoils as many as a gram has bytes."""
        return max(1, len(text) - self.gram + 1 - self.gram * edits)

    def _grams(self, text: np.ndarray) -> np.ndarray:
        return grams(text, self.gram, self.bits)

    @staticmethod
    def _cuts(text: bytes) -> list[tuple[int, int]]:
        """Bounds of the pieces of an item, each opening where a window can.

        The pieces cover the item, so when the whole is within the edit bound, so is one of them at least.
        """
        opens = np.flatnonzero(openings(np.frombuffer(text, np.uint8)))
        wanted = np.arange(1, len(text) // PIECE) * len(text) // max(len(text) // PIECE, 1)
        after = np.searchsorted(opens, wanted)
        bounds = np.unique(np.r_[0, opens[after[after < len(opens)]], len(text)])
        bounds = bounds[np.r_[True, len(text) - bounds[1:-1] >= PIECE // 2, True]]
        return list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))

    def _add_class(self, members: list[tuple[int, int, int]], edit_share: float, recall: float) -> None:
        texts = [self.items[k][1][start:end] for k, start, end in members]
        edits = [self._allowed(t, edit_share) for t in texts]
        seed, bit = len(self.classes), np.uint16(1 << min(len(self.classes), CLASS_BITS - 1))
        length, rng = len(texts[0]), np.random.default_rng(len(self.classes))
        joined = lambda parts, rest: np.frombuffer(b"".join(t + rest for t in parts), np.uint8)
        begins = lambda parts: np.cumsum([0, *(len(t) + 2 * length for t in parts[:-1])])
        draw = lambda times: np.sort(np.stack([rng.choice(2 * length, SAMPLES, False) for _ in range(times)]), axis=1)
        # How often one repetition finds each of some copies with as many edits as allowed, measured inside running text.
        trial, pairs = draw(TRIALS), rng.integers(0, len(texts), COPIES)
        copied, edited = [texts[i] for i in pairs], [self._edited(texts[i], edits[i], rng) for i in pairs]
        running = (b" " + texts[-1]) * 3
        same = (walk_keys(joined(copied, bytes(2 * length)), begins(copied), trial, seed)
                == walk_keys(joined(edited, running[:2 * length]), begins(edited), trial, seed)).sum(axis=1)
        missed = 1 - (same + 0.5) / (TRIALS + 1)
        times = next(t for t in count(1) if (missed ** t).mean() <= 1 - recall)
        steps = draw(times)
        keys = walk_keys(joined(texts, bytes(2 * length)), begins(texts), steps, seed)
        found = [defaultdict(list) for _ in range(times)]
        for (k, start, end), row in zip(members, keys.tolist()):
            for r, key in enumerate(row):
                found[r][key].append((k, start))
            self.table[self._grams(np.frombuffer(self.items[k][1][start:end + self.gram - 1], np.uint8))] |= bit
        least = min(self._kept(t, n) for t, n in zip(texts, edits))
        self.classes.append(LengthClass(length, len(texts[-1]), len(texts[-1]) + max(edits), least, steps, seed, [dict(f) for f in found]))

    @staticmethod
    def _edited(text: bytes, edits: int, rng: np.random.Generator) -> bytes:
        text = bytearray(text)
        for kind, part, c in zip(rng.integers(0, 3, edits), rng.random(edits), rng.integers(97, 123, edits)):
            at = int(part * len(text))
            text[at:at + (kind != 0)] = b"" if kind == 1 else bytes([c])
        return bytes(text)

    def whole_words(self, text: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) for every short item that stands unchanged in a document, not within a longer word."""
        found: set[tuple[int, int]] = set()
        if not self.short or not len(text):
            return found
        opens = openings(text)
        opens[bounds[bounds < len(text)]] = True
        starts = np.flatnonzero(opens)
        padded = np.r_[text, np.zeros(GRAM, np.uint8)]
        heads = np.ndarray((len(text),), "<u8", padded.data, 0, (1,))[starts]
        for size, known in self.short.items():
            keys = heads & np.uint64((1 << 8 * size) - 1)
            for i in np.flatnonzero(np.isin(keys, np.array(list(known), np.uint64))):
                start, doc = starts[i], int(np.searchsorted(bounds, starts[i], "right")) - 1
                for item, t in known[int(keys[i])]:
                    end = start + len(t)
                    if end <= bounds[doc + 1] and (end == bounds[doc + 1] or text[end] == SPACE or opens[end]) and text[start:end].tobytes() == t:
                        found.add((doc, item))
        return found

    def _windows(self, text: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[LengthClass, np.ndarray]]:
        """Per length class, the starts of windows with as many grams of its pieces as an edited copy must keep."""
        opens = openings(text)
        opens[bounds[bounds < len(text)]] = True
        opens = np.flatnonzero(opens)
        ends = bounds[np.searchsorted(bounds, opens, "right")]
        slots = self.table[self._grams(text)]
        seen = np.zeros(len(slots) + 1, np.int32)
        for place, c in enumerate(self.classes):
            np.cumsum(slots & np.uint16(1 << min(place, CLASS_BITS - 1)) > 0, out=seen[1:])
            last = np.minimum(np.minimum(opens + c.reach, ends), len(slots))
            starts = opens[seen[last] - seen[np.minimum(opens, len(slots))] >= c.least_grams]
            step = max(1, WALK_BYTES // (2 * c.longest + 1))
            for at in range(0, len(starts), step):
                yield c, starts[at:at + step]

    def matches(self, text: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(document, item, edits) for every item that a shared key proposes and the exact distance confirms.

        A window ends with its document, so what a document holds does not depend on the others beside it.
        """
        if not self.items or not len(text):
            return
        places: dict[tuple[int, int], set[int]] = defaultdict(set)
        for c, starts in self._windows(text, bounds):
            docs = np.searchsorted(bounds, starts, "right") - 1
            width = 2 * c.longest + 1
            at = starts[:, None] + np.arange(width)
            windows = np.where(at < bounds[docs + 1][:, None], text[np.minimum(at, len(text) - 1)], 0).astype(np.uint8)
            keys = walk_keys(windows.ravel(), np.arange(len(starts)) * width, c.steps, c.seed)
            for r, (known, found) in enumerate(zip(c.known, c.found)):
                near = np.minimum(np.searchsorted(known, keys[:, r]), len(known) - 1)
                for i in np.flatnonzero(known[near] == keys[:, r]):
                    for k, offset in found[int(keys[i, r])]:
                        places[int(docs[i]), k].add(int(starts[i]) - offset)
        for (doc, k), begins in sorted(places.items()):
            edits = min(infix_distance(self.items[k][1], text[start:end].tobytes())
                        for start, end in self._stretches(k, sorted(begins), bounds[doc], bounds[doc + 1]))
            if edits <= self.edits[k]:
                yield doc, self.items[k][0], edits

    def _stretches(self, k: int, begins: list[int], first: int, last: int) -> Iterator[tuple[int, int]]:
        """The parts of a document around the places where an item may begin; those that overlap are joined."""
        slack = 2 * self.edits[k] + self.gram
        start = end = None
        for begin in begins:
            low, high = max(first, begin - slack), min(last, begin + len(self.items[k][1]) + slack)
            if end is not None and low > end:
                yield start, end
                start = None
            start, end = low if start is None else start, high
        yield start, end


def _scan(docs: DataFrame, matcher: Matcher) -> DataFrame:
    def scan(batches):
        for batch in sliced(batches, "text"):
            ids = batch.column("id")
            text, bounds = plain_texts(batch.column("text"))
            hits = [*((doc, item, 0) for doc, item in matcher.whole_words(text, bounds)), *matcher.matches(text, bounds)]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array([h[0] for h in hits], pa.int64())), *(pa.array([h[i] for h in hits], pa.int64()) for i in (1, 2))],
                names=["id", "item", "edits"])

    return docs.mapInArrow(scan, "id long, item long, edits long")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", edit_share: float = 0.05,
                      recall: float = 0.95, min_chars: int = 40) -> DataFrame:
    """(id, item, edits) for every benchmark item that a document holds, once per pair.

    A document holds an item when some part of its text is within ``edit_share`` edits per character, both in lower case
    with punctuation and white space as single spaces. Unchanged passages are always found; ``recall`` is the chance to
    find one with as many edits as allowed. Items under ``min_chars`` bytes must stand unchanged, as whole words. Null ids
    and texts without letters or digits match nothing. Repeated rows and items give no further rows. Other columns are not read. Ids are whole numbers.

    Benchmark text is taken in blocks of bounded size, each sought in one scan of the corpus.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.where("item is not null and text is not null").groupBy("text").agg(F.min("item").alias("item"), F.collect_set("item").alias("same"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item", "text").collect()
        found = _scan(rows, Matcher([(r["item"], r["text"]) for r in part], edit_share, recall, min_chars))
        result = found if result is None else result.union(found)
    result = result.groupBy("id", "item").agg(F.min("edits").alias("edits"))
    return result.join(items.select("item", F.explode("same").alias("each")), "item").select(
        F.col("id").alias(id_col), F.col("each").alias("item_id"), "edits")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the number of edits."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
