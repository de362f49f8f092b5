"""Runs: stretches of words that repeat with a period, such as a line pasted again and again.

Every run of period p holds two neighbouring points of the grid 0, p, 2p, ... So it is enough to ask, for each period and
each of its grid points, how far the words there and one period later stay equal, forwards and backwards. That makes about
n log n questions for n words. ``Extensions`` answers each in constant time, after sorting only the suffixes that start in a
difference cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from manyfold.llm.text import sliced

#: Every difference modulo 13 is that of two members, so two places reach members of the cover within 12 common steps.
COVER, MODULUS = np.array([0, 1, 3, 9]), 13
#: Grid points that are looked at together.
CHUNK = 1 << 20
#: Equal word pairs that a run has around a grid point at the least: its length minus its period.
LEAST_EQUAL = 6
MIN_WORDS = 12

_STEPS = np.array([[min(d for d in range(MODULUS) if (i + d) % MODULUS in COVER and (j + d) % MODULUS in COVER)
                    for j in range(MODULUS)] for i in range(MODULUS)])
_ORDER = np.full(MODULUS, -1)
_ORDER[COVER] = np.arange(len(COVER))


class Extensions:
    """How many codes are equal from two places on. ``codes`` are positive and end with one that occurs nowhere else."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.codes = np.r_[codes, np.zeros(MODULUS, codes.dtype)]
        places = (np.arange(0, n, MODULUS)[:, None] + COVER).ravel()
        places = places[places < n]
        block = np.lib.stride_tricks.sliding_window_view(self.codes.astype(">u4"), MODULUS)[places]
        rank = np.unique(np.ascontiguousarray(block).view(f"S{4 * MODULUS}").ravel(), return_inverse=True)[1].astype(np.int64)
        # A block further on lies one cover further on among the sampled places. Ranks of twice the length follow from two.
        ranks, step = [rank], len(COVER)
        while len(places) > 1 and rank.max() < len(rank) - 1:
            later = np.full(len(rank), -1)
            later[:-step] = rank[step:]
            rank = np.unique(rank * (len(rank) + 1) + later + 1, return_inverse=True)[1]
            ranks.append(rank)
            step *= 2
        order = np.argsort(rank)
        self.place = np.empty(len(rank), np.int64)
        self.place[order] = np.arange(len(rank))
        self.minima = [self._neighbours(order, ranks, places)]
        while 2 << len(self.minima) - 1 <= len(self.minima[0]):
            half, last = 1 << len(self.minima) - 1, self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, order: np.ndarray, ranks: list, places: np.ndarray) -> np.ndarray:
        """Codes that each sorted sampled suffix shares with the next one."""
        a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            step = len(COVER) << level
            inside = np.maximum(a, b) < len(order)
            same = np.zeros(len(a), bool)
            same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
            a[same] += step
            b[same] += step
            shared[same] += MODULUS << level
        return shared + self._compare(places[order[:-1]] + shared, places[order[1:]] + shared, np.full(len(a), MODULUS - 1))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal codes from i and j on, of ``most`` at most."""
        equal, going = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(MODULUS - 1):
            going = going[(most[going] > step)]
            going = going[self.codes[i[going] + step] == self.codes[j[going] + step]]
            equal[going] += 1
        return equal

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal codes from each i and another place j on."""
        most = _STEPS[i % MODULUS, j % MODULUS]
        equal = self._compare(i, j, most)
        far = np.flatnonzero(equal == most)
        a, b = (self.place[x // MODULUS * len(COVER) + _ORDER[x % MODULUS]] for x in (i[far] + most[far], j[far] + most[far]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = level == k
            equal[far[at]] += np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return equal


def _grid(starts: np.ndarray, lengths: np.ndarray):
    """Chunks of (text, place, period) for each text and period of up to half its words, at multiples of the period."""
    text = np.repeat(np.arange(len(lengths)), lengths // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(lengths // 2) - lengths // 2, lengths // 2) + 1
    points = (lengths[text] - 1) // period
    total = np.r_[0, np.cumsum(points)]
    for low in range(0, int(total[-1]), CHUNK):
        high = min(low + CHUNK, int(total[-1]))
        first, last = np.searchsorted(total, [low, high - 1], "right") - 1
        row = np.repeat(np.arange(first, last + 1), np.diff(np.clip(total[first:last + 2], low, high)))
        yield text[row], starts[text[row]] + (np.arange(low, high) - total[row]) * period[row], period[row]


def _promising(codes: np.ndarray, place: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which grid points have enough equal word pairs around them for a run."""
    near = np.flatnonzero(codes[place] == codes[place + period])
    around = np.ones(len(near), np.int64)
    for way in (1, -1):
        going = np.arange(len(near))
        for step in range(way, way * LEAST_EQUAL, way):
            at = place[near[going]] + step
            # No text is longer than what lies between its separators, so a place past either end meets one and differs.
            at, later = np.maximum(at, 0), np.minimum(at + period[near[going]], len(codes) - 1)
            going = going[codes[at] == codes[later]]
            around[going] += 1
    return near[around >= LEAST_EQUAL]


def word_runs(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """All runs (text, start, length, period) of texts laid out in ``codes``, sorted by text, start and period.

    Every text is preceded by a code that occurs nowhere else, and the last one is followed by one too.
    """
    hits = [np.unique(text[_promising(codes, place, period)]) for text, place, period in _grid(starts, lengths)]
    some = np.unique(np.concatenate(hits)) if hits else np.zeros(0, np.int64)
    if not len(some):
        return (np.zeros(0, np.int64),) * 4
    # Only texts that may hold a run are sorted.
    size = lengths[some] + 1
    begin = np.cumsum(size) - size
    codes = codes[np.append(np.repeat(starts[some] - 1 - begin, size) + np.arange(size.sum()), starts[some[-1]] + lengths[some[-1]])]
    forwards, backwards, found = Extensions(codes), Extensions(codes[::-1]), []
    for text, place, period in _grid(begin + 1, lengths[some]):
        near = _promising(codes, place, period)
        text, place, period = text[near], place[near], period[near]
        start = place - backwards(len(codes) - place, len(codes) - place - period)
        end = place + period + forwards(place, place + period)
        run = end - start >= np.maximum(min_words, 2 * period)
        found.append(np.unique(np.stack([text, start, end, period])[:, run], axis=1))
    text, start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # A run with period p shows up at multiples of p too.
    first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])]
    text, start, end, period = text[first], start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return tuple(x[order] for x in (some[text], start - begin[text] - 1, end - start, period))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, n_words, runs, collapsed) for every row.

    ``runs`` lists all stretches of words (start, length, period) that repeat with a smallest period, are at least
    ``min_words`` and two periods long, and go on in neither direction; by start, then period. ``min_words`` is at least 12.
    ``collapsed`` is the text with only the first period of each run, its words joined by one space.

    Words are runs of characters other than ASCII white space. Null and empty texts have no words; repeated rows give
    repeated results, an empty table an empty one; other columns are not read. Texts are never cut: one text is the least
    that a task holds.
    """
    if min_words < 2 * LEAST_EQUAL:
        raise ValueError(f"runs of fewer than {2 * LEAST_EQUAL} words are not looked for")

    def run(batches):
        for batch in sliced(batches, "text"):
            words = [t.encode("utf-8", "surrogatepass").split() for t in batch.column("text").to_pylist()]
            lengths = np.array([len(w) for w in words], np.int64)
            flat = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode().indices.to_numpy()
            size = lengths + 1
            starts = np.cumsum(size) - lengths
            codes = np.empty(size.sum() + 1, np.uint32)
            inside = np.ones(len(codes), bool)
            inside[np.r_[starts - 1, len(codes) - 1]] = False
            codes[inside] = flat + len(size) + 2
            codes[~inside] = np.arange(1, len(size) + 2)
            text, start, length, period = word_runs(codes, starts, lengths, min_words)

            covered = np.zeros(len(codes) + 1, np.int64)
            np.add.at(covered, starts[text] + start + period, 1)
            np.add.at(covered, starts[text] + start + length, -1)
            kept = np.cumsum(covered) == 0
            repeats, collapsed = np.bincount(text, minlength=len(words)), []
            for i, w in enumerate(words):
                w = [w[k] for k in np.flatnonzero(kept[starts[i]:starts[i] + lengths[i]])] if repeats[i] else w
                collapsed.append(b" ".join(w).decode("utf-8", "replace"))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], names=["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(repeats)].astype(np.int32)), runs)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths), runs, pa.array(collapsed, pa.string())],
                                             names=["id", "n_words", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(run, f"id {id_type}, n_words long, runs array<struct<start long, length long, period long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
