"""Removal of passages that occur more than once in a corpus, by relative Lempel-Ziv parsing.

The corpus is its own reference. An index of it, in blocks dealt over the cluster by hash, tells for each phrase whether it
occurs again. A document is then parsed into factors, greedily: phrase after phrase that the index knows from elsewhere
joins the current factor. Where a factor ends, its last phrase is only partly known, and the windows of words around the
boundary are looked up one by one.

Phrases are cut by content. A window of words belongs to the smallest hash among its short word groups, and neighbouring
windows with the same one form a phrase. Equal windows thus always meet under the same hash, in whichever block it is, so no
document has to be compared with blocks that hold nothing of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from manyfold.llm.text import sliced
from manyfold.session import checkpoint_dir

MIN_WORDS = 35
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_UNDO = np.uint64(pow(int(_BASE), -1, 1 << 64))

PHRASES = "k1 long, k2 long, anchor long, phrase long, first int, windows int, again boolean"
WINDOWS = "k1 long, k2 long, first int, w1 long, w2 long"


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of several texts in a row, with hashes of any stretch of them."""

    def __init__(self, texts: list[str]):
        self.words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        coded = pa.array([w for text in self.words for w in text], pa.binary()).dictionary_encode()
        digests = b"".join(xxhash.xxh3_128_digest(w) for w in coded.dictionary.to_pylist())
        hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2)[coded.indices.to_numpy()]
        self.undo = _powers(_UNDO, len(hashes) + 1)
        powers = _powers(_BASE, len(hashes))
        self.sums = [np.r_[np.zeros(1, np.uint64), np.cumsum(h * powers, dtype=np.uint64)] for h in hashes.T]

    def hashes(self, first, stop, kind: int = 0) -> np.ndarray:
        """One of two 64-bit hashes for each stretch of words from ``first`` up to ``stop``."""
        return _scramble((self.sums[kind][stop] - self.sums[kind][first]) * self.undo[first])


def _cut(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Phrases of all texts: text, first window, number of windows, anchor, whether the anchor is in it more than once."""
    # Long groups seldom recur by chance, short ones make long phrases.
    group_words, total = max(1, 2 * size // 7), int(words.lengths.sum())
    width = size - group_words + 1
    text = np.flatnonzero(words.lengths >= size)
    if not len(text):
        return (np.zeros(0, np.int64),) * 5
    group = words.hashes(np.arange(total - group_words + 1), np.arange(group_words, total + 1))
    least, reach = group, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    n = words.lengths[text] - size + 1
    owner = np.repeat(text, n)
    window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + words.starts[owner]
    least = least[window]
    cuts = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])])
    first, count, anchor = window[cuts], np.diff(np.r_[cuts, len(window)]), least[cuts]
    groups = np.lib.stride_tricks.sliding_window_view(group, width)
    earliest = first + (groups[first] == anchor[:, None]).argmax(axis=1)
    latest = first + count - 1 + width - 1 - (groups[first + count - 1, ::-1] == anchor[:, None]).argmax(axis=1)
    return owner[cuts], first, count, anchor, earliest != latest


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _phrases(size: int):
    def run(batches):
        for batch in sliced(batches, "text"):
            words = Words(batch.column("text").to_pylist())
            text, first, count, anchor, again = _cut(words, size)
            keys = [batch.column(k).take(pa.array(text)) for k in ("k1", "k2")]
            yield pa.RecordBatch.from_arrays(
                [*keys, _signed(anchor.astype(np.uint64)), _signed(words.hashes(first, first + count - 1 + size)),
                 pa.array((first - words.starts[text]).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(again.astype(bool))],
                names=[c.split()[0] for c in PHRASES.split(", ")])
    return run


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first window and number of windows of every span in lists of (first, windows)."""
    spans, size = lists.flatten(), np.diff(lists.offsets.to_numpy()).astype(np.int64)
    return np.repeat(np.arange(len(lists)), size), *[spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1)]


def _boundary_windows(size: int):
    def run(batches):
        for batch in sliced(batches, "text"):
            words = Words(batch.column("text").to_pylist())
            text, first, count = _flat(batch.column("unsure"))
            window, text = _spread(first, count), np.repeat(text, count)
            at = window + words.starts[text]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k).take(pa.array(text)) for k in ("k1", "k2")], pa.array(window.astype(np.int32)),
                 *[_signed(words.hashes(at, at + size, kind)) for kind in (0, 1)]],
                names=[c.split()[0] for c in WINDOWS.split(", ")])
    return run


def _remove(size: int):
    def run(batches):
        for batch in sliced(batches, "text"):
            texts = [t.encode("utf-8", "surrogatepass").split() for t in batch.column("text").to_pylist()]
            lengths = np.array([len(w) for w in texts], np.int64)
            starts = np.cumsum(lengths) - lengths
            text, first, count = _flat(batch.column("known"))
            cover = np.zeros(lengths.sum() + 1, np.int64)
            np.add.at(cover, starts[text] + first, 1)
            np.add.at(cover, starts[text] + first + count - 1 + size, -1)
            covered = np.r_[False, np.cumsum(cover[:-1]) > 0, False]
            kept, factors = [], []
            for i, words in enumerate(texts):
                own = covered[starts[i] + 1:starts[i] + lengths[i] + 1]
                edge = np.flatnonzero(np.diff(np.r_[False, own, False]))
                factors.append([{"start": a, "length": b - a} for a, b in edge.reshape(-1, 2).tolist()])
                kept.append(b" ".join([words[k] for k in np.flatnonzero(~own)] if len(edge) else words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths), pa.array(factors, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                 pa.array(kept, pa.string())], names=["id", "n_words", "factors", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, n_words, factors, kept) for every row.

    A word goes if any ``min_words`` consecutive words around it also start elsewhere in the corpus, in the same document or
    another. ``factors`` are the removed stretches (start, length) in words, and ``kept`` is what is left, joined by one
    space. All occurrences go, also the first. Passages are judged on the input, not on what is left of it.

    Words are runs of characters other than ASCII white space. Null and empty texts have none. A repeated row counts as a
    document of its own. An empty table gives an empty one; other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    # Rows with the same id and text have the same result, so they may share a key.
    rows = rows.select(F.xxhash64("id", "text").alias("k1"), F.xxhash64(F.lit(1), "text", "id").alias("k2"), "id", "text")

    phrases = rows.drop("id").mapInArrow(_phrases(min_words), PHRASES)
    anchors = phrases.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    # Both small sides are written first, so that adaptive execution can split the rows of a very common phrase.
    shared = phrases.join(anchors.select("anchor").checkpoint(), "anchor", "left_semi").drop("again").checkpoint()
    kinds = shared.groupBy("anchor", "phrase").agg(F.count("*").alias("n"), F.min(F.struct("k1", "k2", "first")).alias("sample"))
    mixed = kinds.groupBy("anchor").agg((F.count("*") > 1).alias("mixed"))
    repeated = kinds.where("n > 1").join(mixed, "anchor").select("anchor", "phrase", F.when(F.col("mixed"), F.col("sample")).alias("sample"), F.lit(True).alias("known"))
    # One occurrence of a repeated phrase stands for all when windows of other phrases with its anchor are looked up.
    span, known = F.struct("first", "windows"), F.col("known").isNotNull()
    looked_up = ~known | F.coalesce(F.col("sample") == F.struct("k1", "k2", "first"), F.lit(False))
    parsed = shared.join(repeated.checkpoint(), ["anchor", "phrase"], "left").groupBy("k1", "k2").agg(
        F.collect_list(F.when(known, span)).alias("known"), F.collect_list(F.when(looked_up, span)).alias("unsure")).checkpoint()

    # The join of texts has the columns of the last one below, so that one shuffle of the texts serves both.
    unsure = parsed.where(F.size("unsure") > 0).select("k1", "k2", "unsure")
    windows = rows.join(unsure, ["k1", "k2"]).mapInArrow(_boundary_windows(min_words), WINDOWS)
    again = windows.groupBy("w1", "w2").agg(F.count("*").alias("n")).where("n > 1").select(F.col("w1").alias("v1"), F.col("w2").alias("v2"))
    # With the second half as a plain condition, both sides are shuffled by the first, and a very common window can be split.
    same = (F.col("w1") == F.col("v1")) & (F.col("w2").bitwiseXOR(F.col("v2")) == 0)
    single = windows.join(again, same, "left_semi").select("k1", "k2", F.struct("first", F.lit(1).alias("windows")).alias("span"))
    at_boundary = single.groupBy("k1", "k2").agg(F.collect_list("span").alias("more"))
    known = parsed.join(at_boundary, ["k1", "k2"], "left").select("k1", "k2", F.concat("known", F.coalesce("more", F.array())).alias("known"))
    found = rows.join(known.where(F.size("known") > 0), ["k1", "k2"], "left").withColumn("known", F.coalesce("known", F.array()))
    return found.mapInArrow(_remove(min_words), f"id {id_type}, n_words long, factors array<struct<start long, length long>>, kept string"
                            ).withColumnRenamed("id", id_col)


def document_passages(spark, folder: str) -> DataFrame:
    """How many words of each document belong to repeated passages, and a digest of the rest."""
    found = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda n, f: n + f["length"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
