"""Near duplicates by SimHash, found with covering locality-sensitive hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from manyfold.llm.components import connected_components
from manyfold.llm.text import sliced

SHINGLE_WORDS = 4
RADIUS = 4
#: Distinct fingerprints in a bucket from which it is covered again by its remaining bits.
WIDE_BUCKET = 2048


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the word shingles of a text, each counted as often as it occurs.

    Words are runs without ASCII white space, A-Z in lower case. A shorter text is one shingle; no words give 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    pairs = zip(starts, (ends[shingle_words - 1:] - 1).tolist()) if len(words) > shingle_words else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in pairs), "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp): the fingerprint of every whole text as a signed long; null counts as empty."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def hash_texts(batches):
        for batch in sliced(batches, "text"):
            fps = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fps.view("<i8"))], names=["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hash_texts, f"id {id_type}, fp long")


def covering_masks(radius: int, shift: int = 0) -> np.ndarray:
    """2^(radius+1)-1 masks of about 32 bits such that any ``radius`` bits are all outside at least one of them.

    Every bit position gets a non-zero vector of radius+1 bits, and mask v holds the positions whose vector has an odd
    inner product with v. Any ``radius`` vectors leave some v orthogonal to them all.
    """
    size = (1 << (radius + 1)) - 1
    vectors = [(i * (2 * shift + 1) + i // size * shift) % size + 1 for i in range(64)]
    return np.array([sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, size + 1)],
                    "<u8")


def spanning_links(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (from, to) of links within the radius that keep connected what the full set of links connects.

    A search takes each fingerprint out of the unvisited ones once, so n of them give fewer than n links.
    """
    left, source, target = np.arange(len(fps)), [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= radius
            if near.any():
                found, left = left[near], left[~near]
                source.append(np.full(len(found), at))
                target.append(found)
                frontier.extend(found)
    join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
    return join(source), join(target)


def _bucket_links(radius: int):
    """Links inside each bucket of (bucket, fp, id) rows that arrive sorted by bucket."""

    def links(bucket, fp, ids):
        edge = np.flatnonzero(np.diff(bucket)) + 1
        starts, ends = np.r_[0, edge], np.r_[edge, len(bucket)]
        size = ends - starts
        two = starts[size == 2]
        two = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= radius]
        source, target = [two], [two + 1]
        for s, e in zip(starts[size > 2], ends[size > 2]):
            a, b = spanning_links(fp[s:e], radius)
            source.append(a + s)
            target.append(b + s)
        a, b = np.concatenate(source), np.concatenate(target)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    def run(batches):
        rest = None
        for batch in batches:
            cols = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            cols[1] = cols[1].view("<u8")
            cols = cols if rest is None else [np.concatenate(x) for x in zip(rest, cols)]
            if not len(cols[0]):
                continue
            last = np.searchsorted(cols[0], cols[0][-1])
            if last:
                yield links(*[c[:last] for c in cols])
            rest = [c[last:] for c in cols]
        if rest is not None and len(rest[0]):
            yield links(*rest)

    return run


def near_links(points: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between ids of distinct fingerprints (id, fp) that connect all pairs within ``radius`` bits.

    Fingerprints meet in a bucket when they agree on a mask. A bucket of over ``WIDE_BUCKET`` fingerprints is cut by a
    second cover of its other bits, which again loses no pair; what then still agrees does so on 40 to 58 of 64 bits, so
    buckets stay small however many rows the table has.
    """
    masks = [F.lit(int(np.int64(m.view("<i8")))) for m in covering_masks(radius)]
    second = [F.lit(int(np.int64(m.view("<i8")))) for m in covering_masks(radius, 3)]
    keys = points.select("id", "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(m) for m in masks])).alias("mask", "kept"))
    keys = keys.select("id", "fp", F.xxhash64("mask", "kept").alias("bucket"))
    wide = keys.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > WIDE_BUCKET).select("bucket")
    narrow = keys.join(wide, "bucket", "left_anti")
    again = keys.join(wide, "bucket", "left_semi").select(
        "id", "fp", "bucket", F.posexplode(F.array(*[F.col("fp").bitwiseAND(m) for m in second])).alias("mask", "kept"))
    again = again.select("id", "fp", F.xxhash64("bucket", "mask", "kept").alias("bucket"))
    rows = narrow.select("bucket", "fp", "id").union(again.select("bucket", "fp", "id"))
    rows = rows.repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(_bucket_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """(id, fp, component_id) per row: its fingerprint, and the smallest id reachable over links of ``radius`` bits.

    Null and empty texts have fingerprint 0 and link like any other. Repeated rows give repeated results, an empty table an
    empty one; other columns are not read. Ids are whole numbers; a row
    without one gets the group of its fingerprint. Equal fingerprints are first reduced to their smallest
    id, so groups of exact copies of any size take one place in every bucket.
    """
    spark = docs.sparkSession
    hashed = fingerprints(docs, id_col, text_col, shingle_words)
    hashed = hashed.select(F.col("id").cast("long").alias("id"), "fp").checkpoint()
    points = hashed.groupBy("fp").agg(F.min("id").alias("id"))
    linked = connected_components(spark, near_links(points.where("id is not null"), radius))
    groups = points.join(linked, points["id"] == linked["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return hashed.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
