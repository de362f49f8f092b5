"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

PREFIX_CHARS = 256
#: Bits in the filter of surviving groups, a broadcast of 1 MB at most whatever the number of groups.
FILTER_BITS = 1 << 23


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null becomes empty."""
    upper, text = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def _marks(keys: DataFrame) -> DataFrame:
    """A bitmap over hashes of the keys, one row per 32,768 bits."""
    slot = F.pmod(F.xxhash64("length", "prefix"), F.lit(FILTER_BITS)).alias("slot")
    bits = keys.select(slot).select(F.bitmap_bucket_number("slot").alias("filter bucket"), F.bitmap_bit_position("slot").alias("bit"))
    return bits.repartition("filter bucket").groupBy("filter bucket").agg(F.bitmap_construct_agg("bit").alias("filter bits"))


def _marked(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1, F.lit(False))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every input row with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The row with the largest id of each
    group stays. Rows that share both text and id are told apart by nothing, so they are kept or dropped together.
    Input columns that have one of the names above are replaced; other columns pass through untouched.

    Each round keeps only groups with more than one row. The last one hashes whole texts, and only of rows whose length
    and beginning survived, which a small broadcast bitmap tells without moving any text. The bitmap can let a lone row
    through, which costs one more hash and changes no result.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    raw, key = F.coalesce(F.col(text_col).cast("string"), F.lit("")), "group of equal texts"
    length, prefix = F.length(raw), F.xxhash64(normalised(F.substring(raw, 1, PREFIX_CHARS)))
    lengths = docs.select(length.alias("length")).groupBy("length").agg(F.count("*").alias("n")).where("n > 1")
    sized = docs.select(length.alias("length"), prefix.alias("prefix"))
    survivors = (sized.join(lengths, "length", "left_semi").groupBy("length", "prefix")
                 .agg(F.count("*").alias("n")).where("n > 1"))
    marks = F.broadcast(_marks(survivors))
    slot = F.pmod(F.xxhash64(length, prefix), F.lit(FILTER_BITS))
    survives = _marked(marks["filter bits"], F.bitmap_bit_position(slot))
    alone = F.concat(F.lit("id "), F.col(id_col).cast("string"))
    rows = docs.join(marks, F.bitmap_bucket_number(slot) == marks["filter bucket"], "left").select(
        *[docs[c] for c in docs.columns],
        F.when(survives, F.sha2(normalised(raw), 256)).otherwise(alone).alias(key))
    groups = rows.groupBy(key).agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, key).withColumn("kept", F.col(id_col) == F.col("keep_id")).drop(key)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal one that stays, and the digest of its normalised text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256))
    return mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


DOCUMENT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(norm) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
      FROM documents)
WINDOW same AS (PARTITION BY norm)
"""
