"""Helpers shared by the text operators: batches of bounded size, words, samples, softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

#: Text that one step of a Python task holds at a time. A single longer text is still taken whole.
SLICE_BYTES = 4 << 20
SPACE = 32

_PLAIN = np.array([ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else SPACE for i in range(128)]
                  + list(range(128, 256)), np.uint8)


def plain(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes in lower case with one space for each run of ASCII white space and punctuation; and what was kept."""
    out = _PLAIN[raw]
    if not len(raw):
        return out, np.ones(0, bool)
    accented = np.flatnonzero(raw[:-1] == 0xC3) + 1
    accented = accented[(raw[accented] >= 0x80) & (raw[accented] <= 0x9E)]
    out[accented] += 32
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != SPACE) | (out[:-1] != SPACE)
    return out[keep], keep


def sliced(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with about ``max_bytes`` of text in ``column`` (null becomes '')."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        text = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, pa.field(column, text.type), text)
        part = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def raw_texts(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the bounds of each."""
    ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1]
    data = text.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data and ends[-1] > ends[0] else np.zeros(0, np.uint8)
    return raw, (ends - ends[0]).astype(np.int64)


def plain_texts(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``raw_texts``, made plain."""
    raw, bounds = raw_texts(text)
    small, keep = plain(raw)
    return small, np.r_[0, np.cumsum(keep)][bounds]


def plain_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all plain texts in a row, and the index of the text that each came from."""
    small, bounds = plain_texts(text)
    plain_text = pa.StringArray.from_buffers(len(text), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(small))
    return _split(plain_text)


def _split(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lists = pc.split_pattern(text, " ")
    owner = np.repeat(np.arange(len(text)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]


def shape_features(text: pa.Array) -> np.ndarray:
    """Seven numbers per text: length, shares of capitals, symbols and digits, word length, repeated and distinct words."""
    raw, bounds = raw_texts(text)
    size = np.diff(bounds)
    share = lambda kind: np.diff(np.r_[0, np.cumsum(kind, dtype=np.int64)][bounds]) / np.maximum(size, 1)
    symbol = np.isin(np.arange(256), np.frombuffer(b"!#$%&*+/<=>@[]^_`{|}~\\", np.uint8))
    words, owner = _split(pc.replace_substring(pc.replace_substring(text, "\n", " "), "\t", " "))
    codes = words.dictionary_encode().indices.to_numpy()
    count = np.maximum(np.bincount(owner, minlength=len(text)), 1)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.unique(owner.astype(np.int64) << 32 | codes) >> 32
    return np.stack([np.log1p(size) / 8, share((raw >= 65) & (raw <= 90)), share(symbol[raw]), share((raw >= 48) & (raw <= 57)),
                     np.minimum(size / count, 40) / 10, np.bincount(owner, again, len(text)) / count,
                     np.bincount(distinct, minlength=len(text)) / count], axis=1)


def words_of(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased runs of letters of all texts in a row, and the index of the text that each came from.

    Combining marks count only after a letter.
    """
    spaced = pc.replace_substring_regex(pc.utf8_lower(text), r"[^\p{L}\p{M}]+\p{M}*|^\p{M}+", " ")
    return _split(spaced)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``divisor``: a split that never changes with partitioning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def bounded_sample(rows: DataFrame, id_col: str, max_rows: int, stratum: str | None = None) -> DataFrame:
    """About ``max_rows`` rows (of each value of ``stratum``, if given), chosen by a hash of the id.

    All rows come back when there are no more than that. Only counts reach the Spark driver.
    """
    by = F.col(stratum).cast("string") if stratum else F.lit("")
    counts = {r["s"]: r["n"] for r in rows.groupBy(by.alias("s")).agg(F.count("*").alias("n")).collect()}
    big = {k: max_rows / n for k, n in counts.items() if n > max_rows}
    if not big:
        return rows
    share = F.lit(1.0)
    for value, part in big.items():
        share = F.when(by == value, F.lit(part)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) < share * float(1 << 30))
