"""Folders of CSV files, read line by line in file order and cell by cell exactly, and written again.

Large files are read in splits by many tasks. A quoted cell may hold line breaks, so a split can start inside a line of the
file, and what a line break means depends on everything before it. A first pass therefore sums each split up twice: how many
lines start in it, and whether it ends inside a quoted cell, if it starts outside of one and if it starts inside. From these
sums follow the state and the line number at the start of every split, so a second pass can read each split on its own. Lines
that cross a split are put together from their pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfold.sources.sinks import publish_files

_QUOTED = r'[^"]*+(?:""[^"]*+)*+"'
_CELL = rf'(?:"{_QUOTED}[^,]*+|(?!")[^,]*+)'
_COMPLETE = re.compile(rf'(?:{_CELL},)*+{_CELL}\Z')
_COMPLETE_INSIDE = re.compile(rf'{_QUOTED}[^,]*+(?:,(?:{_CELL},)*+{_CELL})?\Z')
_NEXT_CELL = re.compile(rf'(?:"({_QUOTED})([^,]*+)|(?!")([^,]*+))(?:,|\Z)')

LINE_SCHEMA = "path string, line long, cells array<string>"


def ends_inside(text: str, inside: bool) -> bool:
    """Whether a quoted cell is still open after ``text``, which starts inside or outside of one."""
    return '"' not in text and inside or '"' in text and not (_COMPLETE_INSIDE if inside else _COMPLETE).match(text)


def split_cells(text: str) -> list[str | None]:
    """The cells of one whole line; empty ones are null. A quote that never closes takes in the rest of the text."""
    text = text.removesuffix("\r")
    if '"' not in text:
        return [cell or None for cell in text.split(",")]
    cells, at = [], 0
    while True:
        found = _NEXT_CELL.match(text, at)
        if not found:
            return [*cells, text[at + 1:].replace('""', '"') or None]
        quoted, after, bare = found.groups()
        cells.append((bare if quoted is None else quoted[:-1].replace('""', '"') + after) or None)
        if found.end() == len(text) and not found[0].endswith(","):
            return cells
        at = found.end()


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[list[str]]]]:
    """Each split of a task, as (path, start, length), with lists of its lines."""
    def pieces():
        for batch in batches:
            keys = [batch.column(i) for i in (1, 2, 3)]
            changed = pc.or_(pc.not_equal(keys[0].slice(1), keys[0].slice(0, len(batch) - 1)),
                             pc.not_equal(keys[1].slice(1), keys[1].slice(0, len(batch) - 1))) if len(batch) > 1 else pa.array([], pa.bool_())
            cuts = [0, *(i + 1 for i in pc.indices_nonzero(changed).to_pylist()), len(batch)] if len(batch) else []
            for a, b in zip(cuts, cuts[1:]):
                yield tuple(k[a].as_py() for k in keys), batch.column(0).slice(a, b - a).to_pylist()

    source = pieces()
    following = next(source, None)
    while following:
        split = following[0]

        def own():
            nonlocal following
            while following and following[0] == split:
                yield following[1]
                following = next(source, None)

        lines = own()
        yield split, lines
        for _ in lines:
            pass


def _sum_up(batches):
    """Per split, for a start outside and a start inside a quoted cell: lines that start in it, and the state at its end."""
    for split, parts in _splits(batches):
        started, inside = [0, 0], [False, True]
        for part in parts:
            quoted = [i for i, text in enumerate(part) if '"' in text]
            for way in (0, 1):
                last = 0
                for i in quoted:
                    started[way] += 0 if inside[way] else i + 1 - last
                    inside[way] = ends_inside(part[i], inside[way])
                    last = i + 1
                started[way] += 0 if inside[way] else len(part) - last
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "start", "length", "lines", "open", "lines_inside", "open_inside"),
                                                   (*split, started[0], inside[0], started[1], inside[1])))])


def _starts(sums: list) -> dict[tuple, tuple[int, bool, bool]]:
    """For each split its first line number, whether it starts and whether it ends inside a quoted cell."""
    out, path = {}, None
    for r in sorted(sums, key=lambda r: (r.path, r.start)):
        if r.path != path:
            path, line, inside = r.path, 0, False
        ends = r.open_inside if inside else r.open
        out[r.path, r.start, r.length] = line, inside, ends
        line, inside = line + (r.lines_inside if inside else r.lines), ends
    return out


def _lines_of(parts: Iterator[list[str]], line: int, inside: bool) -> Iterator[tuple[int, str, bool, bool]]:
    """(line number, text, whether its start is here, whether its end is here) of every line with a piece in the split."""
    held, begun = [], not inside
    line -= inside
    for part in parts:
        for text in part:
            inside = ends_inside(text, inside)
            held.append(text)
            if not inside:
                yield line, "\n".join(held), begun, True
                held, begun, line = [], True, line + 1
    if held:
        yield line, "\n".join(held), begun, False


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_LINES = pa.schema([("path", pa.string()), ("line", pa.int64()), ("cells", pa.list_(pa.string()))])
_PIECES = pa.schema([("path", pa.string()), ("line", pa.int64()), ("start", pa.int64()), ("text", pa.string())])


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(path, line, cells): every line of the CSV files, numbered from 0 in file order, headers too.

    Cells are separated by commas and may be quoted; a quoted cell may hold commas, line breaks and doubled quotes. Texts are
    kept exactly, and empty cells are null. No line is skipped, padded or cut. An empty line has one empty cell, and an empty
    file has no lines. Lines end with a line feed, with or without a carriage return. One small row per split reaches the
    driver, which lists the splits in any case.
    """
    meta = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_block_start", "file_block_length")]
    raw = spark.read.text(paths, lineSep="\n").select("value", *meta)
    sums = raw.mapInArrow(_sum_up, "path string, start long, length long, lines long, open boolean, lines_inside long, open_inside boolean")
    starts = _starts(sums.collect())
    known = spark.sparkContext.broadcast(starts)

    def place(split):
        if split not in known.value:
            raise RuntimeError("the files or their splits changed while they were read; read them again")
        return known.value[split]

    def whole(batches):
        rows = ((split[0], line, split_cells(text)) for split, parts in _splits(batches)
                for line, text, begun, ended in _lines_of(parts, *place(split)[:2]) if begun and ended)
        yield from _batches(rows, _LINES)

    def crossing(batches):
        rows = ((split[0], line, split[1], text) for split, parts in _splits(batches) if any(place(split)[1:])
                for line, text, begun, ended in _lines_of(parts, *place(split)[:2]) if not (begun and ended))
        yield from _batches(rows, _PIECES)

    def joined(batches):
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            yield from _batches(((path, line, split_cells(text)) for path, line, text in rows), _LINES)

    lines = raw.mapInArrow(whole, LINE_SCHEMA)
    if not any(inside or ends for _, inside, ends in starts.values()):
        return lines
    pieces = raw.mapInArrow(crossing, "path string, line long, start long, text string").groupBy("path", "line").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "text"))), lambda p: p["text"]), "\n").alias("text"))
    return lines.union(pieces.mapInArrow(joined, LINE_SCHEMA))


def _decoded(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_csv_folder(spark: SparkSession, root: str) -> DataFrame:
    """(dataset, file, line, cells): all lines of ``root``/<dataset>/<file>.csv; the header is line -1, data lines count from 0."""
    parts = F.split(_decoded(F.col("path")), "/")
    return read_csv_lines(spark, f"{root.rstrip('/')}/*/*.csv").select(
        F.element_at(parts, -2).alias("dataset"), F.element_at(parts, -1).alias("file"), (F.col("line") - 1).alias("line"), "cells")


def csv_text(cells: Column) -> Column:
    """One line of CSV text. Cells are quoted where needed; null cells are empty, and a line of one such cell is ''''."""
    quoted = lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    text = F.array_join(F.transform(cells, lambda c: F.when(c.rlike('[",\r\n]'), quoted(c)).otherwise(F.coalesce(c, F.lit("")))), ",")
    return F.when(text == "", F.lit('""')).otherwise(text)


def write_csv_folder(lines: DataFrame, root: str) -> None:
    """Write (dataset, file, line, cells) as ``root``/<dataset>/<file>, in the order of ``line``. Earlier files are replaced."""
    rows = lines.select("dataset", "file", "line", csv_text(F.col("cells")).alias("value"))
    rows = rows.repartition("dataset", "file").sortWithinPartitions("dataset", "file", "line").drop("line")
    publish_files(rows.write.partitionBy("dataset", "file").text, lines.sparkSession, root, 2, lambda values: "/".join(values))


def import_csv_folder(spark: SparkSession, root: str, out_dir: str) -> None:
    """Turn a competition folder of CSV files into the tables that all jobs read: ``out_dir``/<table>.parquet.

    The row_no of a line is its place in its file. None of the tables may exist yet.
    """
    out_dir = out_dir.rstrip("/")
    read_csv_folder(spark, root).write.parquet(f"{out_dir}/csv_lines.parquet")
    lines = spark.read.parquet(f"{out_dir}/csv_lines.parquet")
    parts = F.split(_decoded(F.col("path")), "/")
    listing = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*").select("path", "modificationTime").select(
        F.element_at(parts, -2).alias("dataset"), F.element_at(parts, -1).alias("file"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
    headers = lines.where("line = -1").select("dataset", "file", F.col("cells").alias("header"))
    listing.join(headers, ["dataset", "file"], "left").select(
        F.concat_ws("/", F.lit("competition"), "dataset", "file").alias("path"), "modified_at", "header"
    ).write.parquet(f"{out_dir}/data_files.parquet")
    for table, file, cells in (("train_rows", "X_train.csv", F.col("cells")), ("test_rows", "X_test.csv", F.col("cells")),
                               ("train_labels", "y_train.csv", F.get("cells", F.lit(0)).alias("y"))):
        lines.where((F.col("file") == file) & (F.col("line") >= 0)).select("dataset", F.col("line").alias("row_no"), cells).write.parquet(
            f"{out_dir}/{table}.parquet")
