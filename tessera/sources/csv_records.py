"""Records of CSV files whose quoted fields may hold line breaks, read in parallel.

Spark splits large files at line ends, and a line end may lie inside a quoted
field.  Quotes come in pairs, so a split starts inside a field exactly if an odd
number of quotes stands before it.  A first pass counts the quotes of every
split.  Then each task puts the lines of its own splits together.  Only pieces
of records that cross from one split into the next meet in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def splits_inside_fields(lines: DataFrame) -> set[tuple[str, int]]:
    """The splits (file, start) that start inside a quoted field.  The driver
    gets one small row for each split with an odd number of quotes."""
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    before = F.sum("odd").over(Window.partitionBy("file").orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1))
    splits = lines.groupBy("file", "start").agg((quotes % 2).alias("odd")).withColumn("before", before)
    return {(file, start) for file, start in splits.where("before % 2 = 1").select("file", "start").collect()}


class LineJoiner:
    """Puts the lines of one split together, given in batches."""

    def __init__(self, file: str, start: int, inside: bool, line_end: str):
        self.split, self.inside, self.line_end = (file, start), inside, line_end
        self.held: list[str] = []
        self.begins, self.header = not inside, start == 0
        self.records: list[pa.Array] = []
        self.pieces: list[tuple] = []

    def add(self, lines: pa.Array) -> None:
        odd = pc.bit_wise_and(pc.count_substring(lines, '"'), 1).to_numpy()
        while len(lines):
            if not self.inside:
                # Up to the next line with an odd number of quotes, lines are records.
                whole = int(odd.argmax()) if odd.any() else len(lines)
                self.records.append(lines[int(self.header and whole > 0):whole])
                self.header = self.header and not whole
                lines, odd = lines[whole:], odd[whole:]
                if not len(lines):
                    return
                self.inside, self.begins = True, True
                self.held, lines, odd = [lines[0].as_py()], lines[1:], odd[1:]
            end = int(odd.argmax()) + 1 if odd.any() else len(lines)
            self.held += lines[:end].to_pylist()
            self.inside = not odd[:end].any()
            lines, odd = lines[end:], odd[end:]
            if not self.inside:
                self.finish_record()

    def finish_record(self) -> None:
        text = self.line_end.join(self.held)
        if not self.begins:
            self.pieces.append((*self.split, False, False, text))
        elif not self.header:
            self.records.append(pa.array([text]))
        self.held, self.header = [], False

    def close(self) -> None:
        """Keep what goes on in the next split."""
        if self.held:
            self.pieces.append((*self.split, self.begins, self.header, self.line_end.join(self.held)))


def csv_records(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """The records of CSV files as texts (record), without header lines and
    empty lines.  A quote inside a field must be doubled and the field quoted."""
    lines = spark.read.option("lineSep", line_end).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    inside = splits_inside_fields(lines)
    shared = spark.sparkContext.broadcast(inside)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[LineJoiner]:
        """The state after each run of lines; ended splits are closed."""
        current = None
        for batch in batches:
            starts, files = batch["start"].to_numpy(), batch["file"]
            new = np.append(True, (starts[1:] != starts[:-1])
                            | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False))
            places = np.flatnonzero(new[:len(starts)]).tolist()
            for place, end in zip(places, [*places[1:], len(starts)]):
                split = files[place].as_py(), int(starts[place])
                if current is None or current.split != split:
                    if current is not None:
                        current.close()
                        yield current
                    current = LineJoiner(*split, split in shared.value, line_end)
                current.add(batch["value"][place:end])
                yield current
        if current is not None:
            current.close()
            yield current

    def whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state in joined(batches):
            for records in state.records:
                yield pa.record_batch({"record": records})
            state.records, state.pieces = [], []

    def crossing_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state in joined(batches):
            if state.pieces:
                yield pa.record_batch([*map(pa.array, zip(*state.pieces))],
                                      ["file", "start", "begins", "header", "text"])
            state.records, state.pieces = [], []

    records = lines.mapInArrow(whole_records, "record string")
    if inside:
        pieces = lines.mapInArrow(crossing_pieces, "file string, start long, begins boolean, header boolean, text string")
        in_order = Window.partitionBy("file").orderBy("start", "begins")
        crossing = pieces.withColumn("number", F.count_if("begins").over(in_order)).groupBy("file", "number").agg(
            F.sort_array(F.collect_list(F.struct("start", "begins", "text"))).alias("parts"), F.max("header").alias("header"))
        records = records.union(crossing.where("not header").select(F.array_join("parts.text", line_end)))
    return records.where("record != ''")
