"""Move a table into shards of nearly equal bytes while moving as few bytes as
possible.

The files of the table are its old shards.  Each of the largest files is the
home of one new shard.  Moving a byte out of its home costs one, keeping it
costs nothing, so the cheapest flow from files to shards fills every shard from
its own file first and then sends what is left over to shards with room.  Any
such routing moves the same, smallest number of bytes; following files and
shards in order also cuts few files.

Documents cannot be split.  The few that would upset a shard's size by more
than 1/64 of it are placed one by one beforehand; there are at most 64 of them
per shard.  The others move as blocks of consecutive rows, cut at the row
nearest to the flow's boundary.  Only files that lose rows are rewritten.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_folder, write_and_reread

#: Documents over this share of a shard are placed one by one.
LARGE_SHARE = 1 / 64
BLOCK_ROWS = 8192
PLACEMENT = ("file string, first_row long, last_row long, skips array<long>, shard int, "
             "first_slot long, moves boolean")


def cheapest_flow(supplies: dict[str, int], homes: dict[str, int],
                  room: list[float]) -> list[tuple[str, int, float]]:
    """Transfers (file, shard, bytes) that move the fewest bytes.  ``supplies``
    and ``room`` add up to the same number."""
    room, left, flow = list(room), {}, []
    for file, supply in supplies.items():
        kept = min(supply, room[homes[file]]) if file in homes else 0
        if kept:
            room[homes[file]] -= kept
            flow.append((file, homes[file], kept))
        left[file] = supply - kept
    shard = 0
    for file, rest in left.items():
        while rest > 1e-6 and shard < len(room):
            sent = min(rest, room[shard])
            if sent > 0:
                flow.append((file, shard, sent))
            rest -= sent
            room[shard] -= sent
            shard += room[shard] <= 1e-6
    return flow


def fill_level(used: list[int], amount: int) -> float:
    """The level to which ``amount`` raises the emptiest shards."""
    ordered = sorted(used)
    for n in range(1, len(ordered) + 1):
        level = (amount + sum(ordered[:n])) / n
        if n == len(ordered) or level <= ordered[n]:
            return level
    return 0.0


def plan_placement(sizes: DataFrame, n_shards: int) -> list[tuple]:
    """Where each range of rows goes, from ``sizes`` (file, row, size).

    The driver sees one row per file, per transfer and per large document.
    """
    files = {r.file: r.bytes for r in sizes.groupBy("file").agg(
        F.sum("size").alias("bytes")).orderBy(F.desc("bytes"), "file").collect()}
    target = sum(files.values()) / n_shards
    homes = {file: shard for shard, file in enumerate(list(files)[:n_shards])}
    small = F.col("size") <= target * LARGE_SHARE
    used, supplies, placed = [0] * n_shards, dict(files), []
    for doc in sizes.where(~small).orderBy(F.desc("size"), "file", "row").collect():
        shard = homes.get(doc.file, 0)
        if used[shard] + doc.size > target:
            shard = used.index(min(used))
        used[shard] += doc.size
        supplies[doc.file] -= doc.size
        placed.append((doc.file, doc.row, shard))
    level = fill_level(used, sum(supplies.values()))
    flow = cheapest_flow(supplies, homes, [max(0.0, level - u) for u in used])

    skips = defaultdict(list)
    for file, row, _ in placed:
        skips[file].append(row)
    slots, targets, ranges = [0] * n_shards, defaultdict(set), []
    for cut in cut_rows(sizes.where(small), flow):
        inside = sorted(r for r in skips[cut.file] if cut.first_row <= r <= cut.last_row)
        ranges.append((cut.file, cut.first_row, cut.last_row, inside, cut.shard, slots[cut.shard]))
        slots[cut.shard] += cut.rows
    for file, row, shard in placed:
        ranges.append((file, row, row, [], shard, slots[shard]))
        slots[shard] += 1
    for file, *_, shard, _ in ranges:
        targets[file].add(shard)
    return [(*r, targets[r[0]] != {homes.get(r[0])}) for r in ranges]


def cut_rows(sizes: DataFrame, flow: list[tuple[str, int, float]]) -> list:
    """The first and last row, and the number of rows, of each transfer."""
    spans, end = [], defaultdict(float)
    for file, shard, amount in flow:
        spans.append((file, shard, end[file], end[file] + amount))
        end[file] += amount
    spans = [(f, s, lo, hi if hi < end[f] else float("inf")) for f, s, lo, hi in spans]
    if not spans:
        return []
    spans = write_and_reread(sizes.sparkSession.createDataFrame(
        spans, "file string, shard int, low double, high double").coalesce(1), "shard-flow")
    blocks = sizes.withColumn("block", F.floor(F.col("row") / BLOCK_ROWS))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("file", "block").agg(F.sum("size").alias("bytes")).select(
        "file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("file", "block").orderBy("row")
    middles = blocks.join(starts, ["file", "block"]).select(
        "file", "row", (F.col("start") + F.sum("size").over(inside) - F.col("size") / 2)
        .alias("middle"))
    return (middles.join(spans, "file").where("middle >= low and middle < high")
            .groupBy("file", "shard", "low")
            .agg(F.min("row").alias("first_row"), F.max("row").alias("last_row"),
                 F.count("*").alias("rows")).orderBy("shard", "file", "low").collect())


def reshard(spark: SparkSession, path: str, n_shards: int, text_col: str = "text") -> DataFrame:
    """The Parquet table at ``path`` in ``n_shards`` shards of nearly equal size.

    Returns doc (a struct of the table's columns, whatever their names), shard
    and slot (the place in the shard, without gaps from 0).  A document's size
    is its text in UTF-8 plus 16 bytes; a null text counts as empty.  Files
    that stay whole are read in place, and all other rows from files written
    per shard.  An empty table gives no rows.
    """
    docs = spark.read.parquet(path)
    columns = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    rows = docs.select(columns, docs.metadataColumn("_metadata").alias("at")).select(
        "doc", F.col("at.file_path").alias("file"), F.col("at.row_index").alias("row"))
    sizes = write_and_reread(rows.select(
        "file", "row", (F.coalesce(F.octet_length(F.col("doc")[text_col]), F.lit(0)) + 16)
        .cast("long").alias("size")), "document-sizes")
    placement = write_and_reread(
        spark.createDataFrame(plan_placement(sizes, n_shards), PLACEMENT).coalesce(1), "placement")
    placed = rows.join(placement, "file").where(
        "row between first_row and last_row and not array_contains(skips, row)")
    slot = (F.col("first_slot") + F.col("row") - F.col("first_row")
            - F.size(F.filter("skips", lambda r: r < F.col("row")))).alias("slot")
    folder = run_folder(spark, "shards")
    moved = placed.where("moves").select("doc", "shard", slot)
    moved.write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(moved.schema).parquet(folder)
    return written.select("doc", "shard", "slot").union(
        placed.where("not moves").select("doc", "shard", slot))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its shard of 40 and its place there."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return reshard(spark, f"{sf_dir}/documents.parquet", 40).select(
        F.col("doc.doc_id").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
