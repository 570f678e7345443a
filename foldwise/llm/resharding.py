"""Deal a corpus to new shards by minimum-cost flow, so that the fewest bytes move.

Old shards are cut into blocks of about equal size. A flow from the old shards' sizes to the new ones'
capacities says how many bytes stay and how many go from where to where; whole blocks then carry it
out, and only the shards that lose or gain some are written again.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.session import materialize, work_dir

# Bytes that a row takes beside its text.
ROW_BYTES = 16
# Blocks that an average new shard consists of: sizes differ by less than one of them, about.
BLOCKS = 500
# Shards or blocks that are broadcast, at most; they take up to a hundred bytes each.
BROADCAST_ROWS = 500_000
# Bytes of text in a file of a shard, about.
FILE_BYTES = 128 << 20


def size_of(text: str = "text") -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def cheapest_flow(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one, (old, new) -> bytes, so that the fewest move.

    A byte flows from its old shard to a new one with room; it costs nothing where both have the same
    number and 1 otherwise. So there are only two lengths of augmenting paths. The short ones come
    first: each shard keeps what it can. No way back over them saves anything later, since it frees as much
    as it costs; all other bytes take a path of length 1 to any shard with room left.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError(f"{sum(sizes)} bytes don't fit into {sum(capacities)}")
    flow = {(i, i): kept for i, kept in enumerate(map(min, sizes, capacities)) if kept}
    room = [(j, c - flow.get((j, j), 0)) for j, c in enumerate(capacities)]
    for i, size in enumerate(sizes):
        left = size - flow.get((i, i), 0)
        while left:
            j, free = room.pop()
            if sent := min(left, free):
                flow[i, j] = sent
                left -= sent
            if free > sent:
                room.append((j, free - sent))
    return flow


def even_capacities(blocks: list[tuple[int, int]], shards: int) -> list[int]:
    """Capacities that make shards as equal as blocks (bytes, old shard) allow.

    A block beyond the average has a shard to itself, its old one if possible; the others share the rest.
    """
    total, free, capacities = sum(size for size, _ in blocks), list(range(shards)), [0] * shards
    for size, old in sorted(blocks, reverse=True):
        if len(free) == 1 or size * len(free) <= total:
            break
        home = free.pop(free.index(old) if old in free else -1)
        capacities[home] = size
        total -= size
    for place, shard in enumerate(free):
        capacities[shard] = (total + place) // len(free)
    return capacities


def place_blocks(blocks: list[tuple[int, int]], capacities: list[int]) -> list[int]:
    """The new shard of each block (bytes, old shard), by the cheapest flow.

    The largest blocks choose first. One that fits into no flow from its shard goes where most room is.
    """
    sizes = [0] * (1 + max((old for _, old in blocks), default=-1))
    for size, old in blocks:
        sizes[old] += size
    ways: dict[int, dict[int, int]] = defaultdict(dict)
    for (old, new), sent in cheapest_flow(sizes, capacities).items():
        ways[old][new] = sent  # the way to stay comes first
    room, placed = list(capacities), [0] * len(blocks)
    for i in sorted(range(len(blocks)), key=lambda i: -blocks[i][0]):
        size, old = blocks[i]
        way = ways[old]
        new = next((j for j, left in way.items() if min(left, room[j]) >= size), None)
        if new is None:
            new = max(range(len(room)), key=room.__getitem__)
        way[new] = way.get(new, 0) - size
        room[new] -= size
        placed[i] = new
    return placed


def _small(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of ``rows``, joined without moving the other side unless there are too many."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table


def reshard(docs: DataFrame, old: Column, folder: str, shards: int, capacities: list[int] | None = None,
            key: str = "doc_id", text: str = "text", file_bytes: int = FILE_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, without gaps from 0).

    ``old`` tells the present shard of a row. In the order of its values, the first one is to become
    shard 0, and so on. Shards get equal sizes, or at most ``capacities`` bytes each but for part of a block.
    Those that change are written to the new ``folder``, one subfolder each; the others are left where
    they are. Null texts count as empty. Columns named shard or slot are replaced. Rows that agree
    in their key stay together.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
                       old.alias("old"), F.xxhash64(key).alias("hash"))
    measured = materialize(docs.select(old.alias("old"), F.xxhash64(key).alias("hash"), size_of(text).alias("size")))
    sizes = {r.old: r.size for r in measured.groupBy("old").agg(F.sum("size").alias("size")).collect()}
    block_bytes = max(1.0, sum(sizes.values()) / (shards * BLOCKS))
    names = sorted(sizes, key=lambda name: (name is not None, name))
    kind = rows.schema["old"].dataType.simpleString()
    cuts = _small(spark, [(name, i, math.ceil(sizes[name] / block_bytes)) for i, name in enumerate(names)],
                  f"_old {kind}, number int, blocks int")

    def in_blocks(table: DataFrame) -> DataFrame:
        known = table.join(cuts, F.col("old").eqNullSafe(F.col("_old")))
        return known.withColumn("block", F.pmod("hash", "blocks").cast("int")).drop("old", "_old", "hash", "blocks")

    # About shards * BLOCKS rows and one for each old shard.
    blocks = in_blocks(measured).groupBy("number", "block").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    blocks.sort(key=lambda b: (b.number, b.block))
    weighed = [(b.size, b.number) for b in blocks]
    placed = place_blocks(weighed, capacities or even_capacities(weighed, shards))
    changed = {shard for b, new in zip(blocks, placed) if b.number != new for shard in (b.number, new)}
    filled, slots, first, plan = [0] * shards, [0] * shards, {}, []
    for b, new in zip(blocks, placed):
        file = filled[new] // file_bytes
        first.setdefault((new, file), slots[new])
        plan.append((b.number, b.block, new, file, first[new, file], new in changed))
        filled[new] += b.size
        slots[new] += b.n
    stays = not all(row[-1] for row in plan)
    plan = _small(spark, plan, "number int, block int, shard int, file int, first long, changed boolean")
    order = Window.partitionBy("shard", "file").orderBy("number", "block", f"row.{key}")
    dealt = in_blocks(rows).join(plan, ["number", "block"])
    slot = (F.col("first") + F.row_number().over(order) - 1).alias("slot")
    rewritten, left = (dealt.filter(which).select("row.*", slot, "shard") for which in ("changed", "NOT changed"))
    rewritten.write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(rewritten.schema).parquet(folder)
    return written.unionByName(left) if stays else written


def resharded_documents(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """All documents in forty shards of equal size; the table's files are the old shards."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    dealt = reshard(docs, F.col("_metadata.file_path"), work_dir(spark, "shards"), shards)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return dealt.select("doc_id", size_of().alias("size"), crc.alias("text_crc32"), F.lit("bytes").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
