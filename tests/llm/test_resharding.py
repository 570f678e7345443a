"""Resharding: the flow against all possible ones, sizes, slots and untouched shards."""

import os
import zlib
from itertools import product

import pytest
from pyspark.sql import functions as F

from foldwise.llm.resharding import cheapest_flow, even_capacities, place_blocks, reshard, resharded_documents


def moved(flow: dict) -> int:
    return sum(n for (i, j), n in flow.items() if i != j)


def ways(size: int, shards: int):
    return [w for w in product(range(size + 1), repeat=shards) if sum(w) == size]


def test_no_flow_is_cheaper():
    for sizes in product(range(4), repeat=3):
        for capacities in ([2, 2, 5], [3, 3, 3], [0, 9]):
            flow, n = cheapest_flow(list(sizes), capacities), len(capacities)
            assert [sum(flow.get((i, j), 0) for j in range(n)) for i in range(3)] == list(sizes)
            assert all(sum(flow.get((i, j), 0) for i in range(3)) <= capacities[j] for j in range(n))
            best = min(sum(w[j] for i, w in enumerate(way) for j in range(n) if i != j) for way in product(*(ways(s, n) for s in sizes))
                       if all(sum(w[j] for w in way) <= capacities[j] for j in range(n)))
            assert moved(flow) == best
    with pytest.raises(ValueError):
        cheapest_flow([2, 2], [3])


def test_large_blocks_get_shards_of_their_own():
    blocks = [(100, 0), (90, 0), (5, 0), (5, 1), (7, 1), (3, 2)]
    capacities = even_capacities(blocks, 4)
    assert sorted(capacities) == [10, 10, 90, 100] and capacities[0] == 100
    sizes = [0] * 4
    for (size, _), shard in zip(blocks, place_blocks(blocks, capacities)):
        sizes[shard] += size
    assert sorted(sizes)[2:] == [90, 100] and min(sizes) >= 8


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_documents(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows, shards = resharded_documents(spark, folder).collect(), {}
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id]))
        shards.setdefault(r.shard, []).append(r)
    assert sorted(shards) == list(range(40))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes, largest = [sum(r["size"] for r in s) for s in shards.values()], max(r["size"] for r in rows)
    assert max(sizes) <= max(largest, 1.01 * sum(sizes) / 40) + 100


def test_only_changed_shards_are_written(spark, scratch):
    """Shard 2 is emptied into shard 1, and shard 0 stays; rows without a shard come first."""
    rows = [(i, "x" * 84, i % 4, "mine") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, number string").withColumn("slot", F.lit("old"))
    docs = docs.withColumn("shard", F.when(F.col("shard") > 0, F.col("shard")))
    found = reshard(docs, F.col("shard"), f"{scratch}/new", 4, [10_000, 20_000, 0, 10_000]).cache()
    assert {(r.shard, r["count"]) for r in found.groupBy("shard").count().collect()} == {(0, 100), (1, 200), (3, 100)}
    assert found.filter("number = 'mine'").count() == 400 and found.filter("shard IN (0, 3)").join(docs.filter("doc_id % 4 IN (1, 2)"), "doc_id").count() == 0
    assert {f for f in os.listdir(f"{scratch}/new") if f.startswith("shard")} == {"shard=1"}
    assert found.select("shard", "slot").distinct().count() == 400


def test_new_shards_take_rows_and_others_stay(spark, scratch):
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('x', 84) AS text", "int(id % 2) AS shard")
    found = reshard(docs, F.col("shard"), f"{scratch}/more", 4, [20_000, 5_000, 10_000, 10_000])
    assert found.count() == 400 and found.filter("shard = 0").count() == 200 and found.select("shard").distinct().count() == 4


def test_odd_rows(spark, scratch):
    docs = spark.createDataFrame([(1, None), (None, "a"), (None, "a"), (2, "é" * 100_000), (3, "")], "doc_id long, text string")
    found = reshard(docs, F.lit("all"), f"{scratch}/odd", 3)
    assert found.count() == 5 and found.select("shard", "slot").distinct().count() == 5
    assert reshard(docs.limit(0), F.lit("all"), f"{scratch}/none", 3).count() == 0
