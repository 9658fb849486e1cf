"""Shuffling a corpus into shards in two passes, as an external shuffle.

The first pass scatters the records over buckets that fit in memory, by seeded
hashes of their keys. The second loads each bucket, puts it in random order with
a Fisher-Yates shuffle and hands it on with every record's place in its shard.
No step sorts or holds more than one bucket.

A record's shard is the one with the highest hash of key and shard number
(rendezvous hashing). It depends on the key and the number of shards only, and
with one more shard, records move into the new shard and nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F


def shard_of(key: str | Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, of a key among ``shards`` shards."""
    key = F.col(key) if isinstance(key, str) else key
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(n), key).alias("hash"), F.lit(n).alias("shard")) for n in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def shuffle_into_shards(
    docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text", bucket_bytes: int = 32 << 20, seed: int = 0
) -> DataFrame:
    """Whole records as struct ``row`` in random order, with ``shard`` and gapless ``slot`` from 0.

    Buckets hold about ``bucket_bytes`` bytes of text. A NULL key is a key like
    any other. Repeated rows fall into the same shard, each with a slot of its
    own. Reruns give the same places.
    """
    total = docs.select(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    buckets = max(1, round(total / shards / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), key), F.lit(buckets)).cast("int")
    placed = {"shard": shard_of(key, shards, seed), "bucket": bucket}

    by_shard = Window.partitionBy("shard").orderBy("bucket")
    offsets = (
        docs.select(*[column.alias(name) for name, column in placed.items()])
        .groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", (F.sum("count").over(by_shard) - F.col("count")).alias("first"))
    )
    records = docs.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in placed.items()],
        F.xxhash64(F.lit(seed), key, text).alias("tie"),
    ).join(offsets, ["shard", "bucket"])

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(batches)
        shard, number = bucket["shard"][0].as_py(), bucket["bucket"][0].as_py()
        # Rows arrive in any order; a rerun must begin from the same one.
        order = np.argsort(bucket["tie"].to_numpy(), kind="stable")
        np.random.default_rng([seed, shard, number]).shuffle(order)
        slots = pa.array(np.arange(len(order)) + bucket["first"][0].as_py())
        moved = bucket.select(["row", "shard"]).take(pa.array(order)).append_column("slot", slots)
        yield from moved.to_batches(max_chunksize=1000)

    schema = records.select("row", "shard").schema.add("slot", "long")
    return records.groupBy("shard", "bucket").applyInArrow(shuffle, schema)


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write shuffled records as Parquet, one folder per shard, in slot order."""
    shuffled.select("row.*", "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
