"""Exact deduplication with a separate path for very frequent texts.

Texts are compared by SHA-256 digest. The Misra-Gries algorithm
(``DataFrame.freqItems``) names every digest that holds at least ``frequent`` of
all rows, and perhaps a few more. Those candidates - at most ``1 / frequent`` of
them - are counted exactly; their winners are broadcast and settle their copies
where the rows lie. All other digests hold few rows each and are grouped by an
ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ridelake.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: str | Column) -> Column:
    """SHA-256, in lowercase hex, of the text with A-Z lower-cased; NULL counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", frequent: float = 0.001) -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
    ``place`` (hash of key and text).

    Texts are equal when identical after lower-casing A-Z; NULL equals the empty
    text. Of equal texts the row with the largest key stays; a NULL key is
    smaller than any other. Rows that share both text and key are copies of one
    document and get the same answer.
    """
    digests = stored(
        docs.select(
            F.col(key).alias("id"), F.xxhash64(key, text).alias("place"), F.unhex(text_digest(text)).alias("digest")
        )
    )
    candidates = digests.freqItems(["digest"], frequent)
    listed = candidates.select(F.explode("digest_freqItems").alias("digest")).distinct()

    group = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
    # At most 1 / frequent rows of about 60 bytes.
    winners = digests.join(F.broadcast(listed), "digest", "left_semi").groupBy("digest").agg(*group)
    marked = digests.join(F.broadcast(winners), "digest", "left")
    settled = marked.where(F.col("group_size").isNotNull())
    rest = digests.join(F.broadcast(listed), "digest", "left_anti")
    settled_rest = rest.join(rest.groupBy("digest").agg(*group), "digest")
    return settled.unionByName(settled_rest).select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "place",
    )
