"""Corpus jobs over a folder of tables; each takes (spark, folder).

Every job runs its operator over the whole table of ``documents`` or ``embeddings``
and returns one row for each of its rows, with texts reduced to digests and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridelake.llm.centroids import cluster_vectors
from ridelake.llm.exact_dedup import exact_duplicates
from ridelake.llm.fingerprints import fingerprint_edits
from ridelake.llm.language_id import identify_language, learn_languages
from ridelake.llm.license_scan import scan_licenses
from ridelake.llm.lm_scoring import learn_model, score_texts
from ridelake.llm.periodic_runs import periodic_runs
from ridelake.llm.piece_lattice import PieceTable, encode_and_decode
from ridelake.llm.secret_scan import find_secrets
from ridelake.llm.sharding import shard_of, shuffle_into_shards
from ridelake.llm.source_mixing import mix_sources
from ridelake.llm.substring_dedup import remove_repeated_passages


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from 0, by the CRC-32 of its id as text; fold 1 is held out from learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text, learned from the labels of two thirds of the documents."""
    docs = documents(spark, folder)
    trees = learn_languages(docs.where(fold(3) != 1))
    found = identify_language(docs.select("doc_id", "text"), trees, carry=["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score", "bits_per_byte").select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 5, 2, 1 in turn."""
    mixed = mix_sources(documents(spark, folder), carry=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "shards")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every text."""
    return scan_licenses(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, with their likeness."""
    return fingerprint_edits(documents(spark, folder))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every text under a model of four fifths of the documents."""
    docs = documents(spark, folder)
    model = learn_model(docs.where(fold(5) != 1))
    return score_texts(docs, model, learned=fold(5) != 1).select(
        "doc_id",
        (fold(5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a shuffle into eight shards, and its shard if there were nine."""
    text = F.coalesce("row.text", F.lit(""))
    return shuffle_into_shards(documents(spark, folder)).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("row.doc_id", 9).alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal texts stays, for every document."""
    return exact_duplicates(documents(spark, folder)).drop("place")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without passages of 20 words or more that occur earlier, as a digest."""
    cleaned = remove_repeated_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def text_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every text, and whether they decode to the same text."""
    return encode_and_decode(documents(spark, folder), PieceTable.load())


def secrets_in_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of credentials in every text, those of known forms also as a digest."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["known"])
    return find_secrets(documents(spark, folder)).select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, with the cluster's centroid as a digest and the distances within it."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    inertia = centroids.agg(F.sum("inertia")).first()[0]
    of_cluster = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    # As many rows as there are clusters.
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Stretches of words that repeat at once in every text of ``docs``: their number, the longest one,
    and digests of all of them and of the text without repetitions."""
    # The longest first; of equally long ones the first, then the one with the smallest period.
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.get(F.array_sort(order), F.lit(0))["run"]
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[longest[name].alias(name) for name in ("start", "length", "period")],
        F.floor(longest["length"] * 1000 / longest["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
