"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last one returns token ids. ``run`` writes every stage's
result as Parquet and hands it to the next, so a run that is cut short loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelake.llm.exact_dedup import exact_duplicates
from ridelake.llm.language_id import BYTE_BITS, UNKNOWN, identify_language, learn_languages
from ridelake.llm.minhash_dedup import near_duplicates
from ridelake.llm.piece_lattice import PieceTable, encode_and_decode
from ridelake.llm.source_mixing import mix_sources, mixed_documents
from ridelake.llm.storage import kept_documents, written


#: Rows sent to a Python worker at a time, and their size: they hold whole texts, some of them very long.
BATCH_ROWS, BATCH_BYTES = 1000, 4 << 20


def _limit_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the labelled languages.

    Texts without letters go, and those that no language's model shortens. If no
    document is labelled, every text with letters stays.
    """
    _limit_batches(spark)
    trees = learn_languages(docs)
    found = identify_language(docs, trees)
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("bits_per_byte") < BYTE_BITS)).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return kept_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    _limit_batches(spark)
    return kept_documents(docs, near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for, in random order."""
    return mixed_documents(mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``ids`` (token ids), ``n_pieces`` and ``round_trip`` (whether the ids decode to the text)."""
    _limit_batches(spark)
    return encode_and_decode(docs, PieceTable.load())


STAGES = [
    ("language id", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
