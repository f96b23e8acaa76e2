"""From raw documents to training sequences: filter, deduplicate, mix and tokenise.

Each stage takes (spark, docs, folder), where ``folder`` holds the input tables, and returns
what it keeps; all but the last return the columns of documents.  Stages run one after
another on written tables, so a lost executor never costs more than one stage.

A table without rows passes every stage.  Null texts count as empty, and rows without an id
are kept by the deduplicating stages, since no other row can stand for them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidyledger.llm import jobs, mixing, pieces, polyhash, simhash, toxicity
from tidyledger.session import join_path, shared_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on ``labels`` holds to be toxic go."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, jobs.read(spark, folder, "labels")), jobs.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text the one with the smallest id stays."""
    return polyhash.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays."""
    return simhash.drop_near_duplicates(docs, shingle_words=jobs.FINGERPRINT_SHINGLE_WORDS, radius=jobs.FINGERPRINT_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeat or go so that sources reach their target weights."""
    return mixing.mix_sources(docs, copy_col=None)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the piece ids of their texts."""
    return pieces.encode_texts(docs, jobs.piece_model())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written to a new folder under
    the session's shared one and read back."""
    docs = jobs.read(spark, folder, "documents")
    out = join_path(shared_dir(spark), "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(out, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
