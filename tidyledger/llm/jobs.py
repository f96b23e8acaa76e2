"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.llm import (
    embeddings,
    interpolation,
    loops,
    mixing,
    negatives,
    pieces,
    polyhash,
    simhash,
    slots,
    surrogates,
    token_counts,
    toxicity,
)
from tidyledger.session import join_path, shared_dir

SHARDS = 16
FINGERPRINT_SHINGLE_WORDS = 4
FINGERPRINT_RADIUS = 4
PIECE_MODEL = "piece_bpe_32k.model"
TOXIC_FROM = 0.5
BYTE_TOKENIZER = "byte_bpe_50k.json"
MOST_TOKENS = 512


def fold(id_col: str = "doc_id", folds: int = 5) -> Column:
    """A record's fold, from 0: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated or left out so that source sizes follow the square root of their
    present sizes, in a globally shuffled order; ``copy`` numbers a document's copies."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there, with shards of nearly equal bytes.

    The slot-to-shard map behind it is stored as version 1 under a new folder."""
    docs = read(spark, folder, "documents").select(
        "doc_id", slots.record_size().alias("size"), slots.slot_of().alias("virtual_slot"),
        F.crc32(F.encode(slots.whole_text("text"), "UTF-8")).alias("text_crc32"))
    maps = join_path(shared_dir(spark), "slot-maps", uuid.uuid4().hex)
    slot_map = slots.store_map(slots.place_slots(slots.slot_sizes(docs), SHARDS), maps, version=1)
    return slots.shard_records(docs, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document linked to it."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=FINGERPRINT_SHINGLE_WORDS,
                                   radius=FINGERPRINT_RADIUS)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with its text."""
    return polyhash.exact_duplicates(read(spark, folder, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SentenceModel:
    """A toxicity model trained on labelled documents outside fold 0, which is held out."""
    return toxicity.train(docs.filter(fold() != 0), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and its offending sentences."""
    docs = read(spark, folder, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")


def piece_model(folder: str | None = None) -> bytes:
    """The serialized SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its exact text."""
    encoded = pieces.encode_texts(read(spark, folder, "documents").select("doc_id", "text"), piece_model(), check_col="round_trip")
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "round_trip")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates under the same label and their smallest id."""
    return embeddings.near_duplicates(read(spark, folder, "embeddings"), least_cosine=0.98)


def pseudonymous_documents(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data.  Without a key each run draws a
    fresh one, so that surrogates of different runs cannot be linked."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key or secrets.token_bytes(32))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a bigram model trained on all documents outside fold 1."""
    scored = interpolation.score_texts(read(spark, folder, "documents"), fold() != 1)
    return scored.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def looping_texts(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs of words: their number, the longest one, and digests of all runs and of
    the text without the repetitions."""
    found = loops.collapse_runs(docs.select("doc_id", "text"))
    # The longest run comes first, then the one that starts first, then the one of the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(slots.whole_text("text"), 256).alias("collapsed_sha256"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector; components are whole numbers, and so are scores."""
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")}).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds the length of a training sequence."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), encoding="utf-8") as file:
        count = token_counts.token_count(spark, file.read())
    docs = read(spark, folder, "documents").select("doc_id", F.octet_length(slots.whole_text("text")).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
