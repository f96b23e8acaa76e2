"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a word mixes three estimates: its relative frequency after the word before
it, its relative frequency overall, and an equal share for every word type.  How far each is trusted
depends on how often the context was seen, so contexts are put in buckets by frequency (powers of
two) and each bucket has its own weights.  The weights are learned by expectation-maximisation on
counts held out for it: a tenth of the training texts is deleted from the counts and explained by
the rest.

Texts are hashed into blocks of bounded size.  A block sends its distinct words and word pairs,
packed into sorted arrays, to the shards that own their part of the hash range; a shard adds up all
blocks' counts and answers each block in the order it asked.  So the model is never in one
place, and it may grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.tokens import mix, slices, whole_text, word_hashes, words
from tidyledger.operators.sizing import materialize

END = np.uint64(0x5BD1E9955BD1E995)  # stands for the end of a text, and for the context of its first word
BLOCK_BYTES = 1 << 24
HELD_OUT_PART = 10
BUCKETS = 64
ROUNDS = 20
ASK = "shard long, block long, pairs boolean, deleted boolean, keys binary, counts binary"
ANSWER = "block long, shard long, pairs boolean, totals binary, deleted binary, types long, tokens long, deleted_tokens long"


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes each that hold the largest."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def unpack(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // max(count, 1) or 1}").astype(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as gaps, equal bytes of all gaps together, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()
    return np.cumsum(gaps, dtype=np.uint64)


def tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each text followed by END, and the number of tokens per text."""
    found, counts = [], []
    for data, offsets in slices(texts):
        start, end = words(data, offsets)
        per_text = np.diff(np.searchsorted(start, offsets))
        out = np.full(len(start) + len(per_text), END)
        out[np.arange(len(start)) + np.repeat(np.arange(len(per_text)), per_text)] = word_hashes(data, start, end)
        found.append(out)
        counts.append(per_text + 1)
    return np.concatenate(found), np.concatenate(counts)


def word_pairs(stream: np.ndarray) -> np.ndarray:
    """The hash of each token together with the one before it."""
    return mix(np.concatenate([[END], stream[:-1]]) * np.uint64(3) + stream)


def ask(shards: int):
    """A block's distinct words and pairs with their training counts, cut by shard."""
    def run(table: pa.Table) -> pa.Table:
        stream, per_text = tokens(table.column("text"))
        learned = np.repeat(table.column("train").to_numpy(), per_text)
        block, deleted = table.column("block")[0].as_py(), table.column("deleted")[0].as_py()
        rows = []
        for pairs, hashes in ((False, stream), (True, word_pairs(stream))):
            keys, place = np.unique(hashes, return_inverse=True)
            counts = np.bincount(place, learned, len(keys)).astype(np.int64)
            owner = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(owner)) + 1
            for k, c, o in zip(np.split(keys, cuts), np.split(counts, cuts), owner[np.append(0, cuts)], strict=True):
                rows.append((int(o), block, pairs, deleted, pack_keys(k), pack(c)))
        return pa.table(dict(zip(["shard", "block", "pairs", "deleted", "keys", "counts"], map(list, zip(*rows, strict=True)), strict=True)))
    return run


def answer(table: pa.Table) -> pa.Table:
    """A shard's total and deleted counts for every block that asked, in the block's order, and one
    row (block -1) with the shard's word types and tokens."""
    rows = []
    for pairs in (False, True):
        asked = [r for r in table.to_pylist() if r["pairs"] == pairs]
        if not asked:
            continue
        keys = [unpack_keys(r["keys"]) for r in asked]
        counts = np.concatenate([unpack(r["counts"], len(k)) for r, k in zip(asked, keys, strict=True)])
        gone = np.repeat([r["deleted"] for r in asked], [len(k) for k in keys])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total, deleted = (np.bincount(place, w, len(distinct)).astype(np.int64) for w in (counts, counts * gone))
        for r, at in zip(asked, np.split(place, np.cumsum([len(k) for k in keys])[:-1]), strict=True):
            rows.append((r["block"], r["shard"], pairs, pack(total[at]), pack(deleted[at]), 0, 0, 0))
        if not pairs:
            rows.append((-1, asked[0]["shard"], pairs, b"", b"", int((total > 0).sum()), int(total.sum()), int(deleted.sum())))
    names = ["block", "shard", "pairs", "totals", "deleted", "types", "tokens", "deleted_tokens"]
    return pa.table(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))


def counts_of(texts: pa.Table, answers: pa.Table) -> tuple[np.ndarray, ...]:
    """Tokens per text, and for every token the total and deleted counts of its word, of the word
    before it and of the pair."""
    stream, per_text = tokens(texts.column("text"))
    rows, out = sorted(answers.to_pylist(), key=lambda r: r["shard"]), [per_text]
    for pairs, hashes in ((False, stream), (True, word_pairs(stream))):
        keys, place = np.unique(hashes, return_inverse=True)
        mine = [r for r in rows if r["pairs"] == pairs]
        owner = (keys >> np.uint64(32)) * np.uint64(texts.column("shards")[0].as_py()) >> np.uint64(32)
        sizes = np.diff(np.append(np.flatnonzero(np.diff(owner, prepend=owner[:1] + np.uint64(1))), len(keys)))
        for column in ("totals", "deleted"):
            counts = np.concatenate([unpack(r[column], n) for r, n in zip(mine, sizes, strict=True)])[place]
            out.append(counts)
            if not pairs:  # every token but a text's last is the context of the next; END is that of the first
                first = np.concatenate([[np.flatnonzero(stream == END)[0]], np.arange(len(stream) - 1)])
                out.append(counts[first])
    return tuple(out)


def share(count: np.ndarray, whole: np.ndarray | float) -> np.ndarray:
    return np.divide(count, whole, out=np.zeros(len(count)), where=np.asarray(whole) > 0)


def bucket_of(context_count: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the whole part of the count's binary logarithm."""
    return np.frexp(context_count.astype(np.float64))[1]


def evidence(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """How often the deleted texts show each combination of counts in the remaining ones."""
    _, word, context, word_gone, context_gone, pair, pair_gone = counts_of(texts, answers)
    seen, times = np.unique(np.stack([context - context_gone, pair - pair_gone, word - word_gone]), axis=1, return_counts=True)
    return pa.table({"bucket": bucket_of(seen[0]).astype(np.int32), "after": share(seen[1], seen[0]),
                     "word": seen[2].astype(np.int64), "times": times.astype(np.int64)})


def settle(weights: np.ndarray, learned: list[int]) -> np.ndarray:
    """Weights for all buckets from those of the ``learned`` ones: others take the weights of the nearest, and the
    first bucket, where no word has followed the context yet, trusts only the other two estimates."""
    nearest = [min(learned, key=lambda k: abs(k - bucket)) for bucket in range(BUCKETS)] if learned else range(BUCKETS)
    out = weights[list(nearest)].copy()
    out[0, 0] = 0
    return out / out.sum(axis=1, keepdims=True)


def learn_weights(rows: DataFrame, types: int, tokens_left: int, rounds: int = ROUNDS) -> np.ndarray:
    """The weights of the three estimates in each bucket of context frequency, by expectation-
    maximisation.  Without any evidence all estimates count alike."""
    weights = settle(np.full((BUCKETS, 3), 1 / 3), [])
    for _ in range(rounds):
        after, word, equal = (F.get(F.lit(weights[:, k].tolist()), F.col("bucket")) * p for k, p in enumerate(
            (F.col("after"), F.col("word") / F.lit(float(max(tokens_left, 1))), F.lit(1 / (types + 1)))))
        whole = after + word + equal
        sums = rows.groupBy("bucket").agg(*[F.sum(F.col("times") * p / whole) for p in (after, word, equal)]).collect()
        found = np.full((BUCKETS, 3), 1 / 3)
        for bucket, *expected in sums:  # one row per bucket; a third of an observation each keeps weights positive
            found[bucket] = (np.array(expected) + 1 / 3) / (sum(expected) + 1)
        before, weights = weights, settle(found, [r.bucket for r in sums])
        if np.abs(weights - before).max() < 1e-4:
            break
    return weights


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies alone) and
    ``score`` (log10 probability under the interpolated model).

    The model learns from the rows where ``train`` is true.  Words are runs of anything but white space,
    A-Z read as a-z; the end of a text counts as a token, so null and empty texts have one.  Without
    training rows every token is equally unknown.  Repeated rows are scored alike; an empty table gives
    an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    spread = F.xxhash64("id", "text")
    deleted = F.col("train") & (F.pmod(F.xxhash64(F.lit(1), spread), F.lit(HELD_OUT_PART)) == 0)
    # Deleted texts have blocks of their own, numbered after the others.
    rows = (rows.withColumn("deleted", deleted).withColumn("shards", F.lit(blocks))
            .withColumn("block", F.when(F.col("deleted"), blocks + F.pmod(spread, F.lit(1 + blocks // HELD_OUT_PART)))
                        .otherwise(F.pmod(spread, F.lit(blocks)))))

    answers = materialize(rows.select("block", "text", "train", "deleted").groupBy("block").applyInArrow(ask(blocks), ASK)
                          .groupBy("shard").applyInArrow(answer, ANSWER))
    types, count, gone = (v or 0 for v in answers.filter("block = -1").agg(F.sum("types"), F.sum("tokens"), F.sum("deleted_tokens")).first())
    answers = answers.select("block", "shard", "pairs", "totals", "deleted").filter("block >= 0")
    asked = rows.select("block", "text", "shards").filter("deleted").groupBy("block")
    weights = learn_weights(materialize(asked.cogroup(answers.filter(F.col("block") >= blocks).groupBy("block")).applyInArrow(
        evidence, "bucket int, after double, word long, times long")), types, count - gone)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        per_text, word, context, _, _, pair, _ = counts_of(texts, answers)
        trust = weights[bucket_of(context)]
        chance = trust[:, 0] * share(pair, context) + trust[:, 1] * share(word, float(count)) + trust[:, 2] / (types + 1)
        first = np.cumsum(per_text) - per_text
        base = np.log10((word + 0.5) / (count + 0.5 * (types + 1)))
        return pa.table({"id": texts.column("id"), "n_tokens": per_text.astype(np.int64),
                         "n_known": np.add.reduceat((word > 0).astype(np.int64), first), "train_tokens": np.full(len(first), count, np.int64),
                         "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(np.log10(chance), first)})

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.select("block", "id", "text", "shards").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(score, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id_col))
