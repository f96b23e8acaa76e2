"""Toxic documents and their offending sentences, learned from document labels alone.

A document is a bag of sentences, and it is toxic when at least one of them is.  Each sentence
gets a probability from its words; a document's probability is their noisy-or,
1 - (1 - p1)(1 - p2)..., and the word weights are trained so that this matches the labels of whole
documents.  No sentence is ever labelled, yet the sentence scores then point to the offending ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.tokens import LETTERS, mix, slices, whole_text, word_hashes, words

FEATURE_BITS = 20
PREFIXES = (4, 5)
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
OFFENDING = 0.5


def softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def sentence_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of several texts as feature numbers, the number of each feature's sentence, and
    the first byte of each sentence.  A word gives three features, itself and its first 4 and 5
    bytes, so that its inflected forms are known too.  A sentence ends at a full stop, an
    exclamation or question mark, a line end or the end of its text."""
    start, end = words(data, offsets, LETTERS)
    first = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(SENTENCE_END[data]) + 1]))
    first = first[first < len(data)]
    sentence = np.searchsorted(first, start, "right") - 1
    parts = [(word_hashes(data, start, end), sentence)]
    for size in PREFIXES:
        long = end - start > size
        parts.append((word_hashes(data, start[long], start[long] + size) + np.uint64(size), sentence[long]))
    hashes, sentence = (np.concatenate(x) for x in zip(*parts, strict=True))
    return (mix(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), sentence, first


@dataclass
class SentenceModel:
    """A weight per word feature (8 MB) and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[dict]]]:
        """The probability of each text and its offending sentences."""
        feature, sentence, first = sentence_words(data, offsets)
        logits = np.bincount(sentence, self.weights[feature], len(first)) + self.bias
        used = np.bincount(sentence, minlength=len(first)) > 0  # a sentence needs a word
        text = np.searchsorted(offsets, first, "right") - 1
        doubt = np.bincount(text[used], softplus(logits[used]), len(offsets) - 1)
        found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        ends = np.append(first[1:], len(data))
        for i in np.flatnonzero(used & (sigmoid(logits) >= OFFENDING)):
            said = data[first[i]:ends[i]].tobytes().decode("utf-8", "replace").strip()
            found[text[i]].append({"sentence": said, "score": float(sigmoid(logits[i]))})
        return -np.expm1(-doubt), found


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 300, rate: float = 0.1, penalty: float = 3e-5,
        least_texts: int = 5, least_z: float = 3.5) -> SentenceModel:
    """Train on texts with 0/1 labels by gradient descent on the noisy-or likelihood.  Only
    features found in ``least_texts`` texts or more, whose share of toxic texts lies ``least_z``
    standard deviations from that of all texts, get a weight.  Without both labels the share of toxic texts
    is all there is to learn."""
    parts, sentences, before = [], 0, 0
    weights, found, toxic = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    for data, offsets in slices(texts):
        feature, sentence, first = sentence_words(data, offsets)
        text = np.searchsorted(offsets, first, "right") - 1 + before
        holder, held = np.divmod(np.unique(text[sentence] * (1 << FEATURE_BITS) + feature), 1 << FEATURE_BITS)
        np.add.at(found, held, 1)
        np.add.at(toxic, held, labels[holder])
        parts.append((feature.astype(np.int32), (sentence + sentences).astype(np.int32), text))
        sentences, before = sentences + len(first), before + len(offsets) - 1
    if not sentences or labels.min() == labels.max():
        return SentenceModel(weights, 5.0 if len(labels) and labels.min() == 1 else -20.0)
    share = labels.mean()
    z = (toxic - found * share) / np.sqrt(np.maximum(found, 1) * share * (1 - share))
    keep = (found >= least_texts) & (np.abs(z) >= least_z)
    used = np.unique(np.concatenate([np.unique(p[1]) for p in parts]))
    text = np.concatenate([p[2] for p in parts])
    feature, sentence = (np.concatenate([p[i][keep[p[0]]] for p in parts]) for i in (0, 1))
    place = np.full(sentences, -1)
    place[used] = np.arange(len(used))
    text, (names, column) = text[used], np.unique(feature, return_inverse=True)
    row = place[sentence]
    w, bias = np.zeros(len(names)), float(np.log(share * len(labels) / len(used)))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        logits = np.bincount(row, w[column], len(used)) + bias
        doubt = np.maximum(np.bincount(text, softplus(logits), len(labels)), 1e-12)
        slope = np.where(labels == 1, -1 / np.expm1(np.minimum(doubt, 500)), 1.0)
        pull = slope[text] * sigmoid(logits) / len(labels)
        gradient = np.append(np.bincount(column, pull[row], len(w)) + penalty * w, pull.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[names] = w
    return SentenceModel(weights, bias)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> SentenceModel:
    """Fit a model to at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1; null labels are left out, and of several
    labels of a document the greatest counts).  The sample, about 20 MB, is the only data that
    reaches the driver.
    """
    known = labels.groupBy(id_col).agg(F.max(label_col).alias("_label")).filter("_label is not null")
    # Ids are sampled before any text is read; repeated ids cannot pass the bound.
    ids = docs.select(id_col).join(known, id_col).orderBy(F.xxhash64(id_col), id_col).limit(sample_rows).distinct()
    chosen = (docs.select(id_col, whole_text(text_col).alias("_text")).join(F.broadcast(ids), id_col)
              .select("_text", "_label").limit(sample_rows).toArrow())
    return fit(chosen.column("_text"), chosen.column("_label").to_numpy().astype(np.int64))


def score_documents(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``score`` (the probability that it is toxic) and
    ``offending``, its sentences that are more likely toxic than not, with their scores.

    Null and empty texts, and texts without letters, score 0.  Other columns are not read; an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = [np.empty(0)], []
            for data, offsets in slices(batch.column(1)):
                p, offending = shared.value.score(data, offsets)
                scores.append(p)
                found += offending
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores)), pa.array(found, kind)],
                                             [id_col, "score", "offending"])

    rows = docs.select(id_col, whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double, "
                                "offending array<struct<sentence: string, score: double>>")


def drop_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.5, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns stay as they are.  Each row is
    judged by its own text, whatever its id."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).fill_null("")
            scores = [np.empty(0), *(shared.value.score(data, offsets)[0] for data, offsets in slices(texts))]
            yield batch.filter(pa.array(np.concatenate(scores) < threshold))

    return docs.mapInArrow(run, docs.schema)
