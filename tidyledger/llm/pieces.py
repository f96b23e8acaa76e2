"""SentencePiece encoding and decoding with a batched Viterbi search.

Texts are cut before each run of word gaps, which no piece crosses, and every distinct word of a
batch is segmented once.  Words of equal length advance together, one character at a time:
the hashes of all substrings that end there are looked up among the sorted hashes of the
pieces, and the best predecessor of each word is kept as a backpointer.

Unigram models take the path with the greatest sum of piece scores.  BPE models define the
result by merges instead of a sum; there a piece may follow another only if the merges would
leave the border between the two standing, and exactly one path passes that test.

Supported are models that leave the text as it is: without a normaliser table, with extra white space
kept and spaces escaped.  BPE models may have user-defined pieces, at which texts are cut before the
search; unigram models may not, as they weigh such pieces against others.  Other models are refused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tidyledger.llm.tokens import mix

GAP = "▁"
BASE = np.uint64(0xD6E8FEB86659FD93)
NO_RANK = np.int64(1) << 40
BATCH_CHARS = 1 << 21
ROWS_AT_ONCE = 1024
WORDS_AT_ONCE = 1 << 15
# Bytes of segmented words that a Python worker remembers before it starts afresh; this bounds memory, not results.
KNOWN_BYTES = 1 << 26


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


def bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


@dataclass
class PieceModel:
    """A piece vocabulary in arrays; about a megabyte for 32,000 pieces."""

    bpe: bool
    prefix: bool
    unknown: int
    byte_ids: np.ndarray       # id of each byte's piece, or empty
    text: np.ndarray           # bytes of all pieces as decoded, one after another
    text_at: np.ndarray        # where each id's bytes start
    keys: np.ndarray           # sorted hashes of the searchable pieces; ids ... right follow this order
    ids: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray          # order of merging; -1 for single characters
    left: np.ndarray           # the two pieces whose merge makes this one
    right: np.ndarray
    usable: np.ndarray
    likely: np.ndarray         # whether any key starts with these 20 bits
    fixed: dict[str, int]      # ids of the user-defined pieces, which are cut out of the text before the search

    # Words segmented so far: sorted hashes, and where each word's ids lie.
    known: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    known_at: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    known_count: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    known_ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))

    @staticmethod
    def parse(serialized: bytes) -> PieceModel:
        proto = model_format.ModelProto()
        proto.ParseFromString(serialized)
        norm = proto.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        kinds = proto.SentencePiece
        found = [(i, p.piece, p.score) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL]
        fixed = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.USER_DEFINED}
        shown = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else
                 b"" if p.type == kinds.CONTROL else
                 b" \xe2\x81\x87 " if p.type == kinds.UNKNOWN else p.piece.replace(GAP, " ").encode() for p in proto.pieces]
        keys = np.array([hash_of(code_points(p)) for _, p, _ in found], np.uint64)
        order = np.argsort(keys)
        ids, scores = np.array([f[0] for f in found])[order], np.array([f[2] for f in found])[order]
        lengths = np.array([len(f[1]) for f in found])[order]
        ranks = np.where(lengths == 1, -1, np.unique(-scores, return_inverse=True)[1])
        none, likely = np.full(len(ids), -1), np.zeros(1 << 20, bool)
        likely[keys >> np.uint64(44)] = True
        bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        if fixed and not bpe:
            raise ValueError("user-defined pieces are supported in BPE models only")
        model = PieceModel(
            bpe=bpe, prefix=norm.add_dummy_prefix,
            unknown=proto.trainer_spec.unk_id, byte_ids=np.array([i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]),
            text=np.frombuffer(b"".join(shown), np.uint8), text_at=bounds(np.array([len(s) for s in shown])), keys=keys[order],
            ids=ids, scores=scores, lengths=lengths, ranks=ranks, left=none, right=none.copy(), usable=lengths == 1, likely=likely, fixed=fixed)
        model.forget()
        if model.bpe:
            model._find_merges([found[i][1] for i in order])
        else:
            model.usable = np.ones(len(ids), bool)
        return model

    def _find_merges(self, names: list[str]) -> None:
        """Fill ``left`` and ``right``, from short pieces to long ones."""
        for length in range(2, int(self.lengths.max()) + 1):
            which = np.flatnonzero(self.lengths == length)
            if not len(which):
                continue
            chars = np.stack([code_points(names[i]) for i in which])
            for cut in range(1, length):
                a, b = self.find(hash_rows(chars[:, :cut])), self.find(hash_rows(chars[:, cut:]))
                rows = np.flatnonzero((a >= 0) & (b >= 0) & ~self.usable[which])
                rows = rows[self.usable[a[rows]] & self.usable[b[rows]]]
                rows = rows[self.border_stands(a[rows], b[rows], 2 * self.ranks[which[rows]])]
                self.left[which[rows]], self.right[which[rows]], self.usable[which[rows]] = a[rows], b[rows], True

    def forget(self) -> None:
        """Know only the user-defined pieces, each of which is a word of its own."""
        hashes = np.array([(code_points(p) * POWERS[1:len(p) + 1]).sum(dtype=np.uint64) for p in self.fixed], np.uint64)
        order = np.argsort(mix(hashes))
        self.known, self.known_ids = mix(hashes)[order], np.array(list(self.fixed.values()), np.int32)[order]
        self.known_at, self.known_count = np.arange(len(order)), np.ones(len(order), np.int64)

    def cut_fixed(self, marked: list[str], text_at: np.ndarray, start: np.ndarray) -> None:
        """Let a word start before and after each user-defined piece and none within; the longest piece goes first."""
        pattern = re.compile("|".join(map(re.escape, sorted(self.fixed, key=len, reverse=True))))
        for text, at in zip(marked, text_at.tolist(), strict=False):
            for m in pattern.finditer(text):
                start[at + m.start() + 1:at + m.end()] = False
                start[at + m.start()] = True
                if m.end() < len(text):
                    start[at + m.end()] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in ``keys``, or -1."""
        out = np.full(len(hashes), -1)
        rows = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        some = hashes[rows]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        out[rows] = np.where(self.keys[at] == some, at, -1)
        return out

    def border_stands(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the characters of pieces a and b leaves exactly these two.

        The merges are undone from the last to the first.  At each stage the two pieces at the
        border must not merge before the merge undone last (the leftmost of equal ones goes first).
        """
        out, rows = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), 2 * NO_RANK) if limit is None else limit
        known = (a >= 0) & (b >= 0)
        a, b, limit, rows = a[known], b[known], limit[known], rows[known]
        while len(rows):
            both = self.find(self.keys[a] * POWERS[self.lengths[b]] + self.keys[b])
            merged = np.where(both >= 0, 2 * self.ranks[both], 2 * NO_RANK) < limit
            out[rows[merged]] = False
            go = ~merged & ((self.ranks[a] >= 0) | (self.ranks[b] >= 0))
            a, b, rows = a[go], b[go], rows[go]
            undo_b = self.ranks[b] >= self.ranks[a]
            limit = np.where(undo_b, 2 * self.ranks[b] + 1, 2 * self.ranks[a])
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return out

    def segment(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length (a row of ``chars`` each): their ids one word after
        another, and the number of ids per word."""
        count, size = chars.shape
        best = np.full((size + 1, count), -np.inf)
        best[0] = 0
        back, last = np.ones((size + 1, count), np.int32), np.full((size + 1, count), -1)
        longest = int(self.lengths.max())
        for end in range(1, size + 1):
            hashes = np.zeros(count, np.uint64)
            for length in range(1, min(end, longest) + 1):
                hashes += chars[:, end - length] * POWERS[length - 1]
                piece, before = self.find(hashes), last[end - length]
                rows = np.flatnonzero((piece >= 0) & self.usable[piece])
                score = best[end - length, rows] + (0 if self.bpe else self.scores[piece[rows]])
                better = score > best[end, rows]
                rows, score = rows[better], score[better]
                if self.bpe and length < end:
                    stands = self.border_stands(before[rows], piece[rows])
                    rows, score = rows[stands], score[stands]
                best[end, rows], back[end, rows], last[end, rows] = score, length, piece[rows]
                if length == 1:  # a character without a piece stands for itself
                    alone = np.flatnonzero(piece < 0)
                    best[end, alone] = best[end - 1, alone] + (0 if self.bpe else self.scores.min() - 10)
        at, steps = np.full(count, size), []
        word = np.arange(count)
        while (at > 0).any():
            piece = last[at, word]
            steps.append(np.where(at == 0, -1, np.where(piece >= 0, self.ids[piece], -2 - chars[word, at - 1].astype(np.int64))))
            at = np.where(at > 0, at - back[at, word], 0)
        out = np.stack(steps[::-1], axis=1)
        return out[out != -1], (out != -1).sum(axis=1)

    def spell(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece (ids below -1) as byte pieces or the unknown piece."""
        odd = np.flatnonzero(ids < -1)
        if not len(odd):
            return ids, counts
        spelt = [self.byte_ids[list(chr(-2 - c).encode("utf-8", "surrogatepass"))] if len(self.byte_ids) else np.array([self.unknown])
                 for c in ids[odd]]
        wide = np.ones(len(ids), np.int64)
        wide[odd] = [len(s) for s in spelt]
        out = np.repeat(ids, wide)
        out[runs(bounds(wide)[odd], wide[odd])] = np.concatenate(spelt)
        return out, np.add.reduceat(wide, bounds(counts)[:-1])

    def _learn(self, chars: np.ndarray, start: np.ndarray, length: np.ndarray, hashes: np.ndarray) -> None:
        """Segment the words at ``start`` and add them to the known ones."""
        ids, counts, at = [self.known_ids], np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        filled = len(self.known_ids)
        by_length = np.argsort(length, kind="stable")
        for same in np.split(by_length, np.flatnonzero(np.diff(length[by_length])) + 1):
            size = int(length[same[0]]) if len(same) else 1
            step = max(1, WORDS_AT_ONCE * 8 // size)
            for some in (same[i:i + step] for i in range(0, len(same), step)):
                found, n = self.spell(*self.segment(chars[start[some][:, None] + np.arange(size)]))
                counts[some], at[some] = n, filled + bounds(n)[:-1]
                filled += len(found)
                ids.append(found.astype(np.int32))
        merged = np.concatenate([self.known, hashes])
        order = np.argsort(merged, kind="stable")
        self.known, self.known_ids = merged[order], np.concatenate(ids)
        self.known_at = np.concatenate([self.known_at, at])[order]
        self.known_count = np.concatenate([self.known_count, counts])[order]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after another, and the number of ids per text."""
        marked = [(GAP if self.prefix and t else "") + t.replace(" ", GAP) for t in texts]
        text_at = bounds(np.array([len(m) for m in marked]))
        chars = code_points("".join(marked))
        if not len(chars):
            return np.empty(0, np.int64), np.zeros(len(texts), np.int64)
        gap = chars == ord(GAP)
        start = gap & ~np.concatenate([[False], gap[:-1]])
        start[text_at[:-1][np.diff(text_at) > 0]] = True
        if self.fixed:
            self.cut_fixed(marked, text_at, start)
        start = np.flatnonzero(start)
        length = np.diff(np.append(start, len(chars)))
        powers = np.cumprod(np.full(int(length.max()), BASE), dtype=np.uint64)
        hashes = mix(np.add.reduceat(chars * powers[runs(np.zeros_like(start), length)], start))
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        if 3 * self.known.nbytes + self.known_ids.nbytes > KNOWN_BYTES:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[place] != distinct
        new |= place == len(self.known)
        self._learn(chars, start[first[new]], length[first[new]], distinct[new])
        place = np.searchsorted(self.known, distinct)
        at, counts = self.known_at[place], self.known_count[place]
        per_text = np.zeros(len(texts), np.int64)
        np.add.at(per_text, np.searchsorted(text_at, start, "right") - 1, counts[word])
        return self.known_ids[runs(at[word], counts[word])], per_text

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of the ids of several texts; bytes that are not UTF-8 become U+FFFD."""
        sizes = np.diff(self.text_at)[ids]
        data = self.text[runs(self.text_at[ids], sizes)].tobytes()
        ends = bounds(sizes)[bounds(counts)].tolist()
        texts = (data[i:j].decode("utf-8", "replace") for i, j in zip(ends[:-1], ends[1:], strict=True))
        return [t[1:] if self.prefix and t[:1] == " " else t for t in texts]


POWERS = np.cumprod(np.append(np.uint64(1), np.full(1 << 10, BASE)), dtype=np.uint64)


def hash_rows(chars: np.ndarray) -> np.ndarray:
    """The hash of each row of characters; that of joined texts is hash(x) * BASE^|y| + hash(y)."""
    return (chars * POWERS[np.arange(chars.shape[1])[::-1]]).sum(axis=1, dtype=np.uint64)


def hash_of(chars: np.ndarray) -> np.uint64:
    return hash_rows(chars[None, :])[0]


def in_batches(texts: list[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _add_columns(docs: DataFrame, source: str, targets: dict[str, str], convert) -> DataFrame:
    """``docs`` with the columns ``targets`` (names and types) that ``convert`` makes from ``source``, some rows at a time."""
    if taken := [t for t in targets if t in docs.columns]:
        raise ValueError(f"docs already has columns {taken}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(first, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*some.columns, *convert(some.column(source))], [*batch.schema.names, *targets])

    schema = docs.withColumns({t: F.lit(None).cast(kind) for t, kind in targets.items()}).schema
    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids", check_col: str | None = None) -> DataFrame:
    """``docs`` with ``ids_col``, the piece ids of each text under the serialized ``model``.

    A null text has null ids and an empty one has none.  With ``check_col`` the ids are decoded at once, and that column
    says whether they give the exact text (true for null).  All other columns stay as they are; an empty table gives an
    empty result.  The model (its size does not depend on the data) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel.parse(model))

    def convert(texts: pa.Array) -> list[pa.Array]:
        ids, counts, same = [np.empty(0, np.int32)], [np.empty(0, np.int64)], []
        for some in in_batches([t or "" for t in texts.to_pylist()]):
            found, n = shared.value.encode(some)
            ids.append(found.astype(np.int32))
            counts.append(n)
            if check_col:
                same += [a == b for a, b in zip(some, shared.value.decode(found, n), strict=True)]
        at = pa.array(bounds(np.concatenate(counts)).astype(np.int32), mask=np.append(texts.is_null().to_numpy(zero_copy_only=False), False))
        lists = pa.ListArray.from_arrays(at, pa.array(np.concatenate(ids)))
        return [lists, pa.array(same, pa.bool_())] if check_col else [lists]

    return _add_columns(docs, text_col, {ids_col: "array<int>"} | ({check_col: "boolean"} if check_col else {}), convert)


def decode_texts(rows: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``rows`` with ``text_col``, the text that each row's piece ids stand for; null for null ids."""
    shared = rows.sparkSession.sparkContext.broadcast(PieceModel.parse(model))

    def convert(lists: pa.Array) -> list[pa.Array]:
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return [pa.array(shared.value.decode(ids, counts), pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))]

    return _add_columns(rows, ids_col, {text_col: "string"}, convert)
