"""Count the tokens of texts of any length under a byte-level BPE tokenizer.

A tokenizer of this kind cuts a text before every white space that follows something else, whatever
stands around it.  So such a place is a token boundary in every encoding that reaches it, and the tokens on its
two sides do not depend on each other.

A huge text is encoded in chunks that overlap, with the offsets of the tokens.  The overlap is encoded once as
the end of one chunk and once as the beginning of the next; the two are spliced at the first such place where both
start a token.  If the overlap has none, it is widened.  Other texts are cut at these places into
words, each of which is encoded once.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# Words a Python worker remembers before it starts afresh, and the longest of them; this bounds memory, not results.
MOST_KNOWN = 500_000
LONGEST_KNOWN = 64

# Unicode white space; Python's \s also takes four control characters that tokenizers take for symbols.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
WORD = re.compile(f"{SPACE}*{OTHER}+|{SPACE}+")
BOUNDARY = re.compile(f"(?<={OTHER})(?={SPACE})")


def check_supported(definition: str) -> None:
    """Refuse tokenizers whose tokens could depend on what lies beyond a boundary."""
    parts = json.loads(definition)
    cutter = parts.get("pre_tokenizer") or {}
    plain = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter.get("add_prefix_space")
    added = all(not t["lstrip"] and not t["rstrip"] and not t["single_word"] and not re.search(r"\s", t["content"]) for t in parts.get("added_tokens", []))
    if not plain or parts.get("normalizer") or not added:
        raise ValueError("only byte-level tokenizers that neither normalise texts nor add a leading space are supported")


def token_starts(tokenizer: Tokenizer, text: str) -> np.ndarray:
    """Where each token starts, in characters."""
    return np.array([a for a, _ in tokenizer.encode(text, add_special_tokens=False).offsets], np.int64)


def count_in_chunks(starts_of: Callable[[str], np.ndarray], text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, of which no more than a chunk and its overlap is encoded at a time."""
    total, first, wide = 0, 0, overlap
    while first + chunk + wide < len(text):
        cut, stop = first + chunk, first + chunk + wide
        left, right = starts_of(text[first:stop]) + first, starts_of(text[cut:stop]) + cut
        both = np.intersect1d(left, right)
        splice = next((m.start() for m in BOUNDARY.finditer(text, cut, stop) if m.start() > cut and m.start() in both), None)
        if splice is None:
            wide *= 2
            continue
        total += int(np.searchsorted(left, splice))
        first, wide = splice, overlap
    return total + len(starts_of(text[first:]))


class TokenCounter:
    """Token counts of texts; words met before are not encoded again."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark shares out the cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if text and len(text) > CHUNK_CHARS:
            return count_in_chunks(lambda part: token_starts(self.tokenizer, part), text)
        words = WORD.findall(text or "")
        if new := [w for w in set(words) if w not in self.known]:
            if len(self.known) > MOST_KNOWN:
                self.known, new = {}, list(set(words))
            self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        total = sum(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_KNOWN:
                del self.known[word]
        return total


@functools.lru_cache(maxsize=1)
def counter_for(definition: str) -> TokenCounter:
    """The counter of this Python worker; later tasks know the words of earlier ones."""
    return TokenCounter(definition)


def token_count(spark: SparkSession, definition: str, text: Column | str = "text") -> Column:
    """The number of tokens of ``text`` under the tokenizer that the JSON ``definition`` describes.

    It equals what the tokenizers library gives without begin, end or padding tokens; special tokens that a text
    spells out count as one each.  Null and empty texts have none.  The definition, whose size does not depend
    on the data, is broadcast.
    """
    check_supported(definition)
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_for(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
