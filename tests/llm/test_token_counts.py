"""Token counts equal those of the tokenizers library, whole or in chunks."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from tidyledger.llm import jobs, token_counts

PARTS = ["a", "b ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "é", "漢", "😀", "'s", "12", "!!", "<|endoftext|>", "\r\n", "x" * 30]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_the_library(spark, definition):
    rng, library = random.Random(1), Tokenizer.from_str(definition)
    texts = [None, "", " ", "word " * 40_000, "y" * 70_000, *["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(500)]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.withColumn("n", token_counts.token_count(spark, definition)).collect()
    assert {r.doc_id: r.n for r in rows} == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert docs.limit(0).withColumn("n", token_counts.token_count(spark, definition)).count() == 0


def test_chunks_are_spliced_without_loss(definition):
    rng, library = random.Random(2), Tokenizer.from_str(definition)
    for _ in range(500):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 60)))
        count = token_counts.count_in_chunks(lambda part: token_counts.token_starts(library, part), text, rng.randint(1, 40), rng.randint(1, 9))
        assert count == len(library.encode(text, add_special_tokens=False))


def test_other_tokenizers_are_refused(definition):
    changed = json.loads(definition)
    changed["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="supported"):
        token_counts.check_supported(json.dumps(changed))
