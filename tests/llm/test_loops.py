"""Periodic runs of words equal a search of every period at every place."""

import random

import numpy as np
import pytest

from tidyledger.llm import jobs, loops


def all_runs(words, powers, least_length):
    found = {}
    for period in range(1, len(words) // powers + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(least_length, powers * period):
                found.setdefault((at, end - at + period), period)  # the smallest period comes first
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [rng.choice("ab" if rng.random() < 0.7 else "abcdeF") for _ in range(rng.randint(1, 9))]
        words += part * rng.randint(1, 8) + part[:rng.randint(0, len(part))]
    return words


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [looping_words(rng) for _ in range(400)] + [["x"] * 5000, ["x"] * 5, ["x"] * 6, ["a", "A"] * 9]
    docs = spark.createDataFrame([(i, "\t " + "  ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    rows = loops.collapse_runs(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = all_runs(texts[r.doc_id], 4, 6)
        assert [tuple(x) for x in r.runs] == expected
        assert r.text == collapsed(texts[r.doc_id], expected)


@pytest.mark.parametrize("powers", [2, 3])
def test_words_may_arrive_one_by_one(powers):
    rng = random.Random(powers)
    for _ in range(100):
        words = looping_words(rng)
        catcher = loops.RunCatcher(powers)
        for word in words:
            catcher.append(np.array([ord(word)], np.uint64))
        assert list(zip(*[a.tolist() for a in catcher.runs()], strict=True)) == all_runs(words, powers, 2)


def test_odd_tables(spark):
    rows = [(None, None, 1), (2, "", 2), (2, " \n", 2), (3, "é é é é é é", 3), (3, "é é é é é é", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = {(r.doc_id, r.text, len(r.runs), r.length) for r in loops.collapse_runs(docs).collect()}
    assert found == {(None, None, 0, 1), (2, "", 0, 2), (3, "é", 1, 3)}
    assert loops.collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="already"):
        loops.collapse_runs(docs, runs_col="length")
    digest = jobs.looping_texts(docs).filter("doc_id = 3").first()
    assert (digest.n_runs, digest.start, digest.length, digest.period, digest.exponent_milli) == (1, 0, 6, 1, 6000)
