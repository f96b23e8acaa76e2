"""Duplicate operators against brute force on small made-up texts with odd rows."""

import hashlib
import re

import numpy as np
import pytest

from tidyledger.llm import embeddings, polyhash, simhash
from tidyledger.llm.linking import connected_components, join_groups

TEXTS = [None, "", " ", "a  b\tc", "a b c", "A b c", "one two three four five six seven", "one two three four five six seven",
         "x" * 5000, "x" * 4999 + "y", "tail\n", "tail ", "long " * 3000, "long " * 3000 + "end"]


def docs(spark, texts=TEXTS):
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a b c", None, None)] if texts else [], "doc_id long, text string, code string, node double")


def components(ids, near):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("broadcast", [0, polyhash.SHARED_PRINTS])
@pytest.mark.parametrize("primes", [polyhash.PRIMES, ((3, 2), (5, 2))])
def test_exact_duplicates_equal_grouping_by_text(spark, monkeypatch, primes, broadcast):
    """Tiny moduli make different texts share a fingerprint; the comparison must part them."""
    monkeypatch.setattr(polyhash, "SHARED_PRINTS", broadcast)
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    groups["a b c"].append(None)
    want = {(i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r)[:5] for r in polyhash.exact_duplicates(docs(spark), primes=primes).collect()} == want
    kept = polyhash.drop_exact_duplicates(docs(spark))
    assert kept.columns == docs(spark).columns
    assert {r.doc_id for r in kept.collect()} == {g[0] for g in groups.values()} | {None}


def test_fingerprints_compose():
    data = np.frombuffer(bytes(range(256)) * 5, np.uint8)
    for prime, base in polyhash.PRIMES:
        whole = polyhash.fingerprints(data, np.array([0, len(data)]), prime, base)[0]
        assert whole == polyhash.fingerprints(data, np.array([0, len(data)]), prime, base, chunk_bytes=7)[0]
        value = 0
        for b in data.tolist():
            value = (value * base + b + 1) % prime
        assert whole == value


def test_simhash_equals_all_pairs(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(50)]
    base = [" ".join(rng.choice(words, 80)) for _ in range(15)]
    texts = [*TEXTS, *base, *[b + " more" for b in base], *[b.replace("w1", "w2", 1) for b in base]]
    found = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    codes = {i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(texts)}
    near = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 4]
    assert near and {i: r.component_id for i, r in found.items() if i is not None} == components(codes, near)
    assert all(found[i].fingerprint == f"{c:016x}" for i, c in codes.items()) and found[None].component_id is None


@pytest.mark.parametrize("drop", [polyhash.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_an_id_with_two_texts_loses_only_the_copy(spark, drop):
    rows = [(1, "one two three four five"), (2, "one two three four five"), (2, "other words that stand alone here"), (None, "one two three four five")]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {rows[0], rows[2], rows[3]}


def test_bit_planes_find_all_close_pairs_of_a_crowded_bucket():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2**63, 700, dtype=np.uint64)
    codes[350:] = codes[:350] ^ (np.uint64(1) << rng.integers(0, 64, 350).astype(np.uint64))
    buckets = np.sort(rng.integers(0, 2, 700))
    got = {(int(i), int(j)) for a, b in simhash.close_pairs(codes, buckets, 4) for i, j in zip(a, b, strict=True)}
    assert got == {(i, j) for i in range(700) for j in range(i + 1, 700)
                   if buckets[i] == buckets[j] and int(codes[i] ^ codes[j]).bit_count() <= 4}


@pytest.mark.parametrize("piece_rows", [5, 2048])
def test_embedding_links_equal_all_pairs(spark, monkeypatch, piece_rows):
    """With small pieces every bucket is crowded and gets split."""
    monkeypatch.setattr(embeddings.split_buckets, "__defaults__", (piece_rows,))
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(6, 32))
    vectors = [(c + rng.normal(size=32) * 0.08).tolist() for c in centre for _ in range(12)]
    vectors += [vectors[0]] * 4 + [[x * 3 for x in vectors[1]]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None)]
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = [(a, b) for a in range(len(x)) for b in range(a + 1, len(x)) if a % 2 == b % 2 and x[a] @ x[b] >= 0.98]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicates(df).collect()}
    assert len(near) > 50 and {i: r.component_id for i, r in found.items()} == components([r[0] for r in rows], near)
    assert all(r.n_links == sum(i in pair for pair in near) and r.kept == (r.component_id == i) for i, r in found.items())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_of_hot_groups_meet_their_group_once(spark, how):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate([7] * 50 + [1, 2, None, 3, 3])], "k long, i long")
    groups = spark.createDataFrame([(7, "hot"), (1, "one"), (3, "three"), (9, "none")], "k long, name string")
    joined = join_groups(rows, groups, ["k"], [7, 9], how)
    assert sorted(map(str, joined.collect())) == sorted(map(str, rows.join(groups, "k", how).collect()))


def test_components_of_a_star_with_many_rays(spark):
    edges = spark.createDataFrame([(i, 0) for i in range(1, 3000)] + [(2999, 3000), (4001, 4000)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 3001)} | {(4001, 4000)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_empty_tables(spark):
    empty = docs(spark, [])
    assert polyhash.exact_duplicates(empty).count() == simhash.near_duplicates(empty).count() == 0
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
