"""Mixing, sharding, scoring, encoding and filtering on small made-up rows with odd ones."""

import datetime as dt
import io
import math
import os
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidyledger.llm import interpolation, jobs, mixing, pieces, slots, surrogates, toxicity, url_lists
from tidyledger.session import shared_dir


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_reach_their_weights(spark):
    rows = docs(spark, [(i, "word " * (i % 7), "big" if i % 10 else None) for i in range(4000)] + [(None, None, "gone")])
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(rows, weights)
    sizes = {r["source"]: r["size"] for r in mixing.source_sizes(mixed).collect()}
    assert set(sizes) == {"big", None} and sizes["big"] / sizes[None] == pytest.approx(1, abs=0.15)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(rows, weights).collect())
    assert mixing.mix_sources(docs(spark, [])).count() == 0


@pytest.mark.parametrize("rate", [0.3, 4.0, 900.0])
def test_steps_are_the_poisson_distribution(spark, rate):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate))).first()[0]
    k = int(rate)
    assert steps[k] == pytest.approx(math.fsum(math.exp(-rate + i * math.log(rate) - math.lgamma(i + 1)) for i in range(k + 1)), rel=1e-9)
    assert steps[-1] == pytest.approx(1, abs=1e-9)


def test_shards_are_even_and_growth_moves_few_slots(spark, tmp_path):
    rows = docs(spark, [(i, "x" * (i % 50), "s") for i in range(3000)] + [(None, None, None)] * 2)
    records = rows.select("doc_id", slots.record_size().alias("size"), slots.slot_of(slots=256).alias("virtual_slot"))
    sizes = slots.slot_sizes(records, 256)
    first = slots.store_map(slots.place_slots(sizes, 4), str(tmp_path), 1)
    placed = slots.shard_records(records, first).collect()
    for shard in range(4):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    loads = Counter()
    for r in placed:
        loads[r.shard] += r["size"]
    assert len(placed) == 3002 and max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())
    second = {r.virtual_slot: r.shard for r in slots.rebalance(sizes, 5, str(tmp_path), 1).collect()}
    moved = [s for r in first.collect() if (s := second[r.virtual_slot]) != r.shard]
    assert 30 < len(moved) < 90 and moved.count(4) > 0.8 * len(moved)


def test_language_model_equals_plain_counts_and_is_proper(spark, monkeypatch):
    learned = []
    learn = interpolation.learn_weights
    monkeypatch.setattr(interpolation, "learn_weights", lambda *given: learned.append(learn(*given)) or learned[-1])
    texts = ["a b a b c", "A b", "", None, "b c d", "new words here", "a b a b c"] * 3
    df = docs(spark, [(i, t, None) for i, t in enumerate(texts)])
    rows = interpolation.score_texts(df, F.col("doc_id") % 7 != 5, block_bytes=20).collect()
    split = [(t or "").lower().split() + [None] for t in texts]
    train = [t for i, t in enumerate(split) if i % 7 != 5]
    seen, follows = Counter(w for t in train for w in t), Counter(p for t in train for p in zip([None, *t], t, strict=False))
    total, types, weights = sum(seen.values()), len(seen), learned[0]

    def chance(before, word):
        after, alone, equal = weights[seen[before].bit_length()]
        return after * (follows[before, word] / seen[before] if seen[before] else 0) + alone * seen[word] / total + equal / (types + 1)

    for r in rows:
        words = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words))
        assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip([None, *words], words, strict=False)))
    # After any context, all known words and one unknown have total probability one.
    for before in [*seen, "never seen"]:
        assert sum(chance(before, w) for w in [*seen, "unknown"]) == pytest.approx(1)
    assert len(rows) == len(texts) and interpolation.score_texts(docs(spark, []), F.lit(True)).count() == 0


def test_buckets_without_evidence_follow_their_neighbours():
    weights = interpolation.settle(np.tile([[0.5, 0.3, 0.2]], (interpolation.BUCKETS, 1)) * 1.0, [3])
    assert weights[0].tolist() == pytest.approx([0, 0.6, 0.4]) and weights[9].tolist() == pytest.approx([0.5, 0.3, 0.2])


def test_pieces_equal_the_sentencepiece_library_and_decode_back(spark):
    texts = ["", " ", "  a ", "Hello  world\n\tx", "aaaaaaaa ababab", "漢字 한국어 😀", "internationalisation", "word " * 20000, None, "é" * 300]
    model = jobs.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    coded = pieces.encode_texts(docs(spark, [(i, t, None) for i, t in enumerate(texts)]), model)
    for r in pieces.decode_texts(coded, model).collect():
        assert r.decoded == r.text == texts[r.doc_id]
        assert r.piece_ids == (None if r.text is None else library.encode(r.text))
    assert pieces.encode_texts(docs(spark, []), model).count() == 0


def small_model(kind):
    """A model of a few made-up words with user-defined pieces that overlap, hold gaps or occur within words."""
    out = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(["the banana sat on the mat", "hello world", "see sepia"] * 50), model_writer=out, model_type=kind, vocab_size=50,
        hard_vocab_limit=False, normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2,
        user_defined_symbols=["<sep>", "<s", "an", "▁▁", "t o", "7"])
    return out.getvalue()


def test_user_defined_pieces_stay_whole():
    model = small_model("bpe")
    library, texts = sentencepiece.SentencePieceProcessor(model_proto=model), [
        "hello<sep>world", "<sep>", "<sep><sep> <s<sep>", "", "banana 77the", "  sat on   mat  ", "sat ont o", "<se p>", "<s", "ep> hello"]
    coder = pieces.PieceModel.parse(model)
    for _ in range(2):
        ids, counts = coder.encode(texts)
        assert [i.tolist() for i in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t) for t in texts]
        coder.forget()
    with pytest.raises(ValueError, match="user-defined"):
        pieces.PieceModel.parse(small_model("unigram"))


def test_toxic_documents_of_the_held_out_fold_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = jobs.read(spark, folder, "labels").select("doc_id", "toxic")
    rows = jobs.toxic_documents(spark, folder).filter("held_out").join(labels.dropna(), "doc_id").collect()
    hits = sum(r.predicted == r.toxic == 1 for r in rows)
    assert hits > 0.75 * sum(r.toxic for r in rows) and hits > 0.95 * sum(r.predicted for r in rows)
    assert any("idiot" in s.sentence for r in rows for s in r.offending)


def test_toxicity_of_odd_texts(spark):
    df = docs(spark, [(1, None, None), (2, "", None), (3, "...", None), (None, "bad", None), (4, "bad", None)])
    model = toxicity.train(df, spark.createDataFrame([(4, None), (9, 1)], "doc_id long, toxic int"))
    assert [r.score < 0.5 for r in toxicity.score_documents(df, model).collect()] == [True] * 5
    assert toxicity.drop_toxic(df, model).count() == 5


def test_each_row_is_judged_by_its_own_text(spark):
    """One made-up insult decides; a null id or an id shared with a clean text changes nothing."""
    rows = [(i, f"plain words here. {'awful insult.' if i % 2 else 'all fine.'}", "s") for i in range(40)]
    model = toxicity.train(docs(spark, rows), spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int"))
    odd = docs(spark, [(None, "awful insult.", "a"), (7, "awful insult.", "b"), (7, "all fine.", "c"), (8, None, None)])
    assert {r.source for r in toxicity.drop_toxic(odd, model).collect()} == {"c", None}


def test_surrogates_keep_identity_format_and_distinctness(spark):
    texts = [  # made-up persons and numbers
        "Mr. John Smith, john@acme.org, +1 (017) 555-7713. Smith again.", "JOHN@acme.org or 4111 1111 1111 1111 at 10.1.2.3", None, "",
        "nothing here 2024-01-05", *[f"Ms Ann{'abcdefghijklmnopqrst'[i]} Lee" for i in range(20)]]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(docs(spark, [(i, t, None) for i, t in enumerate(texts)]), b"secret").collect()}
    assert [out[i].text for i in (2, 3, 4)] == texts[2:5] and out[0].n_replaced == 5
    mapped = {}
    for i, t in enumerate(texts):
        for (_, _, a), (_, _, b) in zip(surrogates.find_entities(t or ""), surrogates.find_entities(out[i].text or ""), strict=True):
            assert mapped.setdefault(a, b) == b and a[0] == b[0]
    assert len(set(mapped.values())) == len(mapped) and not set(mapped) & set(mapped.values())


# Made-up persons and numbers.
ENTITIES = ["42.lee@acme.org", "190.137.223.204", "10.1.2.3", "4111 1111 1111 1111", "4111111111111111", "3782 822463 10005",
            "+1 (826) 555-4081", "+49 30 12345678", "(826) 555-4081", "826-555-4082", "Mr Smith", "Mrs Anna Lee",
            "020 7946 0958", "123-45-6789", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "fe80::1ff:fe23:4567:890a", "Jane Doe", "Dr. Ann Lee"]


@pytest.mark.parametrize("first", ENTITIES)
@pytest.mark.parametrize("second", ENTITIES)
def test_neighbouring_entities_are_told_apart(first, second):
    alone = [e for part in (first, second) for _, _, e in surrogates.find_entities(part)]
    assert len(alone) >= 2 and all(surrogates.find_entities(part) for part in (first, second))
    assert [e for _, _, e in surrogates.find_entities(f"{first} {second}")] == alone


@pytest.mark.parametrize("text", ["12 4111111111111111", "4111 1111 1111 1111 123", "7 4111 1111 1111 1111 12/27"])
def test_short_numbers_beside_a_card_do_not_hide_it(text):
    assert [e for _, _, e in surrogates.find_entities(text)] == [("card", "4111111111111111")]


def test_later_mentions_of_titled_names_are_found():
    """Made-up persons; Andrea is a woman first and a man later."""
    text = "Mrs Anna Schmidt came. Anna and Schmidt-Lee left; ANNA SCHMIDT, anna. Ms Andrea Ray, Andrea. Mr Andrea Schmidt-Lee, Andrea."
    assert [(text[start:end], kind) for start, end, (kind, _) in surrogates.find_entities(text)] == [
        ("Anna", "given f"), ("Schmidt", "family"), ("Anna", "given f"), ("Schmidt-Lee", "family"), ("ANNA", "given f"), ("SCHMIDT", "family"),
        ("Andrea", "given f"), ("Ray", "family"), ("Andrea", "given f"), ("Andrea", "given m"), ("Schmidt-Lee", "family"), ("Andrea", "given m")]


def test_times_slices_and_plain_words_are_no_entities():
    assert surrogates.find_entities("At 12:30:45 on 2024-01-05, x[1::2] and std::add; Smith and John agreed. AB12 3456 7890 1234 567") == []


def test_personal_data_is_not_written_to_the_shared_folder(spark):
    """Made-up persons and numbers; many women, so that some draw a surrogate twice."""
    folder = Path(urlparse(shared_dir(spark)).path)
    before = set(folder.rglob("part-*"))
    texts = ["Mrs Xandriella Quorvath, xq77@quorvath.org, 4111 1111 1111 1111, GB82 WEST 1234 5698 7654 32",
             *[f"Ms Zyl{a}{b} Quorvath" for a in "abcdefghijklmnop" for b in "abcdefghijklmnopqrst"]]
    out = surrogates.replace_personal_data(docs(spark, [(i, t, None) for i, t in enumerate(texts)]), b"secret")
    names = [r.text.split()[1] for r in out.collect()]
    assert len(set(names)) == len(texts) and all(n.isalpha() and n.istitle() for n in names)
    stored = b"".join(f.read_bytes() for f in set(folder.rglob("part-*")) - before).lower()
    assert surrogates.digest(("family", "quorvath"), b"secret").encode() in stored
    assert not [v for v in (b"quorvath", b"xandriella", b"zyl", b"xq77", b"411111", b"west1234") if v in stored]


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    day = dt.datetime(2024, 1, 1)
    at = [day + dt.timedelta(days=i) for i in range(10)]
    entries = spark.createDataFrame([("l", "bad.com", at[2], True), ("l", "bad.com", at[5], False), ("l", "ok.org/x", at[0], True), ("l", None, at[0], True)],
                                    "list string, pattern string, at timestamp, listed boolean")
    urls = ["http://www.Bad.com:80/a?q", "https://ok.org/x/y#z", "ok.org/xy", None, "", "notbad.com"]
    captures = spark.createDataFrame([(i, u, t) for i, u in enumerate(urls) for t in [*at, None]], "page_id long, url string, fetched_at timestamp")
    judged = url_lists.judge_captures(captures, entries).collect()
    assert len(judged) == len(urls) * 11
    assert {(r.page_id, at.index(r.fetched_at)) for r in judged if r.blocked} == {(0, 2), (0, 3), (0, 4)} | {(1, i) for i in range(10)}
