"""Keys one typing error apart equal a comparison of all pairs."""

import random

from tidyledger.operators.near_keys import one_error_apart


def one_edit(a, b):
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_all_pairs_are_found_once(spark):
    rng = random.Random(4)
    made = lambda n: ["".join(rng.choices("ab1é😀", k=rng.randint(0, 5))) for _ in range(n)]
    left, right = made(150) + ["", "a"], made(150) + ["", "a"]
    frame = lambda keys, name: spark.createDataFrame([(k,) for k in [*keys, None]], f"{name} string")
    found = [tuple(r) for r in one_error_apart(frame(left, "x"), frame(right, "y"), "x", "y").collect()]
    assert sorted(found) == sorted((a, b) for a in set(left) for b in set(right) if one_edit(a, b))
    assert one_error_apart(frame([], "x"), frame(right, "y"), "x", "y").count() == 0


def test_forms_are_not_sent_to_every_task(spark, capsys):
    keys = spark.range(100).selectExpr("cast(id as string) as x", "cast(id + 50 as string) as y").localCheckpoint()
    one_error_apart(keys, keys, "x", "y").explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
