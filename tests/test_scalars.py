"""Statistics on every row, and texts without outer white space."""

import re

from pyspark.sql import functions as F

from tidyledger.functions.text import strip_ws, title_case
from tidyledger.operators.scalars import with_scalars


def test_statistics_are_computed_once_for_all_their_columns(spark, capsys):
    rows = spark.range(9)
    with_scalars(rows, rows.agg(F.count_distinct("id").alias("n"), F.sum("id").alias("total"), F.max("id").alias("most"))).explain()
    assert len(set(re.findall(r"Subquery subquery#(\d+)", capsys.readouterr().out))) == 1


def test_white_space_and_capitals(spark):
    texts = [" \t Sin_informacion  \n", "ENTREGADO", "", " ", "a b", "élan vital"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_ws("t"), title_case(strip_ws("t"))).collect()
    assert [tuple(r) for r in rows] == [("Sin_informacion", "Sin_Informacion"), ("ENTREGADO", "Entregado"), ("", ""), ("", ""),
                                        ("a b", "A B"), ("élan vital", "Élan Vital")]


def test_white_space_on_one_side_only(spark):
    texts = ["a\u00a0", "\u3000a", "a\t", "\x85a b", "a", "é ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_ws("t")).collect()
    assert [r[0] for r in rows] == ["a", "a", "a", "a b", "a", "é", None]
