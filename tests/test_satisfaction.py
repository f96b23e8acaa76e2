"""Regression, cube, prices, words and late orders on small made-up tables."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidyledger import jobs
from tidyledger.operators.quantiles import uneven_group_medians
from tidyledger.operators.regression import least_squares
from tidyledger.plans import late_risk
from tidyledger.plans.store import TableStore
from tidyledger.plans.catalog import catalog_for
from tidyledger.plans.cube import FIGURES, master_cube, selection_figures
from tidyledger.plans.reports import filter_members, select_members
from tidyledger.plans.satisfaction import complaint_terms


def test_regression_equals_a_plain_solver(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3)) * [1, 1000, 0.01] + [5, 1e6, 0]
    y = x @ [2, -0.003, 40] + rng.normal(size=300)
    df = spark.createDataFrame([(float(b), *map(float, a), 7.0) for a, b in zip(x, y)] + [(None, 1.0, 1.0, 1.0, 7.0)],
                               "y double, a double, b double, c double, fixed double")
    fitted = np.linalg.lstsq(np.c_[np.ones(300), x], y, rcond=None)[0]
    r2 = 1 - ((y - np.c_[np.ones(300), x] @ fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    rows = {r.factor: r for r in least_squares(df, "y", ["a", "b", "c", "fixed"]).collect()}
    for i, name in enumerate("abc"):
        assert rows[name].coefficient == pytest.approx(fitted[i + 1]) and rows[name].r2 == pytest.approx(r2) and rows[name].n == 300
        assert rows[name].effect == pytest.approx(fitted[i + 1] * x[:, i].std(ddof=1))
    assert rows["fixed"].coefficient is None and rows["fixed"].r2 == pytest.approx(r2)

    dependent = df.withColumn("b", 3 * F.col("a") - 1)
    assert {(r.coefficient, r.effect, r.r2) for r in least_squares(dependent, "y", ["a", "b"]).collect()} == {(None, None, None)}
    assert [tuple(r) for r in least_squares(df.limit(0), "y", ["a"]).collect()] == [("a", None, None, 0, None)]
    level = least_squares(df.withColumn("y", F.lit(1.0)), "y", ["a"]).first()
    assert level.coefficient == pytest.approx(0) and level.r2 is None


def test_cube_answers_any_selection(spark, small_dir):
    master = catalog_for(spark, small_dir).master().master
    cube = master_cube(master).cache()
    for chosen in ({}, {"city": ["Cali", "Bogota"]}, {"channel": ["App", "Online"], "warehouse": ["Norte"], "category": ["(Sin dato)", "Tablets"]}, {"city": []}):
        plural = {{"city": "cities", "channel": "channels", "warehouse": "warehouses", "category": "categories"}[k]: v for k, v in chosen.items()}
        rows = select_members(master, **plural)
        found = selection_figures(cube, **chosen).first()
        expected = rows.agg(F.count("*"), F.sum("gross_revenue"), F.sum("revenue_at_risk"), F.sum("margin"), F.count_if("is_late"), F.count_if(F.col("margin") < 0),
                            F.count_if("is_orphan"), F.count_if("has_feedback"), F.count("nps"), F.sum("nps")).first()
        assert [found[c] for c in FIGURES] == [pytest.approx(v or 0, abs=0.01) for v in expected]
    assert master_cube(master.limit(0)).count() == 0
    with pytest.raises(ValueError, match="dimension"):
        selection_figures(cube, town=["Cali"])


def test_selections_leave_other_tables_whole(spark):
    tables = {"sales": spark.createDataFrame([("T1", "App", "Cali"), ("T2", "App", None), ("T3", "Online", "Cali")], "txn_id string, channel string, city string"),
              "inventory": spark.createDataFrame([("P1", "Norte", "Tablets")], "sku string, warehouse string, category string"),
              "feedback": spark.createDataFrame([("F1", "Pasivo"), ("F2", None)], "feedback_id string, nps_segment string")}
    kept = lambda **chosen: [r.record_id for r in filter_members(tables, **chosen).orderBy("record_id").collect()]
    assert kept() == ["F1", "F2", "P1", "T1", "T2", "T3"]
    assert kept(channels=["App"], cities=["Cali"]) == ["F1", "F2", "P1", "T1"]
    assert kept(segments=["Pasivo", "(Sin dato)"], categories=[]) == ["F1", "T1", "T2", "T3"]
    with pytest.raises(ValueError, match="selection"):
        kept(channel=["App"])


def test_reports_take_the_same_selections(spark, small_dir):
    everything = jobs.sales_kpis(spark, small_dir).first()
    assert jobs.sales_kpis(spark, small_dir, warehouses=["Norte"]).first() == everything != jobs.sales_kpis(spark, small_dir, channels=["App"]).first()


def test_crowded_groups_have_the_same_medians(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("key"),
                                  F.when(F.col("id") % 11 > 0, F.pmod(F.xxhash64("id"), F.lit(10_000)) / 7.0).alias("x"))
    rows = [sorted(map(tuple, uneven_group_medians(df, "x", "key", heavy_rows=n).select("key", "median", "rows").collect())) for n in (10 ** 6, 100)]
    assert [(k, n) for k, _, n in rows[0]] == [(k, n) for k, _, n in rows[1]] and len(rows[0]) == 51
    assert [m for _, m, _ in rows[0]] == pytest.approx([m for _, m, _ in rows[1]])


def test_words_count_once_per_comment(spark):
    # Made-up comments.
    comments = [("Detractor", "MALO malo, café Ñandú"), ("Detractor", "malo2tarde 😀"), ("Promotor", "no es malo"), ("Pasivo", "malo"), ("Promotor", "Sin_Comentario")]
    df = spark.createDataFrame(comments, "nps_segment string, comment_text string")
    rows = {r.word: tuple(r)[1:] for r in complaint_terms(df, min_opinions=1).collect()}
    assert rows["malo"] == (2, 1, 1.0, 1.0, 1.0) and rows["café"] == rows["ñandú"] == (1, 0, 0.5, 0.0, None)
    assert set(rows) == {"malo", "café", "ñandú", "tarde", "no", "es"} and complaint_terms(df, min_opinions=4).count() == 0
    assert complaint_terms(df.filter("nps_segment = 'Detractor'"), 1).filter("promoter_share is null and lift is null").count() == 4


def test_late_orders_are_ranked_and_calibrated(spark, tmp_path):
    n = 4000
    orders = spark.range(n).select(
        F.concat(F.lit("T"), "id").alias("txn_id"), F.when(F.col("id") % 5 == 0, "Cali").when(F.col("id") % 5 == 1, None).otherwise("Bogota").alias("city"),
        F.lit("App").alias("channel"), F.lit(None).cast("string").alias("warehouse"), F.lit("Tablets").alias("category"))
    late = (F.col("id") % 5 == 0) & (F.pmod(F.xxhash64("id"), F.lit(10)) < 6)
    stage = spark.range(n).select(F.concat(F.lit("T"), "id").alias("txn_id"), F.date_add(F.lit("2025-01-01"), (F.col("id") / 40).cast("int")).alias("sale_date"),
                                  F.when(F.col("id") % 50 > 0, F.when(late, 20.0).otherwise(3.0)).alias("delivery_days"))
    rows = late_risk.late_delivery_risk(orders, stage, f"{tmp_path}/model").join(orders, "txn_id").collect()
    assert len(rows) == 784 and min(r.sale_date.isoformat() for r in rows) == "2025-03-22"
    mean = lambda some: sum(r.late_probability for r in some) / len(some)
    assert mean([r for r in rows if r.city == "Cali"]) == pytest.approx(0.6, abs=0.08) and mean([r for r in rows if r.city != "Cali"]) < 0.03
    unseen = orders.limit(1).withColumns({"city": F.lit("Nowhere"), "sale_date": F.lit("2026-01-01").cast("date")})
    assert 0 < late_risk.score_orders(PipelineModel.load(f"{tmp_path}/model"), unseen).first().late_probability < 1
    assert late_risk.late_delivery_risk(orders.limit(0), stage, f"{tmp_path}/none").count() == 0


def test_orders_are_joined_once_for_all_steps(spark, tmp_path):
    place = {c: F.lit("x") for c in late_risk.PLACE}
    sales = spark.range(200).select(F.col("id").cast("string").alias("txn_id"), F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") / 2).cast("int")).alias("sale_date"),
                                    F.when(F.col("id") % 3 == 0, 20.0).otherwise(3.0).alias("delivery_days"))
    rows = late_risk.late_delivery_risk(sales.withColumns(place), sales, f"{tmp_path}/model", TableStore(spark, f"{tmp_path}/tables"))
    assert rows.count() == 40 and spark.read.parquet(f"{tmp_path}/tables/models/orders").count() == 200
