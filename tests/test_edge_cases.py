"""Hand-computed edge cases for the operators and recipes."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.fixtures import feedback_rows, label_map, sales_rows
from tidyledger.functions import parse_date, title_case
from tidyledger.operators.canonical import canonicalize
from tidyledger.operators.joins import DuplicateKeyError, checked_left_join
from tidyledger.operators.profile import HealthSpec, consistency_profile, health_score, outlier_profile
from tidyledger.plans import labels as L
from tidyledger.plans import questions as B
from tidyledger.plans.feedback import fill_feedback, stage_feedback
from tidyledger.plans.master import feedback_per_sale
from tidyledger.plans.sales import fill_sales, stage_sales


def col(df, name, order="line_no"):
    return [r[0] for r in df.orderBy(order).select(name).collect()]


def test_consistency_collapses_synonyms(spark):
    df = spark.createDataFrame([("BOG",), ("Bogotá",), ("Cali",), ("cali",)], "city string")
    row = consistency_profile(df, synonyms={"city": L.city_lookup(label_map(spark))}).collect()[0]
    assert (row.distinct_values, row.collapsed, row.inconsistency_pct) == (4, 2, 50.0)


def test_outlier_fences_and_zero_iqr(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0), (100.0, 100.0)], "a double, b double")
    rows = outlier_profile(df).collect()
    assert [r.column_name for r in rows] == ["a"]
    r = rows[0]
    assert (r.lower_fence, r.upper_fence, r.outliers, r.outlier_pct) == (-1.0, 7.0, 1, 20.0)


def test_health_score_of_empty_table_fails(spark):
    df = spark.createDataFrame([], "a string, b double")
    with pytest.raises(Exception):
        health_score(df, HealthSpec()).collect()


def test_dates_day_first_then_iso(spark):
    df = spark.createDataFrame([("01/02/2025",), ("2025-02-01",), ("31/02/2025",), ("1/2/25",)], "s string")
    got = [r[0] for r in df.select(parse_date(F.col("s"), ["d/M/yyyy", "yyyy-MM-dd"])).collect()]
    assert got == [datetime.date(2025, 2, 1), datetime.date(2025, 2, 1), None, None]


def test_title_case_splits_on_non_letters(spark):
    df = spark.createDataFrame([("sin_informacion",), (" en camino",), ("RETRASADO",)], "s string")
    assert [r[0] for r in df.select(title_case("s")).collect()] == ["Sin_Informacion", " En Camino", "Retrasado"]


def test_city_canonical_invalid_and_title(spark):
    df = spark.createDataFrame([(1, "BOG"), (2, "santa marta"), (3, "Ventas_Web"), (4, None)], "i int, city string")
    out = canonicalize(df, "city", L.city_lookup(label_map(spark)), fallback="title", flag="bad").orderBy("i")
    assert [(r.city, r.bad) for r in out.collect()] == [
        ("Bogota", False), ("Santa Marta", False), (None, True), (None, False)]


def test_sales_repairs(spark):
    raw = sales_rows(spark, [
        {"quantity": 2, "ship_status": None, "channel": "A", "shipping_cost": 10.0, "city": "Cali", "delivery_days": 2},
        {"quantity": 5, "ship_status": " en camino", "channel": "A", "shipping_cost": None, "city": "Cali",
         "delivery_days": 4},
        {"quantity": -5, "channel": "A", "shipping_cost": None, "city": "Cali", "delivery_days": 999},
        {"quantity": None, "channel": "B", "shipping_cost": 20.0, "city": None, "delivery_days": 20},
        {"channel": "B", "shipping_cost": 30.0, "city": None, "delivery_days": 999},
        {"channel": "C", "shipping_cost": None, "delivery_days": 15},
        {"channel": "C2", "shipping_cost": 10.0, "delivery_days": 16},
    ])
    stage = stage_sales(raw, label_map(spark))
    clean = fill_sales(stage).orderBy("txn_id")
    rows = clean.collect()
    assert [r.quantity for r in rows][:4] == [2.0, 5.0, 1.0, 1.0]
    assert [r.quantity_imputed for r in rows][:4] == [False, False, True, False]
    assert [r.ship_status for r in rows][:2] == ["Sin_Informacion", "En Camino"]
    # channel A fills from its own median; channel C has none and takes the filled column's median
    assert rows[1].shipping_cost == 10.0 and rows[2].shipping_cost == 10.0
    assert rows[5].shipping_cost == 10.0
    assert [r.is_late for r in rows][5:] == [False, True]


def test_quantity_median_of_valid_values(spark):
    raw = sales_rows(spark, [{"quantity": 2}, {"quantity": 5}, {"quantity": -5}, {"quantity": None}])
    rows = fill_sales(stage_sales(raw, label_map(spark))).orderBy("txn_id").collect()
    assert [r.quantity for r in rows] == [2.0, 5.0, 3.5, 3.5]
    assert [r.quantity_imputed for r in rows] == [False, False, True, False]


@pytest.mark.parametrize("mode, expected", [("keep", [2.0, 4.0, 3.0, 20.0, 3.5]),
                                            ("overwrite", [2.0, 4.0, 3.0, 3.0, 3.0])])
def test_delivery_days_null_city(spark, mode, expected):
    raw = sales_rows(spark, [{"city": "Cali", "delivery_days": 2}, {"city": "Cali", "delivery_days": 4},
                             {"city": "Cali", "delivery_days": 999}, {"city": None, "delivery_days": 20},
                             {"city": None, "delivery_days": 999}])
    rows = fill_sales(stage_sales(raw, label_map(spark)), null_group=mode).orderBy("txn_id").collect()
    assert [r.delivery_days for r in rows] == expected


def test_feedback_labels(spark):
    raw = feedback_rows(spark, [
        {"ticket_open": "Sí", "nps": 50.0, "comment_text": " N/A "},
        {"ticket_open": "1", "nps": 0.0, "comment_text": None},
        {"ticket_open": "No", "nps": -0.1, "recommends": "maybe"},
        {"ticket_open": "0", "nps": None, "recommends": None},
        {"ticket_open": None, "recommends": "x", "product_rating": 99, "customer_age": 195},
    ])
    clean = fill_feedback(stage_feedback(raw, label_map(spark))).orderBy("feedback_id").collect()
    assert [r.ticket_open for r in clean] == [True, True, False, False, False]
    assert [r.nps_segment for r in clean] == ["Promotor", "Pasivo", "Detractor", "Detractor", "Pasivo"]
    assert [r.comment_text for r in clean][:2] == ["Sin_Comentario", "Sin_Comentario"]
    assert [r.recommends for r in clean][2:] == ["Talvez", "Sin_Respuesta", "Sin_Respuesta"]
    assert clean[4].product_rating == 4.0 and clean[4].product_rating_imputed
    assert clean[4].customer_age == 30.0 and clean[4].customer_age_imputed


def test_feedback_rollup_per_sale(spark):
    fb = spark.createDataFrame(
        [("T1", 4.0, 4, 4.0, 80.0, True, "Si"), ("T1", 2.0, 2, 2.0, -20.0, False, "No")],
        "txn_id string, product_rating double, logistics_rating bigint, mean_rating double, nps double, "
        "ticket_open boolean, recommends string")
    r = feedback_per_sale(fb).collect()[0]
    assert (r.nps, r.nps_segment, r.ticket_open, r.recommends) == (30.0, "Pasivo", True, "No")


def test_repeated_inventory_key_fails(spark):
    fact = spark.createDataFrame([("A",)], "sku string")
    dim = spark.createDataFrame([("A", 1), ("A", 2)], "sku string, v int")
    with pytest.raises(DuplicateKeyError):
        checked_left_join(fact, dim, ["sku"], "_m")


def _zone_master(spark, rows):
    return spark.createDataFrame(
        [(c, w, d, n, True, d > 15) for c, w, d, n in rows],
        "city string, warehouse string, delivery_days double, nps double, has_feedback boolean, is_late boolean")


def test_zones_without_a_defined_correlation_are_left_out(spark):
    rows = [("A", "W", float(i), float(i)) for i in range(7)]
    rows += [("B", "W", 5.0, float(i)) for i in range(10)]
    rows += [("C", "W", float(i), 3.0) for i in range(10)]
    assert B.zone_correlation(_zone_master(spark, rows)).count() == 0
    assert B.worst_zone_trend(_zone_master(spark, rows)).count() == 0


def test_risk_index_and_report_ranking_can_disagree(spark):
    rows = [("X", 100, True, True)] + [("X", 100, True, False)] * 9 + \
           [("Y", 90, True, True)] * 5 + [("Y", 90, True, False)] * 5
    m = spark.createDataFrame(rows, "warehouse string, review_age_days int, has_feedback boolean, ticket_open boolean")
    idx = B.warehouse_risk_index(m).collect()
    assert idx[0].warehouse == "Y" and idx[0].priority and abs(idx[0].risk_index - 1.4) < 1e-9
    assert B.stalest_warehouse(m).collect()[0].warehouse == "X"
