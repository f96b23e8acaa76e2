"""Per-file quality of the raw sales feed on a hand-built feed with several files."""

from datetime import datetime

from tidyledger.plans.file_quality import sales_quality_by_file

SCHEMA = ("txn_id string, sku string, sale_date string, quantity long, unit_price double, "
          "shipping_cost double, delivery_days long, ship_status string, city string, channel string, "
          "file_name string, line_no long, arrived_at timestamp")


def _row(txn, file, line, qty=1, price=10.0, days=3, city="Bogota", at=1):
    return (txn, "PROD-1", "1/1/2025", qty, price, 5.0, days, "Entregado", city, "Online",
            file, line, datetime(2025, 1, at))


def test_counts_per_file(spark):
    rows = [
        _row("T1", "a.csv", 2), _row("T1", "a.csv", 2),        # one line loaded twice
        _row("T2", "a.csv", 3, qty=-5),                          # sentinel quantity breaks a rule
        _row("T3", "a.csv", 4, city="web", at=9),                # a channel name used as a city
        _row("T2", "b.csv", 2, at=2),                            # re-sends T2, first seen in a.csv
        _row("T4", "b.csv", 3, days=999), _row("T4", "b.csv", 3, days=999),
        _row("T4", "b.csv", 4),                                  # re-sends T4 inside b.csv
        _row("T5", "c.csv", 2),
    ]
    feed = spark.createDataFrame(rows, SCHEMA)
    label_map = spark.createDataFrame([("city_invalid", "web", None), ("city", "bogota", "Bogota")],
                                      "domain string, variant string, canonical string")
    out = {r["file_name"]: r.asDict() for r in sales_quality_by_file(feed, label_map, hot_share=0.2).collect()}
    assert [r for r in out] == ["b.csv", "a.csv", "c.csv"]
    a, b, c = out["a.csv"], out["b.csv"], out["c.csv"]
    assert (a["rows"], a["copies"], a["resent"], a["lines_breaking"]) == (4, 1, 0, 2)
    assert (b["rows"], b["copies"], b["resent"], b["lines_breaking"]) == (4, 1, 2, 1)
    assert (c["rows"], c["copies"], c["resent"], c["lines_breaking"]) == (1, 0, 0, 0)
    assert abs(a["duplicate_pct"] - 25.0) < 1e-9 and abs(b["duplicate_pct"] - 75.0) < 1e-9
    assert abs(a["breaking_pct"] - 200.0 / 3) < 1e-9
    assert a["first_arrival"] == datetime(2025, 1, 1) and a["last_arrival"] == datetime(2025, 1, 9)
