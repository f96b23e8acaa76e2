"""Small hand-made inputs.  The rows are made up for the tests; the label map holds the
business vocabulary the recipes expect."""

from pyspark.sql import types as T

from tidyledger.sources.feeds import FEEDBACK_FEED, LABEL_MAP, SALES_FEED, STOCK_FEED

LABELS = [
    ("city", "bog", "Bogota"), ("city", "bogota", "Bogota"), ("city", "bogotá", "Bogota"),
    ("city", "med", "Medellin"), ("city", "medellin", "Medellin"), ("city", "medellín", "Medellin"),
    ("city", "cali", "Cali"), ("city", "barranquilla", "Barranquilla"), ("city", "bucaramanga", "Bucaramanga"),
    ("city_invalid", "ventas_web", None), ("city_invalid", "ventas web", None), ("city_invalid", "web", None),
    ("city_invalid", "online", None), ("city_invalid", "app", None),
    ("category", "smartphones", "Smartphones"), ("category", "smart-phone", "Smartphones"),
    ("category", "laptop", "Laptops"), ("category", "laptops", "Laptops"), ("category", "tablets", "Tablets"),
    ("category", "accesorios", "Accesorios"), ("category", "monitores", "Monitores"),
    ("category_invalid", "???", None),
    ("warehouse", "norte", "Norte"), ("warehouse", "sur", "Sur"), ("warehouse", "occidente", "Occidente"),
    ("recommends", "si", "Si"), ("recommends", "sí", "Si"), ("recommends", "no", "No"),
    ("recommends", "maybe", "Talvez"), ("recommends", "tal vez", "Talvez"),
    ("comment_placeholder", "n/a", None), ("comment_placeholder", "na", None),
    ("comment_placeholder", "---", None), ("comment_placeholder", "-", None), ("comment_placeholder", "", None),
]

POS = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
SALES_RAW = T.StructType(list(SALES_FEED.fields) + POS)
STOCK_RAW = T.StructType(list(STOCK_FEED.fields) + POS)
FEEDBACK_RAW = T.StructType(list(FEEDBACK_FEED.fields) + POS)


def label_map(spark):
    return spark.createDataFrame(LABELS, LABEL_MAP)


def sales_rows(spark, rows):
    """Rows given as dicts of the fields that matter; the rest take plain defaults."""
    base = {"sku": "PROD-1", "sale_date": "1/2/2025", "quantity": 1, "unit_price": 10.0,
            "shipping_cost": 1.0, "delivery_days": 5, "ship_status": "Entregado", "city": "Cali",
            "channel": "Online", "file_name": "f.csv"}
    out = []
    for i, r in enumerate(rows):
        row = {**base, "txn_id": f"TRX-{i}", "line_no": i + 2, **r}
        out.append(tuple(row[f.name] for f in SALES_RAW.fields))
    return spark.createDataFrame(out, SALES_RAW)


def stock_rows(spark, rows):
    base = {"category": "Tablets", "stock": 10.0, "unit_cost": 5.0, "reorder_point": 10, "lead_time": "5",
            "warehouse": "Norte", "last_review": "2025-01-01", "file_name": "s.csv"}
    out = []
    for i, r in enumerate(rows):
        row = {**base, "sku": f"PROD-{i}", "line_no": i + 2, **r}
        out.append(tuple(row[f.name] for f in STOCK_RAW.fields))
    return spark.createDataFrame(out, STOCK_RAW)


def feedback_rows(spark, rows):
    base = {"txn_id": "TRX-0", "product_rating": 4, "logistics_rating": 4, "nps": 10.0, "customer_age": 30,
            "recommends": "Si", "ticket_open": "No", "comment_text": "ok", "file_name": "b.csv"}
    out = []
    for i, r in enumerate(rows):
        row = {**base, "feedback_id": f"FB-{i}", "line_no": i + 2, **r}
        out.append(tuple(row[f.name] for f in FEEDBACK_RAW.fields))
    return spark.createDataFrame(out, FEEDBACK_RAW)
