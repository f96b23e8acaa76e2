"""Tables stored in one folder per month."""

from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tidyledger.plans.store import TableStore


def test_months_are_written_without_sorting(spark, tmp_path, monkeypatch):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    df = spark.range(100).withColumn("month", F.col("id") % 7)
    allowed = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, save=DataFrameWriter.parquet: (
        allowed.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")), save(self, path))[1])
    back = TableStore(spark, str(tmp_path)).write("t", df, partition_by=["month"])
    assert back.groupBy("month").count().count() == 7 and back.count() == 100
    assert int(allowed[0]) >= 7
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_measures_are_written_without_a_dictionary(spark, tmp_path):
    df = spark.range(100).selectExpr("'2024-01' month", "'a' label", "id / 7 measure").coalesce(1)
    TableStore(spark, str(tmp_path)).write("t", df, partition_by=["month"])
    (path,) = tmp_path.rglob("*.parquet")
    label, measure = (ParquetFile(path).metadata.row_group(0).column(i) for i in range(2))
    assert label.has_dictionary_page and not measure.has_dictionary_page
