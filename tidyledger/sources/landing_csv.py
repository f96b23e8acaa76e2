"""Parse raw CSV lines of sales exports into typed rows.

Input is one row per physical line (file_name, line_no, raw bytes).  The whole job is
column expressions plus one per-file aggregate, so files of any number and size are
parsed in parallel; no file is read on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.sources.feeds import SALES_FEED, spread

HEADER = [f.name for f in SALES_FEED.fields]
# Exact field values read as missing.
NULL_TOKENS = ["", "N/A", "NA", "n/a", "null", "NULL", "nan", "NaN", "None"]
# Stand in for a comma inside quotes, and for the mark itself where a line holds it.
QUOTED_COMMA, PLAIN_MARK = "\x01,", "\x01."
INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_FIELDS = ["quantity", "delivery_days"]
NUMBER_FIELDS = ["unit_price", "shipping_cost"]

ROW_SCHEMA = T.StructType(list(SALES_FEED.fields) + [
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())])


@dataclass
class Ingested:
    """Typed rows and quarantined lines; ``unkeyed`` lists the rows without a transaction id like quarantined lines."""

    rows: DataFrame
    quarantine: DataFrame
    unkeyed: DataFrame


def file_encodings(lines: DataFrame) -> DataFrame:
    """Per file: UTF-8 when every line is valid UTF-8 (else Latin-1), and whether
    line 1 is the expected header.  One row per file, combined on the map side."""
    latin1 = F.decode(F.col("raw"), "ISO-8859-1")
    first = F.regexp_replace(latin1, r"^\u00EF\u00BB\u00BF|\r$", "")
    return lines.groupBy("file_name").agg(
        F.bool_and(F.is_valid_utf8(F.col("raw").cast("string"))).alias("utf8"),
        F.bool_or((F.col("line_no") == 1) & (first == ",".join(HEADER))).alias("has_header"))


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Lines as text in their file's encoding, without byte-order mark or carriage return."""
    enc = file_encodings(lines)
    text = F.when(F.col("utf8"), F.decode(F.col("raw"), "UTF-8")).otherwise(F.decode(F.col("raw"), "ISO-8859-1"))
    mark = F.when(F.col("utf8"), F.lit("\uFEFF")).otherwise(F.lit("\u00EF\u00BB\u00BF"))
    text = F.when((F.col("line_no") == 1) & F.startswith(text, mark), F.substr(text, F.length(mark) + 1)).otherwise(text)
    text = F.regexp_replace(text, "\r$", "")
    return lines.join(enc, "file_name").select("file_name", "line_no", "has_header", text.alias("line"))


def split_fields(line: Column) -> Column:
    """The fields of a CSV line, without their double quotes.

    Pieces between quotes alternate between outside and inside, so each is visited once
    however many quotes a line has; after an unpaired last quote all is inside.
    """
    pieces = F.split(F.replace(line, F.lit("\x01"), F.lit(PLAIN_MARK)), '"', -1)
    marked = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(","), F.lit(QUOTED_COMMA))).otherwise(p))
    fields = F.split(F.array_join(marked, ""), "(?<!\x01),", -1)
    return F.transform(fields, lambda f: F.replace(F.replace(f, F.lit(QUOTED_COMMA), F.lit(",")), F.lit(PLAIN_MARK), F.lit("\x01")))


def _clean_field(unquoted: Column) -> Column:
    """A null token becomes null."""
    return F.when(unquoted.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(unquoted)


def parse_lines(lines: DataFrame, store=None) -> Ingested:
    """Typed rows for well-formed data lines, and quarantined lines with a reason.

    With a ``store`` the parsed lines are written once and both outputs read them.
    Blank lines are skipped.  A line is quarantined when its file lacks the header,
    when its field count differs from the header's, or when an integer or numeric
    field does not parse.  Text fields are kept verbatim, sentinels included.
    """
    data = decoded_lines(spread(lines)).filter(((F.col("line_no") > 1) | ~F.col("has_header")) & (F.col("line") != ""))
    # The fields come out of a generator, so later filters on them cannot be rewritten
    # into copies of the split expression: each line is split exactly once.
    parsed = F.struct(F.transform(split_fields(F.col("line")), _clean_field).alias("_fields"))
    split = data.select("file_name", "line_no", "line", "has_header", F.inline(F.array(parsed)))
    fields = split.select("file_name", "line_no", "line", "has_header", F.size("_fields").alias("_n"),
                          *[F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(HEADER)])
    checks = [(~F.col("has_header"), "missing_header"), (F.col("_n") != len(HEADER), "field_count")]
    checks += [(F.col(c).isNotNull() & ~F.col(c).rlike(INTEGER), f"bad_{c}") for c in INTEGER_FIELDS]
    checks += [(F.col(c).isNotNull() & ~F.col(c).rlike(NUMBER), f"bad_{c}") for c in NUMBER_FIELDS]
    reason = None
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    typed = {c: F.col(c).try_cast(f.dataType) for f in SALES_FEED.fields for c in [f.name]
             if c in INTEGER_FIELDS + NUMBER_FIELDS}
    overflow = F.lit(False)
    for c in INTEGER_FIELDS + NUMBER_FIELDS:
        overflow = overflow | (F.col(c).isNotNull() & typed[c].isNull())
    reason = reason.when(overflow, F.lit("out_of_range"))
    checked = fields.withColumn("_reason", reason).select(
        *[(typed[f.name] if f.name in typed else F.col(f.name)).cast(f.dataType).alias(f.name)
          for f in SALES_FEED.fields], "file_name", "line_no", "line", "_reason")
    if store is not None:
        checked = store.write("landing/parsed", checked)
    rows = checked.filter(F.col("_reason").isNull()).select(*HEADER, "file_name", "line_no")
    quarantine = checked.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", F.col("_reason").alias("reason"), "line")
    unkeyed = checked.filter(F.col("_reason").isNull() & F.col("txn_id").isNull()).select(
        "file_name", "line_no", F.lit("missing_txn_id").alias("reason"), "line")
    return Ingested(rows, quarantine, unkeyed)
