"""Date parsing from an explicit, ordered list of formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape check per pattern, so that a format never accepts a string it only half matches.
FORMAT_SHAPES = {
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "yyyy-MM-dd": r"^\d{4}-\d{1,2}-\d{1,2}$",
}


def parse_date(c: Column | str, formats: list[str]) -> Column:
    """First format that parses wins; impossible dates such as 31/02 give null."""
    col = F.col(c) if isinstance(c, str) else c
    tries = []
    for fmt in formats:
        parsed = F.try_to_date(col, fmt)
        shape = FORMAT_SHAPES.get(fmt)
        if shape:
            parsed = F.when(col.rlike(shape), parsed)
        tries.append(parsed)
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def quarter_label(d: Column) -> Column:
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))
