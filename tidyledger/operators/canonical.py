"""Map raw labels to canonical ones through a synonym table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.text import norm_key, strip_ws, title_case

# A synonym table above this many rows is joined without a broadcast hint.
BROADCAST_ROWS = 100_000


def synonym_lookup(label_map: DataFrame, domain: str, invalid_domain: str | None = None) -> DataFrame:
    """Rows (variant, canonical, invalid) for one domain of a label map.

    ``label_map`` has columns domain, variant (trimmed lower-case raw form) and
    canonical.  Variants of ``invalid_domain`` mark values that are not valid labels.
    """
    domains = [domain] + ([invalid_domain] if invalid_domain else [])
    lm = label_map.filter(F.col("domain").isin(domains))
    return lm.groupBy("variant").agg(
        F.max(F.when(F.col("domain") == domain, F.col("canonical"))).alias("canonical"),
        F.coalesce(F.max(F.col("domain") == F.lit(invalid_domain)), F.lit(False)).alias("invalid")
        if invalid_domain else F.lit(False).alias("invalid"),
    )


def lookup_join(df: DataFrame, key: Column, lookup: DataFrame, prefix: str) -> DataFrame:
    """Left-join ``lookup`` on ``key``; adds ``{prefix}_canonical`` and ``{prefix}_invalid``."""
    lk = lookup.select(
        F.col("variant").alias(f"{prefix}_variant"),
        F.col("canonical").alias(f"{prefix}_canonical"),
        F.col("invalid").alias(f"{prefix}_invalid"),
    )
    if _is_small(lookup):
        lk = F.broadcast(lk)
    return df.join(lk, key == F.col(f"{prefix}_variant"), "left").drop(f"{prefix}_variant")


def canonicalize(df: DataFrame, column: str, lookup: DataFrame, fallback: str = "title",
                 constant: str | None = None, flag: str | None = None,
                 null_label: str | None = None) -> DataFrame:
    """Replace ``column`` by its canonical label.

    The trimmed, lower-cased value is looked up.  A known variant gives its canonical
    label; an invalid variant gives null (and sets ``flag`` when given); any other value
    falls back to ``title`` (title case of the trimmed value), ``keep`` (the trimmed
    value in its own case) or ``constant``.  Nulls stay null unless ``null_label``.
    """
    raw = F.col(column)
    prefix = f"_lk_{column}"
    joined = lookup_join(df, norm_key(raw), lookup, prefix)
    canon = F.col(f"{prefix}_canonical")
    invalid = F.coalesce(F.col(f"{prefix}_invalid"), F.lit(False))
    if fallback == "title":
        other = title_case(norm_key(raw))
    elif fallback == "keep":
        other = strip_ws(raw)
    elif fallback == "constant":
        other = F.lit(constant)
    else:
        raise ValueError(f"unknown fallback {fallback!r}")
    null_value = F.lit(null_label) if null_label is not None else F.lit(None).cast("string")
    value = (F.when(raw.isNull(), null_value)
             .when(invalid, F.lit(None).cast("string"))
             .when(canon.isNotNull(), canon)
             .otherwise(other))
    out = joined.withColumns({column: value, **({flag: invalid & raw.isNotNull()} if flag else {})})
    return out.drop(f"{prefix}_canonical", f"{prefix}_invalid")


def _is_small(df: DataFrame) -> bool:
    return df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
