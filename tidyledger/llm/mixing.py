"""Mix document sources to target weights by Poisson replication.

Each source gets a repetition rate: its target size over its present size.  Each document
draws how often it appears from a Poisson distribution with that mean, by inverting the
distribution at a number hashed from the document and a seed.  The draw needs no shuffle or
global state, gives the same copies on every run and retry, and works for rates below one
(some documents go) as well as above (documents repeat).  The copies are then dealt out
in an order that is again hashed, so every output file holds a mix of all sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.tokens import whole_text
from tidyledger.operators.scalars import with_scalars
from tidyledger.operators.sizing import attach_stats

# Sources whose rates may be broadcast; above that they are joined by shuffle.
BROADCAST_SOURCES = 10_000


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``source`` and ``size``: UTF-8 bytes plus one per document.  A null source is one source."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.octet_length(whole_text(text_col)).cast("long") + 1).alias("size"))


def smoothed_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``source`` and ``weight``: each source's size to a power.  At 1 sources keep their
    shares, at 0 all get the same share; between, small sources gain on large ones."""
    return sizes.select("source", F.pow("size", F.lit(float(exponent))).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, total: float | None = None) -> DataFrame:
    """``source`` and ``rate``, the mean number of copies of each document, so that source
    sizes are in proportion to ``weights`` and sum to ``total`` (the present total by default).
    Sources without a positive weight get rate 0."""
    both = sizes.join(weights.select(F.col("source").alias("_source"), F.greatest("weight", F.lit(0.0)).alias("weight")),
                      F.col("source").eqNullSafe(F.col("_source")), "left").fillna(0.0, ["weight"])
    sums = both.agg(F.sum("weight").alias("weights"), F.sum("size").alias("sizes"))
    whole = F.lit(float(total)) if total is not None else F.col("sizes")
    return with_scalars(both, sums).select(
        "source", F.coalesce(F.try_divide(F.col("weight") * whole, F.col("weights") * F.col("size")), F.lit(0.0)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative probabilities of 0, 1, 2, ... copies, until less than 1e-15 is left."""
    most = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    first = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.array_append(state["steps"], total).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), first, add, lambda s: s["steps"]))


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) hashed from ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: float | None = None, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                copy_col: str | None = "copy") -> DataFrame:
    """``docs`` with each document repeated so that sources reach their target weights.

    ``weights`` holds ``source`` and ``weight``; by default sizes are smoothed by
    ``smoothed_weights``.  ``copy_col`` numbers a document's copies from 1; None leaves it
    out.  A null source is a source of its own; a null or empty text has size one; sources
    without a weight disappear.  Rows that repeat one id and text draw the same count.  An
    empty table gives an empty result.
    """
    clash = {c.lower() for c in docs.columns} & {"_rate_of", "_steps", "_copy", "_order"}
    if clash or (copy_col and copy_col in docs.columns):
        raise ValueError(f"docs already has the columns {sorted(clash) or [copy_col]}")
    sizes = source_sizes(docs, source_col, text_col)
    rates = repetition_rates(sizes, smoothed_weights(sizes) if weights is None else weights, total)
    steps = rates.select(F.struct("source").alias("_rate_of"), poisson_steps(F.col("rate")).alias("_steps"))
    drawn = attach_stats(docs.withColumn("_rate_of", F.struct(F.col(source_col).alias("source"))), steps,
                         ["_rate_of"], max_rows=BROADCAST_SOURCES)
    draw = uniform(F.lit(seed), F.col(id_col), F.col(text_col))
    count = F.size(F.filter("_steps", lambda step: step <= draw))
    copies = (drawn.filter(F.col("_steps").isNotNull()).withColumn("_copy", count).filter("_copy > 0")
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copy"))))
              .withColumn("_order", F.xxhash64(F.lit(seed), F.lit("order"), F.col(id_col), F.col(text_col), F.col("_copy"))))
    kept = [F.col(c) for c in docs.columns] + ([F.col("_copy").alias(copy_col)] if copy_col else [])
    return copies.repartition("_order").sortWithinPartitions("_order").select(*kept)
