"""Shards made of fixed virtual slots.

Records are hashed into thousands of slots, and a small slot-to-shard map says where each
slot lives.  The bytes of each slot are summed, slots are placed so that shards hold nearly
equal bytes, and the map is stored under a version number.  To rebalance, or to change the
number of shards, a new version of the map is written that moves as few slots as needed;
records never change their slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyledger.llm.tokens import whole_text
from tidyledger.session import join_path

SLOTS = 4096
# A rebalanced shard may hold this much more than an equal share before slots leave it.
SLACK = 0.001


def slot_of(id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its id, or of its text where the id is null."""
    return F.pmod(F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col)), F.lit(slots)).cast("int")


def record_size(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text (none for null) plus one."""
    return F.octet_length(whole_text(text_col)).cast("long") + 1


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot``, ``bytes``, ``records`` of every slot, empty ones included.
    ``records`` holds ``virtual_slot`` and ``size``."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(sums, "virtual_slot", "left").fillna(0, ["bytes", "records"])


def place_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """``virtual_slot``, ``shard`` and ``bytes``: a map in which shards hold nearly equal bytes.

    Slots are taken from the largest to the smallest.  A slot stays in its ``current`` shard
    while that shard has room for it, and otherwise goes to the shard with least.  The slots
    number a few thousand whatever the data size, so the placement is one fold over them.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    if current is None:
        known = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        known = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
    rows = F.sort_array(F.collect_list(F.struct(F.col("bytes"), F.col("virtual_slot"), F.col("shard"))), asc=False)
    packed = known.agg(rows.alias("slots"), (F.sum("bytes") / shards * (1 + SLACK)).alias("room"))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.expr("cast(array() as array<struct<virtual_slot: int, shard: int, bytes: bigint>>)").alias("placed"))

    def put(state: Column, slot: Column) -> Column:
        loads = state["loads"]
        home = F.when(slot["shard"] < shards, slot["shard"])
        stays = F.coalesce(F.get(loads, home) + slot["bytes"] <= F.col("room"), F.lit(False))
        to = F.when(stays, home).otherwise(F.array_position(loads, F.array_min(loads)).cast("int") - 1)
        return F.struct(
            F.transform(loads, lambda load, i: load + F.when(i == to, slot["bytes"]).otherwise(0)).alias("loads"),
            F.array_append(state["placed"], F.struct(slot["virtual_slot"].alias("virtual_slot"), to.alias("shard"),
                                                     slot["bytes"].alias("bytes"))).alias("placed"))

    return packed.select(F.inline(F.aggregate("slots", start, put, lambda s: s["placed"])))


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of the map under ``folder`` and return it as stored.  Versions are
    never overwritten."""
    path = join_path(folder, f"version={version}")
    slot_map.coalesce(1).write.mode("errorifexists").parquet(path)
    return read_map(slot_map.sparkSession, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int, bytes long").parquet(join_path(folder, f"version={version}"))


def rebalance(sizes: DataFrame, shards: int, folder: str, version: int) -> DataFrame:
    """Store version ``version + 1`` of the map, edited for new slot sizes or shard count."""
    return store_map(place_slots(sizes, shards, read_map(sizes.sparkSession, folder, version)), folder, version + 1)


def shard_records(records: DataFrame, slot_map: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``records`` (with ``virtual_slot``) with their ``shard`` and ``slot``, the record's place in
    its shard, counted from 0 without gaps in the order of virtual slot and id.

    Places are counted inside each virtual slot, a few thousandths of the rows, and shifted
    by the records in the shard's earlier slots; no task sees a whole shard.  The map and the
    slot counts are broadcast: they have one row per virtual slot.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("records")).join(
        F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col)) - 1
    return (records.withColumn("_place", place).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("_start") + F.col("_place")).drop("_start", "_place"))
