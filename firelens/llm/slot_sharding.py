"""Balanced shards through a fixed number of virtual slots.

Every record hashes into one of a few thousand slots, for good. A small map
says which shard holds which slot. Maps are stored by version: to rebalance, or
to add a shard, a new version moves some slots, and only their records move.
Slots are assigned by the bytes they hold, so shards get nearly equal sizes.
The map has one row per slot whatever the data, so joining it is a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firelens.session import new_output_dir

SLOTS = 4096
SHARDS = 24


def slotted(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more), ``text_crc32`` and ``virtual_slot`` of every record.

    A null text counts as an empty one. The slot depends on the id and the text, so
    that records which share an id by mistake still spread.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(SLOTS)).cast("int"))


def assign_slots(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Map every slot to a shard: ``(virtual_slot, shard)``.

    ``slot_bytes`` has ``virtual_slot`` and ``bytes``. With a ``current`` map, every
    shard keeps its slots, the smallest first, up to its fair share of the bytes, so
    that few slots move. All other slots are placed from the largest down, each on the shard that is the emptiest by then.
    """
    fair = (slot_bytes.agg(F.sum("bytes")).collect()[0][0] or 0) / shards
    sized = slot_bytes.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot")).join(
        slot_bytes, "virtual_slot", "left").select("virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    if current is None:
        sized = sized.withColumn("home", F.lit(None).cast("int"))
    else:
        so_far = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot"))
        sized = sized.join(current, "virtual_slot", "left").withColumn(
            "home", F.when((F.col("shard") < shards) & (so_far <= fair), F.col("shard")))
    slots = sized.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "home")), asc=False).alias("slots"))
    kept = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.aggregate(
        F.filter("slots", lambda s: s["home"] == k), F.lit(0).cast("long"), lambda n, s: n + s["bytes"]))

    def choose(state, slot):
        emptiest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(F.coalesce(slot["home"], emptiest).alias("to"), state["loads"].alias("loads"), state["shards"].alias("shards"),
                        F.when(slot["home"].isNull(), slot["bytes"]).otherwise(0).alias("bytes"))

    def settle(choice):
        return F.struct(
            F.transform(choice["loads"], lambda x, i: x + F.when(i == choice["to"], choice["bytes"]).otherwise(0)).alias("loads"),
            F.concat(choice["shards"], F.array(choice["to"])).alias("shards"))

    shard_of_each = F.aggregate(
        "slots", F.struct(kept.alias("loads"), F.array().cast("array<int>").alias("shards")),
        # A one-element array binds the chosen shard, so that it is worked out once per slot.
        lambda state, slot: F.get(F.transform(F.array(choose(state, slot)), settle), F.lit(0)),
        lambda state: state["shards"])
    return (slots.select("slots", shard_of_each.alias("shards")).select(F.explode(F.arrays_zip("slots", "shards")).alias("x"))
            .select(F.col("x.slots.virtual_slot").alias("virtual_slot"), F.col("x.shards").alias("shard")))


def save_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store a map as ``version`` (an existing version is an error) and return the stored rows."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless place in its shard, to slotted records.

    Places are counted within each virtual slot and then shifted by the slots
    before it, so no shard has to be sorted as a whole.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(slot_map, "virtual_slot").withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (records.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", (F.col("start") + F.col("place")).cast("long")).drop("start", "place"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, over 24 shards of nearly equal bytes."""
    folder = new_output_dir(spark, "slot-sharding")
    slotted(spark.read.parquet(f"{data_dir}/documents.parquet")).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    slot_map = save_map(assign_slots(records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")), SHARDS), f"{folder}/map", 1)
    return place_records(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
