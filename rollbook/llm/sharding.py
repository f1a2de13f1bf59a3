"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring, and a key belongs to the next point clockwise. Each shard
takes a fixed share of all rows. Keys that find their shard full continue clockwise to the next
shard with room, so the balance is guaranteed and most keys stay where they are when a shard is
added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.scratch import shuffle_partitions, stored
from rollbook.sources.load import table_path

VIRTUAL_NODES = 64
# Places on the ring. The tables of places and of virtual nodes have a fixed size.
PLACES = 1 << 16

# One arc of the ring after another hands its rows to the shards it meets clockwise. `room` and
# `slot` hold each shard's free and next places; `runs` collects who takes which rows.
_HAND_OUT = """
aggregate(
  arcs,
  named_struct('room', room, 'slot', transform(room, x -> 0L), 'runs', {none}),
  (all, arc) -> aggregate(
    arc.walk,
    named_struct('left', arc.n, 'room', all.room, 'slot', all.slot, 'runs', all.runs),
    (s, shard) -> if(
      s.left = 0 or s.room[shard] = 0,
      s,
      named_struct(
        'left', s.left - least(s.left, s.room[shard]),
        'room', transform(s.room, (x, i) -> if(i = shard, x - least(s.left, x), x)),
        'slot', transform(s.slot, (x, i) -> if(i = shard, x + least(s.left, s.room[i]), x)),
        'runs', concat(s.runs, array(named_struct(
          'arc', arc.arc, 'first', arc.n - s.left, 'count', least(s.left, s.room[shard]),
          'shard', shard, 'slot', s.slot[shard])))
      )
    ),
    s -> named_struct('room', s.room, 'slot', s.slot, 'runs', s.runs)
  ),
  all -> all.runs
)
"""
_NO_RUNS = (
    "cast(array() as array<struct<arc: int, first: bigint, count: bigint, shard: int, slot: bigint>>)"
)


def _ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """The ring's arcs: (arc, walk, places), ``walk`` naming the shards met clockwise."""
    points = (
        spark.range(shards)
        .select(
            F.col("id").cast("int").alias("shard"),
            F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("node"),
        )
        .groupBy(F.pmod(F.xxhash64("shard", "node"), F.lit(PLACES)).cast("int").alias("place"))
        .agg(F.min("shard").alias("shard"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "shard"))).alias("points"))
    )
    walk = (
        "array_distinct(concat(slice(points.shard, arc + 1, size(points)),"
        f" slice(points.shard, 1, arc), sequence(0, {shards - 1})))"
    )
    before = f"if(arc = 0, points[size(points) - 1].place - {PLACES}, points[arc - 1].place)"
    return points.select("points", F.posexplode("points").alias("arc", "point")).select(
        "arc",
        F.expr(walk).alias("walk"),
        F.expr(f"transform(sequence({before} + 1, point.place), x -> pmod(x, {PLACES}))").alias(
            "places"
        ),
    )


def assign_shards(
    rows: DataFrame,
    shards: int,
    key_column: str = "doc_id",
    virtual_nodes: int = VIRTUAL_NODES,
    slack: float = 0.0,
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    With ``slack`` 0 the shards' row counts differ by at most one. With more, a shard takes up to
    (1 + ``slack``) times the mean, and fewer keys move when the number of shards changes. Rows of
    one key start at one place and may overflow like any others, so a key that a third of all rows
    have doesn't unbalance the shards; its rows are numbered in shares. NULL keys share a place.
    Columns named ``shard`` and ``slot`` are replaced. An empty table gives no rows.
    """
    spark = rows.sparkSession
    ring = stored(_ring(spark, shards, virtual_nodes), "ring")
    places = ring.select("arc", F.explode("places").alias("_place"))
    rest = rows.drop("shard", "slot")
    place = F.pmod(F.xxhash64(F.col(key_column)), F.lit(PLACES)).cast("int")
    numbered = rest.withColumns({"_place": place, "_row": F.monotonically_increasing_id()})
    shares = F.pmod(F.xxhash64("_row"), F.lit(shuffle_partitions(spark)))
    # The table of places has PLACES rows of 8 bytes, whatever the input.
    table = stored(
        numbered.join(F.broadcast(places), "_place").drop("_place").withColumn("_share", shares),
        "ring-rows",
    )
    counts = table.groupBy("arc", "_share").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("arc").agg(F.sum("n").alias("n"))
    arcs = ring.select("arc", "walk").join(totals, "arc").select(F.struct("arc", "n", "walk").alias("a"))
    total = F.expr("aggregate(arcs, 0L, (s, a) -> s + a.n)")
    even = f"total div {shards} + if(i < total % {shards}, 1, 0)"
    room = even if slack <= 0 else f"cast(ceil(total * {1 + slack} / {shards}) as bigint)"
    runs = (
        arcs.agg(F.array_sort(F.collect_list("a")).alias("arcs"))
        .withColumn("total", total)
        .withColumn("room", F.expr(f"transform(sequence(0, {shards - 1}), i -> {room})"))
        .select(F.explode(F.expr(_HAND_OUT.format(none=_NO_RUNS))).alias("run"))
        .groupBy("run.arc")
        .agg(F.collect_list("run").alias("runs"))
    )
    earlier = Window.partitionBy("arc").orderBy("_share").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = counts.select(
        "arc", "_share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")
    )
    turn = F.row_number().over(Window.partitionBy("arc", "_share").orderBy("_row"))
    run = F.expr("filter(runs, r -> _rank >= r.first and _rank < r.first + r.count)[0]")
    # Both joined tables are bounded by the number of arcs and shares.
    return (
        table.withColumn("_turn", turn)
        .join(before, ["arc", "_share"])
        .withColumn("_rank", F.col("_before") + F.col("_turn") - 1)
        .join(runs, "arc")
        .withColumn("_run", run)
        .select(
            *rest.columns,
            F.col("_run.shard").alias("shard"),
            (F.col("_run.slot") + F.col("_rank") - F.col("_run.first")).alias("slot"),
        )
    )


def document_shards(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard: equal row counts, ``law`` names that promise."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(sized, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
