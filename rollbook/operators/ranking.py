"""Ranking, keep-the-best and grouped-pick operators.

Keeping the rank-1 row of a ``row_number`` window lets Catalyst plan a
``WindowGroupLimit``: each task keeps only its best row per key before the
shuffle, so a key holding a large share of the rows costs one row per map task
in the exchange, not all of its rows.

Numbering *every* row of a group cannot be cut short that way, and a plain
window would sort a hot group in a single task. :func:`rank_within` numbers
rows without ever holding a whole group, or a whole set of identical copies,
in one task. :func:`repeat_rows` expands counted copies in chunks spread over
tasks, and :func:`order_with_copies` sorts globally with copies collapsed, so
equal sort keys do not all land in one range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName, _col, fold
from rollbook.sources.sink import shared_scratch_dir


def case_simple(c: ColumnOrName, mapping: Mapping[str, int], folded: bool = True) -> Column:
    """Map codes to numbers; an unmapped code (or NULL) gives NULL.

    With ``folded`` the code is compared after :func:`fold`.
    """
    key = fold(c) if folded else _col(c)
    out: Column | None = None
    for code, value in mapping.items():
        out = F.when(key == F.lit(code), F.lit(value)) if out is None else out.when(
            key == F.lit(code), F.lit(value)
        )
    assert out is not None, "mapping must not be empty"
    return out


# Largest number of copies of one row that a single task expands.
COPIES_PER_TASK = 100_000


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "prank",
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Number each group's rows 1, 2, ... with no gaps in the given order.

    Rows equal on ``order_by`` are numbered in the order of their remaining
    columns; exact copies get consecutive numbers. The columns must be of
    sortable types. The numbering is exact and splits hot groups:

    1. exact copies collapse to one row and a count (a map-side partial
       aggregate, so a row repeated a billion times costs one row per task);
    2. the distinct rows are range-partitioned on group, order and the
       remaining columns, so a group larger than one partition spans several
       consecutive ranges, and each range numbers its share of the group by a
       running count of copies. The ranged rows are checkpointed to the shared
       checkpoint folder (an eager job), because range boundaries come from a
       sample: the numbering and the range sizes, and any recomputation after a
       lost executor, must all see the same assignment of rows to ranges;
    3. each range's numbers are shifted by the sizes of the same group's earlier
       ranges, taken from a table with one row per range and group;
    4. copies are expanded back; a row with more than ``copies_per_task``
       copies is first cut into chunks spread over the tasks.
    """
    spark = df.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    groups = list(partition_by)
    columns = df.columns
    rest = [F.col(c).asc_nulls_first() for c in columns if c not in groups]

    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    shared_scratch_dir(spark)
    ranged = (
        copies.repartitionByRange(
            slices, *[F.col(g).asc_nulls_first() for g in groups], *order_by, *rest
        )
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    running = Window.partitionBy("_slice", *groups).orderBy(*order_by, *rest).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_upto", F.sum("_copies").over(running))

    sizes = ranged.groupBy("_slice", *groups).agg(F.sum("_copies").alias("_size"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
    )
    on = F.col("_slice") == F.col("_o_slice")
    for g in groups:
        on = on & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    numbered = local.join(offsets, on, "inner").select(
        *columns,
        "_copies",
        (F.col("_offset") + F.col("_upto") - F.col("_copies") + F.lit(1)).alias("_first"),
    )
    return repeat_rows(numbered, "_copies", copies_per_task, first="_first", name=name)


def repeat_rows(
    df: DataFrame,
    copies: str,
    copies_per_task: int = COPIES_PER_TASK,
    first: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Each row repeated ``copies`` times (once when NULL), the count column dropped.

    With ``first`` and ``name`` the copies are numbered ``first, first + 1, ...``
    in column ``name``. Every row's copies are cut into chunks of at most
    ``copies_per_task``, which a shuffle spreads over the tasks before they are
    expanded, so no task expands an unbounded number of copies.
    """
    keep = [c for c in df.columns if c not in (copies, first)]
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    start = F.col(first).cast("long") if first is not None else F.lit(1).cast("long")
    base = df.select(
        *keep,
        F.coalesce(F.col(copies), F.lit(1)).cast("long").alias("_n"),
        start.alias("_start"),
    )
    out = name or "_copy"
    chunk = F.lit(copies_per_task).cast("long")
    last_chunk = F.floor((F.col("_n") - 1) / chunk).cast("long")
    chunks = base.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk))
    ).repartition(slices, "_chunk", *keep)
    low = F.col("_start") + F.col("_chunk") * chunk
    count = F.least(chunk, F.col("_n") - F.col("_chunk") * chunk)
    result = chunks.select(*keep, F.explode(F.sequence(low, low + count - F.lit(1))).alias(out))
    return result if name is not None else result.drop(out)


def order_with_copies(
    df: DataFrame,
    order_by: Sequence[Column],
    copies_per_task: int = COPIES_PER_TASK,
    copies: str | None = None,
) -> DataFrame:
    """``df`` globally sorted by ``order_by``, with masses of identical rows split over tasks.

    A range-partitioned sort sends equal keys to one partition, so a row
    repeated a billion times would be sorted and written by a single task.
    Exact copies are collapsed to a row and a count first (a map-side partial
    aggregate), the count is cut into chunks of at most ``copies_per_task``, the
    chunks are sorted on ``order_by`` and then the chunk number, and each chunk
    is expanded in place, which keeps the order. Where ``copies`` names a column, rows are
    collapsed already and it counts them (NULL is one); it is not returned.
    """
    columns = [c for c in df.columns if c != copies]
    chunk = F.lit(copies_per_task).cast("long")
    if copies is None:
        collapsed = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    else:
        one = F.lit(1).cast("long")
        collapsed = df.select(*columns, F.coalesce(copies, one).alias("_copies"))
    last_chunk = F.floor((F.col("_copies") - 1) / chunk).cast("long")
    chunks = collapsed.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk))
    ).withColumn("_chunk_rows", F.least(chunk, F.col("_copies") - F.col("_chunk") * chunk))
    ordered = chunks.orderBy(*order_by, F.col("_chunk").asc())
    copy_numbers = F.sequence(F.lit(1).cast("long"), F.col("_chunk_rows"))
    return ordered.select(*columns, F.explode(copy_numbers).alias("_copy")).drop("_copy")


def top1_per_group(
    df: DataFrame, partition_by: Sequence[ColumnOrName], order_by: Sequence[Column]
) -> DataFrame:
    """The single best row of each group, all columns kept."""
    w = Window.partitionBy(*[_col(c) for c in partition_by]).orderBy(*order_by)
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def group_conditional_max(
    df: DataFrame, key: Sequence[str], cond: Column, values: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Per key, the largest value among rows meeting ``cond`` (NULL when none does).

    Each output column is ``max(CASE WHEN cond THEN value END)``, a plain hash
    aggregate with a map-side partial step.
    """
    aggs = [F.max(F.when(cond, _col(v))).alias(name) for name, v in values.items()]
    return df.groupBy(*key).agg(*aggs)


def distinct_keys(df: DataFrame, cols: Sequence[ColumnOrName]) -> DataFrame:
    """Distinct non-NULL-or-NULL combinations of ``cols``; partial aggregation runs map-side."""
    return df.select(*[_col(c) for c in cols]).distinct()
