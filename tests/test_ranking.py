"""The split-safe numbering against a brute-force numbering of the same rows."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollbook.jobs import grouping
from rollbook.operators.ranking import rank_within


def brute_force(rows: list[tuple], group: int, order: list[int]) -> Counter:
    """Sort by group, order columns, then every column; number within each group."""
    frame = pd.DataFrame(rows, columns=[f"c{i}" for i in range(len(rows[0]))])
    keys = [f"c{group}"] + [f"c{i}" for i in order] + list(frame.columns)
    frame = frame.sort_values(keys, na_position="first", kind="mergesort")
    frame["rank"] = frame.groupby(f"c{group}", dropna=False).cumcount() + 1
    return Counter(
        tuple(None if pd.isna(v) else v for v in r) for r in frame.itertuples(index=False)
    )


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    # Made-up rows: person "hot" holds most of them, including 40 exact copies of
    # one row; a NULL person and a few ordinary people hold the rest.
    rows = [("hot", p % 7, f"n{p:03d}") for p in range(300)]
    rows += [("hot", 3, "n999")] * 40
    rows += [(None, 1, "x"), (None, 1, "x"), (None, 0, "y")]
    rows += [(f"p{k}", k % 2, f"m{k}") for k in range(20)]
    rows += [("p1", None, "m1"), ("p1", None, None)]
    return rows


def test_numbering_matches_brute_force_with_hot_groups_and_copies(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, "c0 string, c1 int, c2 string").repartition(5)
    ranked = rank_within(df, ["c0"], [F.col("c1").asc_nulls_first()], "rank", copies_per_task=7)
    got = Counter(tuple(r) for r in ranked.collect())
    assert got == brute_force(skewed_rows, 0, [1])


def test_numbers_run_without_gaps_in_every_group(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, "c0 string, c1 int, c2 string")
    ranked = rank_within(df, ["c0"], [F.col("c2").desc_nulls_last()], "rank", copies_per_task=3)
    per_group: dict = {}
    for r in ranked.collect():
        per_group.setdefault(r["c0"], []).append(r["rank"])
    sizes = Counter(r[0] for r in skewed_rows)
    for key, numbers in per_group.items():
        assert sorted(numbers) == list(range(1, sizes[key] + 1))


def test_hot_group_is_spread_over_several_ranges(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, "c0 string, c1 int, c2 string")
    copies = df.groupBy(*df.columns).count()
    ranged = copies.repartitionByRange(8, "c0", "c1", "c2").withColumn(
        "slice", F.spark_partition_id()
    )
    slices = ranged.where(F.col("c0") == "hot").select("slice").distinct().count()
    assert slices > 1


def test_phone_ranking_matches_a_window_on_whole_tables(spark, data_root):
    from pyspark.sql import Window

    from rollbook.plans.contact import listable_phones, phone_order

    folder = f"{data_root}/odd"
    ranked = grouping.rank_by_priority(spark, folder)
    phones = listable_phones(spark.read.parquet(f"{folder}/perphone.parquet"))
    w = Window.partitionBy("ID").orderBy(
        *phone_order(), *[F.col(c).asc_nulls_first() for c in phones.columns if c != "ID"]
    )
    plain = phones.select(
        "ID", "POS", "PERSONAL_PHONE_TYPE", "PERSONAL_PHONE_NUMBER",
        F.row_number().over(w).alias("prank"),
    )
    assert Counter(map(tuple, ranked.collect())) == Counter(map(tuple, plain.collect()))


def test_repeat_rows_restores_every_copy_and_numbers_them(spark):
    from rollbook.operators.ranking import repeat_rows

    df = spark.createDataFrame(
        [("a", 1), ("b", None), ("c", 23), ("d", 5)], "k string, n long"
    )
    plain = Counter(r.k for r in repeat_rows(df, "n", copies_per_task=4).collect())
    assert plain == Counter({"a": 1, "b": 1, "c": 23, "d": 5})
    numbered = repeat_rows(
        df.withColumn("start", F.lit(10)), "n", copies_per_task=4, first="start", name="no"
    ).collect()
    per_key: dict = {}
    for r in numbered:
        per_key.setdefault(r.k, []).append(r.no)
    assert sorted(per_key["c"]) == list(range(10, 33))
    assert sorted(per_key["b"]) == [10]


def test_address_copies_multiply_people_as_a_plain_join_does(spark):
    from rollbook.plans.contact import preferred_address_rows

    # Made-up people and addresses: one address row repeated 50 times.
    people = spark.createDataFrame(
        [("1", "A1"), ("2", "A2"), ("3", None), ("4", "A9")], "ID string, PREFERRED_ADDRESS string"
    )
    rows = [("1", "A1", "1 Main St")] * 50 + [("2", "A2", "2 Oak Ave"), ("2", "A3", "x")]
    addresses = spark.createDataFrame(rows, "ID string, ADDRESS_ID string, ADDRESS_LINE1 string")
    got = Counter(tuple(r) for r in preferred_address_rows(people, addresses).collect())
    a = addresses.withColumnRenamed("ID", "_P")
    cond = (people.PREFERRED_ADDRESS == a.ADDRESS_ID) & (people.ID == a._P)
    want = Counter(tuple(r) for r in people.join(a, cond, "left").drop("_P").collect())
    assert got == want
    assert sum(got.values()) == 53


def test_order_with_copies_sorts_like_order_by_and_keeps_every_copy(spark):
    from rollbook.operators.ranking import order_with_copies

    # Made-up rows: one row copied 30 times among ordinary ones, NULL keys included.
    rows = [("m", 2)] * 30 + [("a", 1), (None, 5), ("z", None), ("m", 1), ("a", 1)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got = [tuple(r) for r in order_with_copies(df, order, copies_per_task=4).collect()]
    want = [tuple(r) for r in df.orderBy(*order).collect()]
    assert got == want
