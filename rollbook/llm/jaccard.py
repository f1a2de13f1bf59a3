"""Near-duplicate documents: an exact Jaccard join on word shingles.

The join is a sparse product of the document-by-shingle incidence matrix with its transpose, done
in blocks. Two sets can only reach the similarity bound if they share one of their
``size - ceil(bound * size) + 1`` rarest shingles, so a block holds sets that share one. A set leaves
the block only if another one there could overlap with it enough, by their sizes and by how many
shingles each has left from the shared one on. Overlap counts add up inside tiles of such sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.components import components
from rollbook.llm.filters import holds, key_filter
from rollbook.llm.scratch import shuffle_partitions, stored
from rollbook.llm.textbytes import binary_column, mix, shingle_sets, signed, text_blocks
from rollbook.sources.load import table_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# Counters of the frequency sketch. Its size is fixed, whatever the corpus. A task reports a byte for
# each, so what it counts beyond 255 is as common as can be told.
SKETCH_WIDTH = 1 << 23
SKETCH_SLICE = 1 << 18
# Incidence entries (16 bytes each) that one block of shingles should hold.
BLOCK_ENTRIES = 2_000_000
# What a tile of the product holds: half as many sets, and half as many shingles in all, make one
# part of a list, and two parts meet in a tile.
PART_SETS = 1000
PART_SHINGLES = 1_000_000
# Shingles whose overlaps are counted at once.
PRODUCT_COLUMNS = 2048


def _classes(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and class of each set; equal sets have the same class whatever their documents."""
    sizes = np.diff(bounds)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return sizes, mix(total[bounds[1:]] - total[bounds[:-1]] + sizes.astype(np.uint64))


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, then the task's shingle counts in slices."""
    names = ["doc_id", "id", "mark", "n_shingles", "class", "slice", "counts"]
    counts = np.zeros(SKETCH_WIDTH, dtype=np.uint32)
    for rows, data, offsets in text_blocks(batches, "text"):
        values, bounds = shingle_sets(data, offsets, SHINGLE_WORDS)
        sizes, classes = _classes(values, bounds)
        np.add.at(counts, (values & np.uint64(SKETCH_WIDTH - 1)).astype(np.int64), np.uint32(1))
        empty = pa.nulls(rows.num_rows, pa.int32()), pa.nulls(rows.num_rows, pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*rows.columns[:3], pa.array(sizes, pa.int64()), signed(classes), *empty], names
        )
    for k in range(SKETCH_WIDTH // SKETCH_SLICE):
        part = np.minimum(counts[k * SKETCH_SLICE : (k + 1) * SKETCH_SLICE], 255).astype(np.uint8)
        if part.any():
            none = pa.nulls(1, pa.int64())
            cells = [*[none] * 5, pa.array([k], pa.int32()), pa.array([part.tobytes()])]
            yield pa.RecordBatch.from_arrays(cells, names)


def _rank_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each slice as they stream in, and rank its counters by how common they are."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(part.as_buffer(), dtype=np.uint8).astype(np.uint32)
            sums[k] = sums[k] + counts if k in sums else counts
    for k, total in sums.items():
        ranks = np.minimum(16 * np.log2(total + 1.0), 4095).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k], pa.int32()), pa.array([int(total.sum())]), pa.array([ranks.tobytes()])],
            ["slice", "entries", "ranks"],
        )


def _frequency_ranks(slices: DataFrame) -> tuple[np.ndarray, int]:
    """How common each counter's shingles are in the corpus, two bytes for each, and all counts' sum."""
    tasks = SKETCH_WIDTH // SKETCH_SLICE
    ranked = slices.repartition(tasks, "slice").mapInArrow(
        _rank_slices, "slice int, entries long, ranks binary"
    )
    ranks, entries = np.zeros(SKETCH_WIDTH, dtype=np.uint16), 0
    for k, count, part in ranked.collect():
        ranks[k * SKETCH_SLICE : (k + 1) * SKETCH_SLICE] = np.frombuffer(part, dtype=np.uint16)
        entries += count
    return ranks, entries


def _rare_entries(ranks: np.ndarray, blocks: int, percent: int):
    """The incidence entries that can decide a link, in blocks by shingle."""

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches, "text"):
            values, bounds = shingle_sets(data, offsets, SHINGLE_WORDS)
            sizes, classes = _classes(values, bounds)
            owner = np.repeat(np.arange(sizes.size, dtype=np.uint64), sizes)
            rank = ranks[values & np.uint64(SKETCH_WIDTH - 1)].astype(np.uint64)
            key = (owner << np.uint64(48)) | (rank << np.uint64(36)) | (values >> np.uint64(28))
            order = np.argsort(key, kind="stable")
            place = np.arange(values.size) - np.repeat(bounds[:-1], sizes)
            keep = place < np.repeat(sizes + (-percent * sizes // 100) + 1, sizes)
            values = values[order][keep]
            classes = np.repeat(classes, sizes)[keep]
            # The set's size, and how many of its shingles come at this one or after it.
            extents = np.stack([np.repeat(sizes, sizes), np.repeat(sizes, sizes) - place], axis=1)[keep]
            block = (mix(values) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block.astype(np.uint16) if blocks < 65536 else block, kind="stable")
            ends = np.searchsorted(block[order], np.arange(blocks + 1))
            full = np.flatnonzero(np.diff(ends))
            if full.size:
                ends = np.append(ends[full], values.size)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(full, pa.int32()),
                        binary_column(values[order], ends),
                        binary_column(classes[order], ends),
                        binary_column(extents[order].astype(np.uint32).view(np.uint64).ravel(), ends),
                    ],
                    ["block", "shingles", "classes", "extents"],
                )

    return entries


def _may_overlap(
    lists: np.ndarray, sizes: np.ndarray, left: np.ndarray, percent: int
) -> np.ndarray:
    """Which sets have another one in their list that they could be similar to.

    ``left`` counts a set's shingles from the list's shingle on, in the order common to all sets. At
    the first shingle that two sets share, they can't have more in common than either has left. With
    the bound on similarity, that limits the sizes of possible partners.
    """
    smallest = -(-percent * sizes // 100)
    largest = np.minimum(left * (100 + percent) // percent - sizes, sizes * 100 // percent)
    order = np.lexsort((sizes, lists))
    base = lists << 32
    key = (base + sizes)[order]
    first = np.searchsorted(key, base + smallest)
    last = np.searchsorted(key, base + np.maximum(largest, 0), side="right")
    itself = (largest >= sizes).astype(np.int64)
    return last - first > itself


def _shared(percent: int):
    """Within one block: the sets that share a rare shingle, listed under the least of them."""

    def share(table: pa.Table) -> pa.Table:
        shingles, classes, extents = (
            np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column(name)])
            for name in ("shingles", "classes", "extents")
        )
        order = np.lexsort((classes, shingles))
        shingles, classes, extents = shingles[order], classes[order], extents[order]
        fresh = np.ones(shingles.size, dtype=bool)
        fresh[1:] = (shingles[1:] != shingles[:-1]) | (classes[1:] != classes[:-1])
        shingles, classes = shingles[fresh], classes[fresh]
        sizes, left = extents[fresh].view(np.uint32).reshape(-1, 2).astype(np.int64).T
        lists = np.cumsum(np.concatenate([[0], shingles[1:] != shingles[:-1]]))
        # Who has no partner is none either, so a second look removes more.
        for _ in range(2):
            keep = _may_overlap(lists, sizes, left, percent)
            classes, lists, sizes, left = (x[keep] for x in (classes, lists, sizes, left))
        starts = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1]])[: lists.size])
        members = np.diff(np.append(starts, lists.size))
        pairs = np.stack([np.repeat(classes[starts], members), classes])
        order = np.lexsort(pairs[::-1])
        pairs = pairs[:, order]
        fresh = np.ones(order.size, dtype=bool)
        fresh[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
        return pa.table([signed(x[fresh]) for x in pairs], names=["list", "class"])

    return share


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share: their incidence matrix times its transpose."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [x.size for x in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    same = np.concatenate([[False], values[1:] == values[:-1], [False]])
    # A shingle that one set has alone adds nothing.
    shared = same[1:] | same[:-1]
    column, owner = np.cumsum(~same[:-1] & shared)[shared] - 1, owner[shared]
    columns = int(column[-1]) + 1 if column.size else 0
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, columns, PRODUCT_COLUMNS):
        width = min(PRODUCT_COLUMNS, columns - first)
        low, high = np.searchsorted(column, (first, first + width))
        block = np.zeros((len(sets), width), dtype=np.float32)
        block[owner[low:high], column[low:high] - first] = 1
        total += block @ block.T
    return total


def _first_reached(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    first = np.full(len(links), -1)
    for k in range(len(links)):
        front = np.array([k]) if first[k] < 0 else np.zeros(0, dtype=np.int64)
        while front.size:
            first[front] = k
            front = np.flatnonzero(links[front].any(axis=0) & (first < 0))
    return first


def _similar_classes(percent: int):
    """Within each tile: the classes that links join, each with the first one of its group."""

    def join(table: pa.Table) -> pa.Table:
        tiles, classes = (table.column(name).to_numpy() for name in ("tile", "class"))
        sets: list[np.ndarray] = []
        for _, data, offsets in text_blocks(table.to_batches(), "text"):
            values, bounds = shingle_sets(data, offsets, SHINGLE_WORDS)
            sets += np.split(values, bounds[1:-1])
        order = np.lexsort((classes, tiles))
        cuts = np.flatnonzero(np.diff(tiles[order])) + 1
        found = [np.zeros((2, 0), dtype=np.int64)]
        for rows in np.split(order, cuts):
            sizes = np.array([sets[k].size for k in rows])
            least = percent * (sizes[:, None] + sizes[None, :])
            common = overlap_counts([sets[k] for k in rows]).astype(np.int64)
            links = common * (100 + percent) >= least
            first = _first_reached(links)
            joined = first != np.arange(rows.size)
            found.append(np.stack([classes[rows][joined], classes[rows][first[joined]]]))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return join


def _tiles(lists: DataFrame, percent: int) -> DataFrame:
    """The tiles that each class of a list takes part in; any two of its classes meet in one.

    A long list is cut into parts, and each two parts form a tile. A class whose size fits no other
    class of its tile can't be similar to any and stays out.
    """
    share = F.greatest(F.count(F.lit(1)) / PART_SETS, F.sum("n_shingles") / PART_SHINGLES)
    sizes = lists.groupBy("list").agg(F.when(share > 2, F.ceil(share)).otherwise(1).alias("parts"))
    part = F.pmod(F.xxhash64("class", "list"), F.col("parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    others = F.when(F.col("parts") > 1, F.filter(every, lambda x: x != part)).otherwise(every)
    cut = lists.join(sizes, "list").select("*", part.alias("part"), F.explode(others).alias("partner"))
    tile = F.xxhash64("list", F.least("part", "partner"), F.greatest("part", "partner"))
    size, by_size = F.col("n_shingles"), Window.partitionBy("tile").orderBy("n_shingles")
    fits = (F.lag(size).over(by_size) * 100 >= size * percent) | (
        size * 100 >= F.lead(size).over(by_size) * percent
    )
    tiled = cut.select(tile.alias("tile"), "class", "n_shingles", "one")
    return tiled.withColumn("fits", fits).where("fits").drop("fits")


def similar_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Each document's shingle count and group: rows (doc_id, n_shingles, component_id).

    Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; a group is everything reachable by links, named by its smallest id. The
    result is exact:

    1. documents with equal sets form one class, so copies cost nothing further;
    2. each class's rarest shingles (by a count over the whole corpus, kept in a sketch of fixed
       size) are gathered in blocks, which list the classes that share a shingle and could be
       similar by size and by what is left of them; lists with the same least class are one;
    3. long lists are cut into tiles of bounded size;
    4. each tile counts the overlaps of whole sets and joins the classes that are similar enough.
       It returns one row per joined class, so masses of near copies never become pairs.

    Ids are integers. A NULL or empty text has no shingles and is its own group. Repeated rows stay, each with the
    same group. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)).cast("long")).alias("id"),
        F.xxhash64(text_column).alias("mark"),
        F.col(text_column).alias("text"),
    )
    profile = stored(
        docs.mapInArrow(
            _profile,
            "doc_id long, id long, mark long, n_shingles long, class long, slice int, counts binary",
        ),
        "shingle-profile",
    )
    sets = profile.where(F.col("slice").isNull()).drop("slice", "counts")
    counts = profile.where(F.col("slice").isNotNull()).select("slice", "counts")
    ranks, entries = _frequency_ranks(counts)
    blocks = max(shuffle_partitions(spark), entries // (4 * BLOCK_ENTRIES) + 1)
    lists = stored(
        docs.select("text")
        .mapInArrow(
            _rare_entries(ranks, blocks, percent),
            "block int, shingles binary, classes binary, extents binary",
        )
        .groupBy("block")
        .applyInArrow(_shared(percent), "list long, class long"),
        "shingle-lists",
    ).distinct()
    # One document stands for each class. Its id may be NULL or belong to other texts too.
    classes = sets.groupBy("class", "n_shingles").agg(F.min(F.struct("id", "mark")).alias("one"))
    tiles = stored(_tiles(lists.join(classes, "class"), percent), "tiles")
    volume = tiles.agg(F.sum("n_shingles")).first()[0] or 0
    bins = max(shuffle_partitions(spark), int(volume) // PART_SHINGLES + 1)
    wanted = tiles.groupBy("one.id", "one.mark", "class").agg(F.collect_set("tile").alias("tiles"))
    # Only texts that a tile wants are shuffled to it.
    name = F.xxhash64("id", "mark")
    asked = key_filter(tiles.select(F.xxhash64("one.id", "one.mark").alias("name")))
    is_asked = F.arrow_udf(lambda x: pa.array(holds(asked, x.to_numpy().view(np.uint64))), "boolean")
    links = (
        docs.where(is_asked(name))
        .join(wanted, ["id", "mark"])
        .dropDuplicates(["id", "mark"])
        .select(F.explode("tiles").alias("tile"), "class", "text")
        .groupBy(F.pmod("tile", F.lit(bins)).alias("bin"))
        .applyInArrow(_similar_classes(percent), "a long, b long")
    )
    group = components(links)

    named = sets.join(group, F.col("class") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("group")
    )
    named = named.where(F.col("n_shingles") > 0)
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = sets.where(F.col("n_shingles") == 0).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return named.join(least, "group").select("doc_id", "n_shingles", "component_id").union(alone)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return similar_groups(spark.read.parquet(table_path(source_dir, "documents")))
