"""Documents whose sets of word shingles have a Jaccard similarity of at least a threshold, exactly.

One pass over the texts stores each document's word hashes in shared files and its place there;
everything after works on places and small numbers. Documents with equal sets become one. Each
set's rarest shingles go into index lists, which are used in two turns. At first sets are only
compared with the one set in each list that has the fewest shingles of its own, which joins most
groups of similar sets. From then on the answers of a set hold for its whole group: the second turn
compares all pairs from different groups, and no others. Long lists are cut into blocks for it, so
that no task holds a whole list. A set can only be the smaller one of a pair while the shingle lies
in its first ninth, so it is skipped as such in other lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.byte_arrays import chunks, distinct, distinct_in_text, mix
from eventflow.llm.components import connected_components
from eventflow.llm.shared import open_arrays, shared_folder, write_arrays, written
from eventflow.llm.text import whole
from eventflow.session import bound_batches
from eventflow.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
CELLS = 1 << 20
SLICES = 64
LIST_ROWS = 1 << 18
#: Shingles of this level or above may be in so many sets that no single task takes their list.
LONG_LEVEL = 28
CELL_ROWS = 4096
#: Words whose shingles a task holds at a time, whatever the lengths of the documents.
PART_WORDS = 1 << 18
FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the distinct runs of ``size`` words; a shorter text is one run as a whole."""
    words, many = words.astype(np.uint64), np.diff(bounds)
    runs = np.where(many >= size, many - size + 1, np.minimum(many, 1))
    owner = np.repeat(np.arange(len(many)), runs)
    at = bounds[owner] + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    length = np.minimum(many, size)[owner]
    total = length.astype(np.uint64) * FACTORS[size]
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        total += np.where(k < length, padded[at + k] * FACTORS[k], np.uint64(0))
    return distinct_in_text(owner, mix(total))


def store_words(docs: DataFrame, folder: str, size: int) -> DataFrame:
    """Write word hashes to ``folder``; returns (doc_id, text_hash, place, n, mark_a, mark_b), with marks that equal sets share."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, len(batch), 1 << 16):
                part, words, many, rows = batch.slice(first, 1 << 16), [], [], []
                for chunk in chunks(part.column(1)):
                    start, end, text = chunk.words()
                    words.append((chunk.hashes(start, end) >> np.uint64(32)).astype(np.uint32))
                    many.append(np.bincount(text, minlength=chunk.n))
                    owner, value = shingles(words[-1], np.append(0, np.cumsum(many[-1])), size)
                    n = np.bincount(owner, minlength=chunk.n)
                    ends = np.append(0, np.cumsum(n))
                    marks = [np.append(np.uint64(0), np.cumsum(mix(value + s))) for s in (np.uint64(1), np.uint64(2))]
                    rows.append([n, *((m[ends[1:]] - m[ends[:-1]]).view(np.int64) for m in marks)])
                write_arrays(folder, f"{place >> 16}.arrow", {"words": np.concatenate(words), "bounds": np.append(0, np.cumsum(np.concatenate(many)))})
                n, a, b = (np.concatenate(c) for c in zip(*rows, strict=True))
                yield pa.record_batch([part.column(0), part.column(2), pa.array(place + np.arange(len(part))), pa.array(n.astype(np.int64)), pa.array(a), pa.array(b)],
                                      names=["doc_id", "text_hash", "place", "n", "mark_a", "mark_b"])
                place += 1 << 16

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return written(rows.mapInArrow(store, "doc_id long, text_hash long, place long, n long, mark_a long, mark_b long"), "shingle-sets")


@lru_cache(maxsize=4096)
def word_file(folder: str, number: int) -> dict[str, np.ndarray]:
    return open_arrays(folder, f"{number}.arrow")


def read_sets(folder: str, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(number in ``places``, hash) of the shingles of the documents at these ascending places."""
    words, many = [], []
    files, first = np.unique(places >> 16, return_index=True)
    for number, own in zip(files, np.split(places & 0xFFFF, first[1:]), strict=True):
        stored = word_file(folder, int(number))
        start, end = stored["bounds"][own], stored["bounds"][own + 1]
        many.append(end - start)
        words += [stored["words"][a:b] for a, b in zip(start, end, strict=True)]
    return shingles(np.concatenate(words), np.append(0, np.cumsum(np.concatenate(many))), size)


def word_numbers(folder: str, places: np.ndarray) -> np.ndarray:
    """Words of the documents at these places."""
    out = np.zeros(len(places), np.int64)
    files = places >> 16
    for number in distinct(files):
        own, bounds = np.flatnonzero(files == number), word_file(folder, int(number))["bounds"]
        at = places[own] & 0xFFFF
        out[own] = bounds[at + 1] - bounds[at]
    return out


def parts(words: np.ndarray, most: int = PART_WORDS) -> Iterator[slice]:
    """Consecutive rows with up to ``most`` words together, plus those of one row."""
    part = np.cumsum(words) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(words)]
    for first, last in zip(edges, edges[1:], strict=False):
        if first < last:
            yield slice(int(first), int(last))


def part_places(column: pa.Array, folder: str) -> Iterator[np.ndarray]:
    """The places of a column in order, as many at a time as their words allow."""
    places = np.sort(column.to_numpy())
    for own in parts(word_numbers(folder, places)):
        yield places[own]


def shingle_levels(sets: DataFrame, folder: str, size: int) -> np.ndarray:
    """How common shingles are, on a coarse scale, for each of a fixed number of hash cells.

    It only decides which shingles come first in a set, never which sets are similar.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for places in part_places(batch.column(0), folder):
                cells += np.bincount((read_sets(folder, places, size)[1] >> np.uint64(44)).astype(np.int64), minlength=CELLS)
        if cells.any():
            yield pa.record_batch([pa.array(range(SLICES)), pa.array([c.astype(np.uint32).tobytes() for c in np.split(cells, SLICES)])], names=["slice", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[number] = total.get(number, 0) + np.frombuffer(cells, np.uint32).astype(np.int64)
        for number, cells in total.items():
            level = np.minimum(2 * np.log2(cells + 1), 63).astype(np.uint8)
            yield pa.record_batch([pa.array([number]), pa.array([level.tobytes()])], names=["slice", "cells"])

    kind = "slice long, cells binary"
    found = sets.select("place").mapInArrow(count, kind).repartition(SLICES, "slice").mapInArrow(add, kind).collect()
    levels = {r["slice"]: np.frombuffer(r["cells"], np.uint8) for r in found}
    return np.concatenate([levels.get(k, np.zeros(CELLS // SLICES, np.uint8)) for k in range(SLICES)])


def index_lists(sets: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """(shingle, place, n, position) of the rarest shingles of each set.

    Shingles that only one set has are left out, save a few that are hashed like very common ones.
    """
    levels = shingle_levels(sets, folder, size)
    common = max(LONG_LEVEL, int(levels.mean()) + 8)
    levels = sets.sparkSession.sparkContext.broadcast(levels)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places in part_places(batch.column(0), folder):
                owner, value = read_sets(folder, places, size)
                level = levels.value[(value >> np.uint64(44)).astype(np.int64)].astype(np.uint64)
                owner, value = distinct_in_text(owner, level << np.uint64(58) | value >> np.uint64(6))
                n = np.bincount(owner, minlength=len(places))
                position = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                own = position < (n - -(-percent * n // 100) + 1)[owner]
                columns = [value[own].view(np.int64), places[owner[own]], n[owner[own]].astype(np.int32), position[own].astype(np.int32)]
                yield pa.record_batch(list(map(pa.array, columns)), names=["shingle", "place", "n", "position"])

    kind = "shingle long, place long, n int, position int"

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None:
            value = table["shingle"].to_numpy()
            order = np.argsort(value, kind="stable")
            same = value[order][1:] == value[order][:-1]
            own = order[np.append(False, same) | np.append(same, False) | (value[order].view(np.uint64) >> np.uint64(58) >= common)]
            yield from table.take(pa.array(own)).combine_chunks().to_batches(max_chunksize=1 << 16)

    lists = max(1, -(-(sets.agg(F.sum("n")).first()[0] or 0) * (100 - percent) // 100 // LIST_ROWS))
    # The rows of a very common shingle go to all tasks.
    apart = F.when(F.shiftrightunsigned("shingle", 58) >= common, F.col("place")).otherwise(0)
    return written(sets.select("place").mapInArrow(index, kind).repartition(lists, "shingle", apart).mapInArrow(shared, kind), "shingle-lists")


def hub_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of places: each set with the one in each of its lists that has the shingle earliest.

    That is the set with the fewest shingles of its own. Only pairs that may be similar by size and position.
    """
    hubs = lists.groupBy("shingle").agg(F.min(F.struct("position", "place", "n")).alias("hub"), F.count(F.lit(1)).alias("rows"))
    hubs = written(hubs.where("rows > 1").select("shingle", "hub"), "list-hubs")
    small, large = F.least("n", "hub.n"), F.greatest("n", "hub.n")
    reach = F.least(F.col("n") - F.col("position"), F.col("hub.n") - F.col("hub.position"))
    fitting = (reach * (100 + percent) >= percent * (small + large)) & (100 * small >= percent * large)
    found = lists.join(hubs, "shingle").where(fitting & (F.col("place") != F.col("hub.place")))
    return found.select(F.least("place", "hub.place").alias("a"), F.greatest("place", "hub.place").alias("b")).distinct()


def list_cells(lists: DataFrame, most: int) -> DataFrame:
    """(cell, side, place, n, position): the lists cut into cells of a few times ``most`` rows.

    Every two sets of a list that are in different groups meet in a cell, on different sides. Lists
    within one group are left out. A short list is one cell, with its groups as sides. A long list
    is cut into blocks, those of a large group being of that group alone; two blocks make a cell
    unless both are of the same group.
    """
    runs = written(lists.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("run")), "list-groups")
    small = F.sum(F.when(F.col("run") <= most, F.col("run")).otherwise(0))
    totals = runs.groupBy("shingle").agg(F.sum("run").alias("total"), small.alias("small"), F.count(F.lit(1)).alias("groups"))
    totals = written(totals.where("groups > 1").drop("groups"), "mixed-lists")
    short = lists.join(totals.where(F.col("total") <= most).select("shingle"), "shingle")
    short = short.select(F.col("shingle").alias("cell"), F.col("group").alias("side"), "place", "n", "position")
    # Blocks of a large group are named by it, those of small groups by negative numbers.
    mixed = -1 - F.pmod(F.xxhash64("group"), F.greatest(F.ceil(F.col("small") / most), F.lit(1)))
    runs = runs.join(totals.where(F.col("total") > most), "shingle").select(
        "shingle", "group", F.when(F.col("run") > most, F.col("group")).otherwise(mixed).alias("block"), F.ceil(F.col("run") / most).alias("slices"),
    )
    runs = written(runs, "list-blocks")
    blocks = runs.select("shingle", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice")).distinct()
    one, other = (blocks.select("shingle", F.struct("block", "slice").alias(name)) for name in ("one", "other"))
    same = F.col("one") == F.col("other")
    met = one.join(other, "shingle").where((F.col("one.block") < F.col("other.block")) | same & (F.col("one.block") < 0))
    part = lambda name, side: F.struct(F.col(f"{name}.block").alias("block"), F.col(f"{name}.slice").alias("slice"), F.lit(side).alias("side"))
    both = F.when(same, F.array(part("one", -1))).otherwise(F.array(part("one", 0), part("other", 1)))
    cells = written(met.select("shingle", F.xxhash64("shingle", "one", "other").alias("cell"), F.inline(both)), "list-cells")
    placed = lists.join(runs, ["shingle", "group"]).withColumn("slice", F.pmod(F.xxhash64("place"), F.col("slices")))
    long = placed.join(cells, ["shingle", "block", "slice"])
    side = F.when(F.col("side") < 0, F.col("group")).otherwise(F.col("side"))
    return short.unionByName(long.select("cell", side.alias("side"), "place", "n", "position"))


def cell_pairs(cell: np.ndarray, side: np.ndarray, place: np.ndarray, n: np.ndarray, position: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs of places on different sides of a cell that may be similar by size and position."""
    order = np.lexsort((place, side, cell))
    cell, side, place, n, position = (c[order] for c in (cell, side, place, n, position))
    new_cell = np.append(True, cell[1:] != cell[:-1])
    new_side = new_cell | np.append(True, side[1:] != side[:-1])
    starts, ends = [], []
    for new in (new_cell, new_side):
        bounds, run = np.append(np.flatnonzero(new), len(cell)), np.cumsum(new) - 1
        starts.append(bounds[run])
        ends.append(bounds[run + 1])
    # The smaller set of a pair has the shingle in its first block.
    early = np.flatnonzero((100 + percent) * (n - position) >= 2 * percent * n)
    for low, high in ((starts[0], starts[1]), (ends[1], ends[0])):
        right, at, end = np.arange(len(cell)), np.searchsorted(early, low), np.searchsorted(early, high)
        while len(right):
            some = at < end
            right, at, end = right[some], at[some], end[some]
            left = early[at]
            reach = np.minimum(n[left] - position[left], n[right] - position[right])
            own = (n[left] <= n[right]) & (100 * n[left] >= percent * n[right]) & ((100 + percent) * reach >= percent * (n[left] + n[right]))
            yield np.stack([place[left[own]], place[right[own]]], 1)
            at = at + 1


def group_pairs(lists: DataFrame, percent: int, most: int = CELL_ROWS) -> DataFrame:
    """All pairs (a, b) of places from different groups that share a list and may be similar by size and position."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        columns = [table[c].to_numpy().astype(np.int64) for c in ("cell", "side", "place", "n", "position")]
        found, many = [np.empty((0, 2), np.int64)], 0
        for rows in cell_pairs(*columns, percent):
            found.append(np.sort(rows, 1))
            many += len(rows)
            if many > 4 * LIST_ROWS:
                found = [unique_pairs(found)]
                if len(found[0]) > 2 * LIST_ROWS:
                    yield pa.record_batch([pa.array(found[0][:, 0]), pa.array(found[0][:, 1])], names=["a", "b"])
                    found = [np.empty((0, 2), np.int64)]
                many = len(found[0])
        last = unique_pairs(found)
        yield pa.record_batch([pa.array(last[:, 0]), pa.array(last[:, 1])], names=["a", "b"])

    cells = written(list_cells(lists, most), "cell-rows")
    return cells.repartition(max(1, -(-cells.count() // LIST_ROWS)), "cell").mapInArrow(pairs, "a long, b long").distinct()


def unique_pairs(found: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(found)
    a, b = distinct_in_text(rows[:, 0], rows[:, 1])
    return np.stack([a, b], 1)


def similar(pairs: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """The pairs whose sets are as similar as asked, compared shingle by shingle."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            order = np.lexsort((b, a))
            for part in parts(word_numbers(folder, a[order]) + word_numbers(folder, b[order])):
                own = order[part]
                places = distinct(np.concatenate([a[own], b[own]]))
                owner, value = read_sets(folder, places, size)
                ends = np.searchsorted(owner, np.arange(len(places) + 1))
                good = []
                for k, x, y in zip(own, np.searchsorted(places, a[own]), np.searchsorted(places, b[own]), strict=True):
                    left, right = value[ends[x] : ends[x + 1]], value[ends[y] : ends[y + 1]]
                    both = int((left[np.minimum(np.searchsorted(left, right), len(left) - 1)] == right).sum())
                    if 100 * both >= percent * (len(left) + len(right) - both):
                        good.append(k)
                yield batch.take(pa.array(good, pa.int64()))

    return written(pairs.mapInArrow(compare, "a long, b long"), "similar-sets")


def similar_rows(docs: DataFrame, text: str, doc_id: str, percent: int, size: int) -> DataFrame:
    """(doc_id, text_hash, n, component_id, kept) for each row of ``docs``; ``kept`` is true for one row of each component, with its smallest id."""
    bound_batches(docs.sparkSession)
    folder = shared_folder(docs.sparkSession, "word-hashes")
    rows = store_words(docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole(F.col(text)).alias("text")), folder, size)
    some = rows.where("n > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")).alias("first")
    sets = written(some.groupBy("mark_a", "mark_b", "n").agg(F.min("place").alias("place"), first), "distinct-sets")
    lists = index_lists(sets, folder, size, percent)
    links = similar(hub_pairs(lists, percent), folder, size, percent)
    roots = connected_components(links).withColumnRenamed("node", "place")
    grouped = written(lists.join(roots, "place", "left").withColumn("group", F.coalesce("root", "place")).drop("root"), "grouped-lists")
    links = links.unionByName(similar(group_pairs(grouped, percent), folder, size, percent))
    roots = connected_components(links).withColumnRenamed("node", "place")
    sets = written(sets.join(roots, "place", "left").withColumn("root", F.coalesce("root", "place")), "grouped-sets")
    smallest = sets.groupBy("root").agg(F.min("first").alias("best"))
    answers = sets.join(smallest, "root").select("mark_a", "mark_b", "n", "best")
    linked = some.join(answers, ["mark_a", "mark_b", "n"])
    linked = linked.select("doc_id", "text_hash", "n", F.col("best.doc_id").alias("component_id"), (F.col("place") == F.col("best.place")).alias("kept"))
    return linked.unionByName(rows.where("n = 0").select("doc_id", "text_hash", "n", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept")))


def similar_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    Two documents are linked when their sets of distinct ``size``-word shingles (A-Z lower-cased)
    have a Jaccard similarity of at least ``percent`` per cent; ``component_id`` is the smallest
    id that links lead to. A text with fewer words is one shingle. Null and blank texts have none
    and stay alone. Rows that repeat an id are compared like others; an empty table gives an empty
    result. ``doc_id`` is a whole number.
    """
    return similar_rows(docs, text, doc_id, percent, size).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def without_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with exactly one row of each group of similar ones, that with the smallest id.

    A row is known by its id and text. Of rows that repeat both, one stays; null and blank texts all stay.
    """
    found = similar_rows(docs, text, doc_id, percent, size).where("n > 0").groupBy("doc_id", "text_hash")
    found = found.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies")).where("not kept or copies > 1")
    known = written(found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"), F.col("kept").alias("_kept")), "similar-documents")
    keys = F.col(doc_id).cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(whole(F.col(text))) == F.col("_text"))
    alone = docs.join(known, keys, "left_anti")
    if known.where("_kept").isEmpty():
        return alone
    return alone.unionByName(docs.join(known.where("_kept"), keys).dropDuplicates(["_id", "_text"]).select(*docs.columns))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of similar documents."""
    return similar_documents(read_table(spark, base_dir, "documents"))
