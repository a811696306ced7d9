"""Near duplicates: documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

Equal sets merge first.  Two linked sets share one of the first quarter of their
shingles in any common order, so sets meet in the cells of those shingles; the
order puts the shingles of many documents last.  A set's shingles are also dealt
into groups, and their counts make it a point.  Summed coordinate minima bound
the overlap of two points, and of two boxes of an R-tree, from above.  Pairs that
pass the bound are verified with the whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookguard.llm.components import connected_components
from bookguard.llm.text import blocks, doc_key, mix, string_hashes, words
from bookguard.sources.io import stage_result
from bookguard.sources.tables import read_source

SHINGLE = 5
GROUP_BITS = 7
FANOUT = 16
# Pairs that one search holds before it merges equal ones, and that it compares at once.
MERGED_PAIRS = 1 << 18
_PLACES = mix(np.arange(1, SHINGLE + 2, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Similarity:
    """``percent``: least Jaccard similarity.  ``common``: entries in the list of common shingles, which only orders
    the work.  ``star_rounds``: rounds that link cells through one member before all remaining pairs are searched.
    ``cell``: members of a cell that one search takes; larger cells are searched part against part."""

    percent: int = 75
    common: int = 1 << 17
    star_rounds: int = 2
    cell: int = 2048

    def prefix(self, n: int) -> int:
        return n - (n * self.percent + 99) // 100 + 1

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """For the summed sizes of two sets: overlap >= percent / (100 + percent) * sizes."""
        return -(-self.percent * sizes // (100 + self.percent))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; one shingle for 1 to 4 words, none without words."""
    codes, offsets, distinct = words(texts)
    h = string_hashes(distinct)[codes]
    rolled = np.zeros(max(len(h) - SHINGLE + 1, 0), dtype=np.uint64)
    for k in range(SHINGLE if len(rolled) else 0):
        rolled += h[k : k + len(rolled)] * _PLACES[k]
    rolled = mix(rolled)
    out = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= SHINGLE:
            found = np.sort(rolled[a : b - SHINGLE + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            out.append(mix((h[a:b] * _PLACES[: b - a]).sum(keepdims=True) + _PLACES[SHINGLE:] * np.uint64(b - a)))
        else:
            out.append(rolled[:0])
    return out


def set_id(shingles: np.ndarray) -> int:
    """64 bits that equal sets share."""
    return int(mix(shingles ^ _PLACES[0]).sum().astype(np.int64)) if len(shingles) else 0


def point(shingles: np.ndarray) -> np.ndarray:
    """Shingles by group; the groups double in number until they hold eight shingles or fewer on average."""
    bits = max(GROUP_BITS, (len(shingles) // 8).bit_length())
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype("<u2")


def _least_sum(p: np.ndarray, q: np.ndarray) -> int:
    """Summed minima of two points, after the finer one's groups are merged into those of the other."""
    n = min(len(p), len(q))
    return int(np.minimum(p.reshape(n, -1).sum(1), q.reshape(n, -1).sum(1)).sum())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document (doc_id, tag, n, id, point), and per block the shingles of three or more documents (n, id; common)."""
    for block in blocks(batches, "text"):
        sets = shingle_sets(block.column("text"))
        everything = np.sort(np.concatenate(sets))
        first = np.flatnonzero(np.append(True, everything[1:] != everything[:-1])) if len(everything) else np.zeros(0, int)
        count = np.diff(np.append(first, len(everything)))
        common = everything[first[count >= 3]]
        doc = block.column("doc_id")
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.concat_arrays([doc, pa.nulls(len(common), doc.type)]),
                "tag": pa.concat_arrays([block.column("tag"), pa.nulls(len(common), pa.int64())]),
                "n": np.append(np.fromiter(map(len, sets), np.int64, len(sets)), count[count >= 3]),
                "id": np.append(np.fromiter(map(set_id, sets), np.int64, len(sets)), common.view(np.int64)),
                "point": pa.array([point(s).tobytes() for s in sets] + [None] * len(common), pa.binary()),
                "common": np.arange(len(sets) + len(common)) >= len(sets),
            }
        )


def _cells(ranked: tuple[np.ndarray, np.ndarray], rules: Similarity) -> Callable:
    """The rarest shingles of each set, enough that linked sets share one. ``ranked``: common shingles and their ranks."""
    known, rank = ranked

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for block in blocks(batches, "text"):
            cells, ids = [np.zeros(0, np.uint64)], []
            for s in shingle_sets(block.column("text")):
                if not len(s) or (me := set_id(s)) in seen:
                    continue
                seen.add(me)
                place = np.minimum(np.searchsorted(known, s), len(known) - 1)
                order = np.argsort(np.where(known[place] == s, rank[place], 0), kind="stable")
                cells.append(s[order[: rules.prefix(len(s))]])
                ids.append(np.full(len(cells[-1]), me, np.int64))
            yield pa.RecordBatch.from_pydict({"cell": np.concatenate(cells).view(np.int64), "id": np.concatenate([np.zeros(0, np.int64), *ids])})

    return run


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        sets = [s for s in shingle_sets(block.column("text")) if len(s)]
        yield pa.RecordBatch.from_pydict(
            {
                "id": pa.array(map(set_id, sets), pa.int64()),
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
            }
        )


def _points(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in column.to_pylist()]


def _bounded(rules: Similarity) -> Callable:
    """Keep pairs whose points allow the overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(_points(batch.column("point_a")), _points(batch.column("point_b")), strict=True))
            sizes = np.array([p.sum(dtype=np.int64) + q.sum(dtype=np.int64) for p, q in pairs], np.int64)
            possible = np.array([_least_sum(p, q) for p, q in pairs], np.int64) >= rules.least_overlap(sizes)
            yield batch.select(["a", "b"]).filter(pa.array(possible))

    return run


def _verified(rules: Similarity) -> Callable:
    """Keep pairs whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for s, t in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                s, t = (np.frombuffer(x.as_buffer(), np.uint64) for x in (s, t))
                both = np.sort(np.concatenate([s, t]))
                overlap = int((both[1:] == both[:-1]).sum())
                linked.append(100 * overlap >= rules.percent * (len(both) - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def tree_pairs(points: np.ndarray, parts: np.ndarray, rules: Similarity) -> np.ndarray:
    """Pairs of points of different ``parts`` (places, lower first) whose bound allows a link.

    The R-tree packs the points by size; a node holds the coordinate maxima and
    the least size below it.  Node pairs are opened from the top down.
    """
    order = np.argsort(points.sum(1), kind="stable")
    most, least = [points[order]], [points[order].sum(1)]
    while len(most[-1]) > 1:
        starts = np.arange(0, len(most[-1]), FANOUT)
        most.append(np.maximum.reduceat(most[-1], starts))
        least.append(np.minimum.reduceat(least[-1], starts))
    pairs = np.zeros((1, 2), dtype=np.int64)
    for level in range(len(most) - 2, -1, -1):
        found = []
        for some in np.array_split(pairs, -(-len(pairs) // 32)) if len(pairs) else []:
            kids = np.arange(FANOUT)
            i = (some[:, :1, None] * FANOUT + kids[:, None]) + 0 * kids
            j = (some[:, 1:, None] * FANOUT + kids) + 0 * kids[:, None]
            i, j = i.ravel(), j.ravel()
            here = (i <= j) & (j < len(most[level])) if level else (i < j) & (j < len(most[level]))
            i, j = i[here], j[here]
            possible = np.minimum(most[level][i], most[level][j]).sum(1) >= rules.least_overlap(least[level][i] + least[level][j])
            found.append(np.column_stack([i[possible], j[possible]]))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)
    pairs = order[pairs] if len(most) > 1 else np.zeros((0, 2), dtype=np.int64)
    return np.sort(pairs[parts[pairs[:, 0]] != parts[pairs[:, 1]]], axis=1)


def _searched(rules: Similarity) -> Callable:
    """Search each cell of a bucket; rows: search, id, component, point."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cell", "ascending"), ("part", "ascending"), ("other", "ascending")])
        key = np.column_stack([table.column(c).to_numpy() for c in ("cell", "part", "other")])
        ids, parts = table.column("id").to_numpy(), table.column("component").to_numpy()
        fine = _points(table.column("point"))
        points = np.array([p.reshape(1 << GROUP_BITS, -1).sum(1) for p in fine], np.int32)
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
        # A pair is held as one integer made of the places of its ids.
        known, first, code = np.unique(ids, return_index=True, return_inverse=True)
        pairs, found, held = np.zeros(0, np.int64), [], 0
        for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            ends = np.sort(code[a:b][tree_pairs(points[a:b], parts[a:b], rules)], axis=1)
            found.append(ends[:, 0] * len(known) + ends[:, 1])
            held += len(ends)
            # Cells of near copies find the same pairs again and again, so these are merged before they pile up.
            if held > max(MERGED_PAIRS, len(pairs)) or b == len(ids):
                pairs, found, held = np.unique(np.concatenate([pairs, *found])), [], 0
        # The tree compares coarse points; the full ones leave fewer pairs.
        size = np.array([p.sum(dtype=np.int64) for p in fine], np.int64)
        possible = [np.zeros(0, bool)]
        for k in range(0, len(pairs), MERGED_PAIRS):
            i, j = (first[x] for x in np.divmod(pairs[k : k + MERGED_PAIRS], len(known)))
            overlap = np.fromiter((_least_sum(fine[p], fine[q]) for p, q in zip(i.tolist(), j.tolist(), strict=True)), np.int64, len(i))
            possible.append(overlap >= rules.least_overlap(size[i] + size[j]))
        i, j = np.divmod(pairs[np.concatenate(possible)], len(known))
        return pa.table({"a": known[i], "b": known[j]})

    return run


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _linked(pairs: DataFrame, holders: DataFrame, docs: DataFrame, rules: Similarity) -> DataFrame:
    """The pairs (a, b) that pass the bound and then the comparison of whole sets, which only their texts give."""
    pairs = stage_result(_with_both(pairs, holders, "point").mapInArrow(_bounded(rules), "a long, b long"), "bounded-pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    keys = stage_result(holders.join(ids, "id", "left_semi").select("key").distinct(), "compared")
    texts = docs.select("doc_id", "text").join(keys, doc_key() == keys["key"], "left_semi").select("text")
    sets = stage_result(texts.mapInArrow(_whole_sets, "id long, shingles binary").dropDuplicates(["id"]), "sets")
    return stage_result(_with_both(pairs, sets, "shingles").mapInArrow(_verified(rules), "a long, b long"), "links")


def _common_shingles(summaries: DataFrame, rules: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """At most ``rules.common`` shingles of many documents, by value, with ranks that grow with their number."""
    counts = summaries.where("common").groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").limit(rules.common)
    top = counts.toPandas()
    shingles = top["id"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    if not len(order):
        return np.zeros(1, np.uint64), np.zeros(1, np.int64)
    return shingles[order], (len(order) - order).astype(np.int64)


def _set_components(docs: DataFrame, summaries: DataFrame, rules: Similarity) -> DataFrame:
    """The component (column component) of each set (column node) that is linked to another."""
    # Sets that share a cell, with the cell's first set in an order that changes with the round.
    cells = docs.select("text").mapInArrow(_cells(_common_shingles(summaries, rules), rules), "cell long, id long")
    around = Window.partitionBy("cell")
    cells = cells.withColumn("low", F.min("id").over(around)).withColumn("high", F.max("id").over(around))
    cells = stage_result(cells.where("low <> high").select("cell", "id").distinct(), "cells")
    # Near copies share many shingles, and cells of the same members give the same pairs: one of them is enough.
    marks = cells.groupBy("cell").agg(F.count("id").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.sum(F.hash("id").cast("long")).alias("y"))
    single = marks.groupBy("n", "x", "y").agg(F.min("cell").alias("cell")).select("cell")
    cells = stage_result(cells.join(single, "cell", "left_semi"), "distinct-cells")
    holders = summaries.where("not common").join(cells.select("id").distinct(), "id", "left_semi")
    holders = holders.groupBy("id").agg(F.min(doc_key()).alias("key"), F.first("point").alias("point"))
    holders = stage_result(holders, "holders")
    links = components = None
    for step in range(rules.star_rounds + 1):
        open_cells = cells.withColumn("component", F.col("id"))
        if components is not None:
            placed = cells.join(components, cells["id"] == components["node"], "left")
            open_cells = placed.select("cell", "id", F.coalesce("component", "id").alias("component"))
        spread = open_cells.groupBy("cell").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"),
            F.min(F.struct(F.xxhash64(F.lit(step), "id").alias("rank"), "id", "component")).alias("star"),
        )
        spread = spread.where("low <> high").drop("low", "high")
        if step < rules.star_rounds:
            pairs = open_cells.join(spread, "cell").where(F.col("component") != F.col("star.component"))
            pairs = pairs.groupBy("id", F.col("star.id").alias("star")).agg(F.count(F.lit(1)).alias("n"))
            pairs = pairs.groupBy("id").agg(F.max_by("star", F.struct("n", "star")).alias("star")).select(F.col("star").alias("a"), F.col("id").alias("b"))
        else:
            pairs = _remaining_pairs(open_cells.join(spread, "cell"), holders, rules)
        new = _linked(stage_result(pairs, "candidates"), holders, docs, rules)
        if components is None or not new.isEmpty():
            links = new if links is None else links.union(new)
            components = connected_components(links)
    return components


def _remaining_pairs(members: DataFrame, holders: DataFrame, rules: Similarity) -> DataFrame:
    """All pairs of unlinked members of a cell that the R-tree finds; large cells go to several tasks, part against part."""
    parts = F.ceil(F.col("members") / rules.cell).cast("int")
    rows = members.withColumn("own", F.pmod(F.xxhash64("id"), parts).cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.select("cell", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"), F.col("star.id").alias("star"), "id", "component")
    rows = stage_result(rows, "searches")
    buckets = max(1, rows.count() // 20_000)
    # Cells with one star share most of their pairs, so they are searched together, up to a number of rows that fits a task.
    near = ["star", "part", "other"]
    shares = rows.groupBy(*near).agg(F.ceil(F.count("id") / 50_000).alias("shares"))
    rows = rows.join(shares, near).withColumn("bucket", F.pmod(F.xxhash64(*near, F.pmod(F.xxhash64("cell"), F.col("shares"))), F.lit(buckets)))
    rows = rows.join(holders.select("id", "point"), "id").drop("star", "shares")
    return rows.groupBy("bucket").applyInArrow(_searched(rules), "a long, b long").distinct()


def _summarised(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tag"), "text")
    return stage_result(rows.mapInArrow(_summaries, "doc_id long, tag long, n long, id long, point binary, common boolean"), "summaries")


def _grouped(docs: DataFrame, rules: Similarity) -> DataFrame:
    """Each document's summary, with its group's first document (doc, tag) if the group has several."""
    summaries = _summarised(docs)
    components = _set_components(docs, summaries, rules)
    rows = summaries.where("not common")
    rows = rows.join(components, rows["id"] == components["node"], "left").withColumn("group", F.coalesce("component", "id"))
    rows = rows.withColumn("row", F.struct(doc_key().alias("doc"), "tag"))
    groups = rows.where("n > 0").groupBy("group").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = stage_result(groups.where("size > 1").select("group", "first"), "near-groups")
    return rows.join(groups, "group", "left").withColumn("first", F.when(F.col("n") > 0, F.col("first")))


def near_duplicates(docs: DataFrame, rules: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that links lead to, the row's own
    included.  Null and empty texts have no shingles and no links.  Null doc_ids
    come last, so they name a component only if it has no other.  Equal texts are
    linked, whole repeated rows too.  Other columns are ignored.
    """
    rows = _grouped(docs, rules)
    first = F.when(F.col("first").isNull(), F.col("doc_id")).when(~F.col("first.doc.no_id"), F.col("first.doc.id"))
    return rows.select("doc_id", F.col("n").alias("n_shingles"), first.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, rules: Similarity = Similarity()) -> DataFrame:
    """``docs`` with all columns, but of each component only the document of the smallest doc_id.

    Rows that repeat both its id and its text stay too; texts without words all stay.
    """
    dropped = stage_result(_grouped(docs, rules).where("row <> first").select("row").distinct(), "near-copies")
    row = F.struct(doc_key().alias("doc"), F.xxhash64("text").alias("tag"))
    return docs.join(dropped, row == dropped["row"], "left_anti")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the table ``documents``."""
    return near_duplicates(read_source(spark, source_dir, "documents"))
