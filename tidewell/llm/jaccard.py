"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Shingles are hashed into groups, and a document's counts per group are a point.
Two sets share at most the sum of their coordinates' minima, so an R-tree over
the points, whose nodes keep the largest coordinates below them, rules out whole
branches; pairs that survive are verified on their exact shingle sets.

In many dimensions one tree over everything would be read almost whole for every
point, so points first meet in cells, and each cell has its own trees.  A cell
holds the sets that agree on a band of ``ROWS`` minimum hashes.  With ``BANDS``
bands a pair at similarity 0.75 shares no cell with probability below 3e-7, and
more similar pairs far less often.

Large groups of near copies never become all their pairs.  Equal sets are one
node.  Every set is first compared with one hub per cell; only cells that still
hold several components are searched through trees, and only between components.
A cell of any size is dealt in blocks of at most ``BLOCK`` points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.components import connected_components
from tidewell.llm.tables import bound_batches
from tidewell.llm.words import mix, shingle_set
from tidewell.sinks.files import stage_table

GROUPS, BANDS, ROWS, BLOCK, FANOUT = 128, 40, 4, 2000, 16
_FACTORS = np.random.default_rng(77).integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_PLACES = np.random.default_rng(78).integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One key per band of minimum hashes."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(low, (short[at:at + 2048, None] * _FACTORS).min(axis=0), out=low)
    keys = (low.reshape(BANDS, ROWS).astype(np.uint64) * _PLACES).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
    return mix(keys).view(np.int64)


def _describe(size):
    """Per row: its set's size, a 64-bit name of the set (its node) and the set's band keys."""
    def run(frames):
        for frame in frames:
            out = []
            for key, doc_id, data in zip(frame["doc_key"], frame["doc_id"], frame["data"]):
                s = shingle_set(bytes(data or b"").lower(), size)
                node = int(mix(s.sum(keepdims=True) + np.uint64(len(s)))[0].view(np.int64)) if len(s) else None
                out.append((key, doc_id, len(s), node, _bands(s) if len(s) else None))
            out = pd.DataFrame(out, columns=["doc_key", "doc_id", "n_shingles", "node", "bands"])
            out["node"] = out["node"].astype("Int64")
            yield out
    return run


def _count(size):
    """Add each text's counts per group and its band keys."""
    def run(frames):
        for frame in frames:
            sets = [shingle_set(bytes(d).lower(), size) for d in frame["data"]]
            frame["counts"] = [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes() for s in sets]
            frame["keys"] = [_bands(s).tobytes() for s in sets]
            yield frame
    return run


class CountTree:
    """An R-tree over count vectors, packed by set size; nodes keep their largest coordinates and smallest size."""

    def __init__(self, points: np.ndarray):
        self.order = np.lexsort((points[:, 0], points.sum(axis=1)))
        level = points[self.order]
        self.levels = [(level, level.sum(axis=1))]
        while len(level) > FANOUT:
            starts = np.arange(0, len(level), FANOUT)
            level = np.maximum.reduceat(level, starts)
            self.levels.append((level, np.minimum.reduceat(self.levels[-1][1], starts)))

    def search(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Points whose overlap with ``point`` may reach ``percent`` of their union."""
        size = point.sum()
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, sizes = self.levels[depth]
            shared = np.minimum(corners[at], point).sum(axis=1)
            at = at[shared * (100 + percent) >= percent * (size + sizes[at])]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


MEMBER = ("cell", "node", "component", "probe", "counts", "keys")


def _runs(frames):
    """The rows of each block, which arrive next to each other but may span frames."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        block = frame["block"].to_numpy()
        edges = np.flatnonzero(block[1:] != block[:-1]) + 1
        columns = [frame[c].to_numpy() for c in MEMBER]
        for a, b in zip(np.concatenate(([0], edges[:-1])), edges):
            yield [c[a:b] for c in columns]
        held = frame.iloc[edges[-1] if len(edges) else 0:]
    if held is not None and len(held):
        yield [held[c].to_numpy() for c in MEMBER]


def _search_blocks(percent):
    """Pairs of different components between each block's points and its probes, each from the first cell it shares."""
    def run(frames):
        pairs: set[tuple[int, int]] = set()
        for cell, node, part, probe, counts, keys in _runs(frames):
            held, asked = np.flatnonzero(~probe), np.flatnonzero(probe)
            if len(held) and len(asked):
                points = np.frombuffer(b"".join(counts), "<u4").reshape(-1, GROUPS).astype(np.int64)
                tree, bands = CountTree(points[held]), np.frombuffer(b"".join(keys), np.int64).reshape(-1, BANDS)
                for i in asked:
                    near = held[tree.search(points[i], percent)]
                    near = near[part[near] != part[i]]
                    first = (bands[near] == bands[i]).argmax(axis=1)
                    near = near[bands[i][first] == cell[0]]
                    pairs.update((min(node[i], x), max(node[i], x)) for x in node[near].tolist())
            if len(pairs) > 100_000:
                yield pd.DataFrame(list(pairs), columns=["a", "b"])
                pairs = set()
        yield pd.DataFrame(list(pairs), columns=["a", "b"], dtype=np.int64)
    return run


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` whose exact shingle sets are similar enough."""
    def run(frames):
        known: dict[int, np.ndarray] = {}

        def shingles(node, data):
            if node not in known:
                if len(known) > 200:
                    known.clear()
                known[node] = shingle_set(bytes(data).lower(), size)
            return known[node]
        for frame in frames:
            keep = []
            for row in frame.itertuples():
                x, y = shingles(row.a, row.text_a), shingles(row.b, row.text_b)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield frame.loc[keep, ["a", "b"]]
    first = texts.select(F.col("node").alias("a"), F.col("data").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("data").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").mapInPandas(run, "a long, b long")


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``similar_groups`` with ``doc_key``, the hash of ``doc_id`` and ``text``, and ``component``, null for texts without words."""
    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id", F.col("text").cast("binary").alias("data"))
    described = stage_table(rows.mapInPandas(
        _describe(size), f"doc_key long, doc_id {kind}, n_shingles long, node long, bands array<long>"), "near-sets")
    sets = described.where("node is not null").groupBy("node").agg(F.min("doc_key").alias("doc_key"), F.min("doc_id").alias("first_id"))

    # Cells that hold more than one set, and the texts of the sets in them.
    cells = described.where("node is not null").select("node", F.explode("bands").alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last").drop("last")
    cells = stage_table(cells.join(shared, "cell").distinct(), "near-cells")
    wanted = cells.select("node").distinct().join(sets.select("node", "doc_key"), "node").hint("shuffle_hash")
    texts = rows.select("doc_key", "data").join(wanted, "doc_key").select("node", "data")
    texts = stage_table(texts.mapInPandas(_count(size), "node long, data binary, counts binary, keys binary"), "near-texts")

    tested = stage_table(cells.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), "near-hubs")
    links = stage_table(_verified(tested, texts, size, percent), "near-links")
    parts = connected_components(links)

    # What the hubs left apart: search the trees of cells that still hold several components.
    placed = stage_table(cells.join(parts, "node", "left").select(
        "cell", "node", F.coalesce("component", "node").alias("component")), "near-placed")
    mixed = placed.groupBy("cell", "component").agg(F.count("*").alias("n")).groupBy("cell").agg(
        F.sum("n").alias("total"), F.count("*").alias("parts"), F.max_by("component", "n").alias("main")).where("parts > 1 and total > 2")
    left = placed.join(mixed, "cell").withColumn("blocks", F.ceil(F.col("total") / BLOCK).cast("int"))
    left = left.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    points = left.select("*", every, F.lit(False).alias("probe")).withColumn("block", F.xxhash64("cell", "own", "other"))
    probes = left.where("component != main").select("*", every, F.lit(True).alias("probe")).withColumn("block", F.xxhash64("cell", "other", "own"))
    dealt = points.union(probes).select("block", "cell", "node", "component", "probe").join(texts.select("node", "counts", "keys"), "node")
    near = dealt.repartition("block").sortWithinPartitions("block").mapInPandas(_search_blocks(percent), "a long, b long")
    near = stage_table(near.distinct().join(tested, ["a", "b"], "left_anti"), "near-pairs")
    if not near.isEmpty():
        parts = connected_components(links.union(_verified(near, texts, size, percent)))

    named = sets.join(parts, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component", "component_id")
    return described.join(named, "node", "left").select(
        "doc_key", "doc_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    A document's set is its distinct ``size``-word shingles, ASCII letters in lower
    case; a shorter text is one shingle.  Documents link when 100 times the shared
    shingles reach ``percent`` times those of both, and ``component_id`` is the
    smallest ``doc_id`` reachable by links.  Null texts and texts without words have
    no shingles and link with nothing.  Repeated rows are each returned, other
    columns ignored; an empty table gives no rows.
    """
    return _grouped(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest ``doc_id``, a null one only if there is no other.

    Of rows with equal ``doc_id`` and ``text`` any one stays.  Documents without words
    belong to no group and all stay.
    """
    grouped = _grouped(docs, size, percent).where("component is not null")
    keys = stage_table(grouped.groupBy("doc_key", "doc_id", "component").agg(F.count("*").alias("n")), "near-keys")
    best = keys.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")).alias("best"))
    gone = keys.join(best.select("best.doc_key"), "doc_key", "left_anti").select(F.col("doc_key").alias("_key"))
    kept = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(gone, "_key", "left_anti")
    copied = keys.where("n > 1").select(F.col("doc_key").alias("_key"))
    if not copied.isEmpty():
        kept = kept.join(copied, "_key", "left_anti").unionByName(kept.join(copied, "_key", "left_semi").dropDuplicates(["_key"]))
    return kept.select(docs.columns)
