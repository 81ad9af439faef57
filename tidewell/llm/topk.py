"""Exact top-k search by inner product through distributed histogram selection.

Every query is scored against every row, in blocks of bounded size that meet in
an equi-join of block numbers.  The score of each query's k-th best row is found
from histograms: a round splits the interval known to hold it into equal bins,
every block pair reports the counts of its highest bins, the sums locate the
bin with the k-th score, and the next round refines that bin until it is one
integer wide.  A last pass keeps only rows at or above it and breaks ties by id.
No score matrix ever leaves the task that made it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.sinks.files import stage_table

QUERY_BLOCK, ROW_BLOCK, BINS = 2048, 4096, 64
BLOCK = "slot long, dim int, ids binary, cells binary"
SLICE = 256


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, cells``: each component as floor(scale * x); rows with a null or non-finite part are left out."""
    cells = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    whole = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & whole).select(
        F.col(id_col).cast("long").alias("id"), cells.alias("cells"))


def _pack(frame: pd.DataFrame) -> pd.DataFrame:
    """The rows of one slot as one block per vector length."""
    out = []
    for dim, part in frame.groupby(frame["cells"].str.len()):
        part = part.sort_values("id")
        cells = np.stack(part["cells"].to_numpy()).astype(np.int64) if dim else np.empty((len(part), 0), np.int64)
        extra = {c: part[c].to_numpy(np.int64).tobytes() for c in ("low", "width", "need") if c in part}
        out.append({"slot": part["slot"].iloc[0], "dim": dim, "ids": part["id"].to_numpy(np.int64).tobytes(),
                    "cells": cells.tobytes(), **extra})
    return pd.DataFrame(out)


def _ints(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def _scored(row):
    """Slices of a block pair: query positions, and scores with the query's own row masked."""
    ids, rows = _ints(row.q_ids), _ints(row.ids)
    queries, cells = _ints(row.q_cells).reshape(len(ids), -1), _ints(row.cells).reshape(len(rows), -1)
    top = int(np.abs(queries).max(initial=0)) * int(np.abs(cells).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if top < 2**53 else np.int64  # exact either way; floats use fast matrix products
    cells = cells.astype(kind).T
    for at in range(0, len(ids), SLICE):
        part = ids[at:at + SLICE]
        scores = (queries[at:at + SLICE].astype(kind) @ cells).astype(np.int64)
        yield slice(at, at + len(part)), part, rows, scores, part[:, None] != rows[None, :]


def _histograms(frames):
    """Per query, the counts of the highest bins of this block pair, down to the pair's own need-th row."""
    for frame in frames:
        for row in frame.itertuples():
            low, width, need = _ints(row.low), _ints(row.width), _ints(row.need)
            for at, ids, _, scores, other in _scored(row):
                bins = np.floor_divide(scores - low[at][:, None], width[at][:, None])
                keep = other & (bins >= 0) & (bins < BINS)
                where = np.nonzero(keep)
                counts = np.bincount(where[0] * BINS + bins[keep], minlength=len(ids) * BINS).reshape(-1, BINS)
                above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                q, b = np.nonzero((counts > 0) & (above < need[at][:, None]))
                yield pd.DataFrame({"id": ids[q], "bin": b.astype(np.int32), "n": counts[q, b].astype(np.int64)})


def _best(k):
    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                low = _ints(row.low)
                for at, ids, rows, scores, other in _scored(row):
                    for i in range(len(ids)):
                        hit = np.flatnonzero(other[i] & (scores[i] >= low[at][i]))
                        hit = hit[np.lexsort((rows[hit], -scores[i][hit]))][:k]
                        yield pd.DataFrame({"query_id": ids[i], "vec_id": rows[hit], "score": scores[i][hit]})
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest scores for each row of ``queries``.

    Returns ``query_id, rank, vec_id, score``; a score is the integer inner
    product of the components' floor(scale * x).  Ties go to the smaller id, a
    query never finds the row with its own id, and a query with fewer than ``k``
    other rows gets them all.  Only vectors of equal length are compared.  Null
    vectors, and those with null or non-finite parts, take no part.  Ids are
    unique among rows; other columns are ignored.  Empty tables give no rows.
    """
    rows = stage_table(quantized(vectors, id_col, vector_col, scale), "topk-rows")
    asked = stage_table(quantized(queries, id_col, vector_col, scale), "topk-queries")
    top = "max(aggregate(cells, 0L, (a, x) -> greatest(a, abs(x))))"
    n_rows, high, dim = rows.select(F.count("*"), F.expr(top), F.max(F.size("cells"))).first()
    n_asked, asked_high = asked.select(F.count("*"), F.expr(top)).first()
    row_slots, query_slots = -(-n_rows // ROW_BLOCK) or 1, -(-n_asked // QUERY_BLOCK) or 1
    reach = int(high or 0) * int(asked_high or 0) * int(dim or 0) + 1

    def slot(n):
        return F.pmod(F.xxhash64("id"), F.lit(n)).alias("slot")

    blocks = stage_table(rows.select(slot(row_slots), "id", "cells").groupBy("slot").applyInPandas(_pack, BLOCK), "topk-blocks")
    blocks = blocks.withColumn("q_slot", F.explode(F.sequence(F.lit(0), F.lit(query_slots - 1))))

    def paired(bounds: DataFrame) -> DataFrame:
        known = asked.join(bounds, "id").select(slot(query_slots), "id", "cells", "low", "width", "need")
        packed = known.groupBy("slot").applyInPandas(_pack, BLOCK + ", low binary, width binary, need binary")
        packed = packed.select(F.col("slot").alias("q_slot"), "dim", F.col("ids").alias("q_ids"), F.col("cells").alias("q_cells"),
                               "low", "width", "need", F.explode(F.sequence(F.lit(0), F.lit(row_slots - 1))).alias("slot"))
        return blocks.join(packed, ["slot", "q_slot", "dim"])

    width = 1  # always a power of BINS, so a bin splits evenly
    while width * BINS < 2 * reach:
        width *= BINS
    bounds = asked.select("id", F.lit(-reach).cast("long").alias("low"), F.lit(width).cast("long").alias("width"),
                          F.lit(k).cast("long").alias("need"))
    while True:
        counts = paired(bounds).mapInPandas(_histograms, "id long, bin int, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        counts = counts.withColumn("above", F.sum("n").over(down) - F.col("n")).join(bounds, "id")
        # The bin that holds the k-th score; with fewer rows than that, the lowest one that has any.
        found = counts.where("above < need").groupBy("id").agg(
            F.min_by(F.struct((F.col("low") + F.col("bin") * F.col("width")).alias("low"),
                              (F.col("need") - F.col("above")).alias("need")), "bin").alias("at"))
        finer = max(1, width // BINS)
        bounds = stage_table(found.select("id", "at.low", F.lit(finer).cast("long").alias("width"), "at.need"), "topk-bounds")
        if width == 1:
            break
        width = finer
    best = paired(bounds).mapInPandas(_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
