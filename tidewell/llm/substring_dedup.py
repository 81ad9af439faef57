"""Removal of repeated passages by grouping equal windows of words.

A window of ``words`` words is a repeat if a document with a smaller id has it too.
Windows are dealt out by anchors: the smallest hash of ``ANCHOR`` words within each
window.  Equal windows have equal anchors wherever they stand, so only those of one
anchor have to be compared.  Neighbouring repeats with the same first document are
returned as one span.  An anchor that very many windows share, as a phrase in a third of
all documents would be, is found by a count beforehand; its windows are dealt out one by
one by their own hash, so that no task has to take them all.

Windows meet in buckets of about ``BUCKET_WORDS`` words, as packed arrays.  Equal
stretches of one batch of documents are combined before that: only those of its
first document travel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.tables import bound_batches
from tidewell.llm.words import mix, windows, word_hashes

ANCHOR = 5
BUCKET_WORDS = 2_000_000
GROUP_BYTES = 8 << 20
MOST_HOT = 1 << 20  # no more anchors than this can count as hot
FACTOR = "doc_key long, doc_id long, span long"


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _planes(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of each value, byte by byte, so that constant bytes compress away."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _values(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, :size] = planes.T
    return whole.view("<u8").ravel()


def _portions(frames, size: int):
    """The rows of Arrow batches, however large these are, in portions of about ``size`` bytes of text."""
    held, weight = [], 0
    for frame in frames:
        lengths = frame["data"].str.len()
        for _, part in frame.groupby(lengths.cumsum() // size):
            held.append(part)
            weight += int(lengths[part.index].sum())
            if weight >= size:
                yield pd.concat(held)
                held, weight = [], 0
    if held:
        yield pd.concat(held)


def _anchors(hashes: np.ndarray, words: int) -> np.ndarray:
    """The anchor of every window of a text given by its word hashes."""
    short = min(ANCHOR, words)
    return _least(windows(hashes, short), words - short + 1) if len(hashes) >= words else hashes[:0]


def hot_anchors(docs: DataFrame, words: int, total: int) -> np.ndarray:
    """Sorted anchors of so many windows that these would fill a good part of a bucket, counted over all texts.

    Rare ones are left out of each portion's counts; all portions together miss fewer
    windows of an anchor than half of what makes it hot, or one a portion.
    """
    limit = max(BUCKET_WORDS // 8, total // MOST_HOT)
    size = GROUP_BYTES
    rare = limit * size // (2 * total + 2 * size)

    def count(frames):
        for part in _portions(frames, size):
            found, n = np.unique(np.concatenate([_anchors(word_hashes(data), words) for data in part["data"]]), return_counts=True)
            often = n > max(1, rare)
            yield pd.DataFrame({"anchor": found[often].view(np.int64), "n": n[often]})
    counted = docs.select("data").mapInPandas(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    hot = [row.anchor for row in counted.filter(F.col("n") > limit // 2).select("anchor").collect()]
    return np.sort(np.array(hot, np.int64).view(np.uint64))


def _covered(doc_id, doc_key, start, count) -> pd.DataFrame:
    """Duplicate runs of windows, neighbouring ones joined; a span packs the first window and their number."""
    if len(start):
        new = (doc_id[1:] != doc_id[:-1]) | (doc_key[1:] != doc_key[:-1]) | (start[1:] != start[:-1] + count[:-1])
        head = np.flatnonzero(np.concatenate(([True], new)))
        doc_id, doc_key, start, count = doc_id[head], doc_key[head], start[head], np.add.reduceat(count, head)
    return pd.DataFrame({"bucket": np.int32(-1), "doc_key": doc_key, "doc_id": doc_id,
                         "span": (start.astype(np.int64) << 32) | count.astype(np.int64)})


def _cut(words: int, buckets: int, hot, group_bytes: int):
    """Documents to stretches: windows with one anchor, dealt to that anchor's bucket; single windows where it is hot."""
    def stretches(docs):
        seen, anchors, lengths = [], [], []
        for data in docs:
            hashes = word_hashes(data)
            seen.append(windows(hashes, words))
            lengths.append(len(seen[-1]))
            anchors.append(_anchors(hashes, words))
        return seen, anchors, np.array(lengths)

    def pack(ids, keys, docs):
        seen, anchors, lengths = stretches(docs)
        if not lengths.sum():
            return
        seen, anchors = np.concatenate(seen), np.concatenate(anchors)
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        single = np.isin(anchors, hot.value)
        new = np.concatenate(([True], anchors[1:] != anchors[:-1])) | single
        new[first[lengths > 0]] = True
        at = np.flatnonzero(new)
        count = np.diff(np.append(at, len(seen)))
        doc = np.repeat(np.arange(len(ids)), lengths)[at]
        start, anchor = at - first[doc], np.where(single[at], mix(seen[at]), anchors[at])

        # Of equal stretches in different documents of this batch, only the first document's go on.
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(seen, dtype=np.uint64)))
        name = mix(total[at + count] - total[at] + anchor)
        order = np.lexsort((ids[doc], name))
        head = np.concatenate(([True], name[order][1:] != name[order][:-1]))
        least = ids[doc][order][np.flatnonzero(head)][np.cumsum(head) - 1]
        repeat = np.empty(len(at), bool)
        repeat[order] = ids[doc][order] > least
        if repeat.any():
            yield _covered(ids[doc[repeat]], keys[doc[repeat]], start[repeat], count[repeat])
        keep = np.flatnonzero(~repeat)

        bucket = (anchor[keep] % np.uint64(buckets)).astype(np.int32)
        keep = keep[np.argsort(bucket, kind="stable")]
        bucket = np.sort(bucket)
        runs = count[keep]
        ends = np.cumsum(runs)
        hashes = seen[np.repeat(at[keep] - (ends - runs), runs) + np.arange(ends[-1])] if len(keep) else seen[:0]
        edges = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True]))) if len(keep) else []
        out = []
        for a, b in zip(edges[:-1], edges[1:]):
            k, low, high = keep[a:b], ends[a] - runs[a], ends[b - 1]
            out.append((bucket[a], _planes(hashes[low:high], 8), _planes(ids[doc[k]].astype(np.int64), 8),
                        keys[doc[k]].astype("<i4").tobytes(), _planes(start[k], 4), _planes(runs[a:b], 4)))
        yield pd.DataFrame(out, columns=["bucket", "windows", "ids", "keys", "starts", "counts"])

    def run(frames):
        columns = ["bucket", "doc_key", "doc_id", "span", "windows", "ids", "keys", "starts", "counts"]
        for part in _portions(frames, group_bytes):
            for out in pack(part["doc_id"].to_numpy(np.int64), part["doc_key"].to_numpy(np.int64), part["data"]):
                out = out.reindex(columns=columns)
                yield out.astype({c: "Int64" for c in ("doc_key", "doc_id", "span")})
    return run


def _factor(frame: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows of one bucket that an earlier document has."""
    def column(name, size):
        return np.concatenate([_values(x, size) for x in frame[name]])
    ids, starts, counts = column("ids", 8).view(np.int64), column("starts", 4).astype(np.int64), column("counts", 4).astype(np.int64)
    keys = np.concatenate([np.frombuffer(x, "<i4") for x in frame["keys"]]).astype(np.int64)
    stretch = np.repeat(np.arange(len(ids)), counts)
    seen = column("windows", 8)
    owner = ids[stretch]
    order = np.argsort(seen, kind="stable")
    head = np.flatnonzero(np.concatenate(([True], seen[order][1:] != seen[order][:-1])))
    source = np.empty(len(seen), np.int64)  # the first document with the same window
    source[order] = np.repeat(np.minimum.reduceat(owner[order], head), np.diff(np.append(head, len(seen))))
    repeat = source < owner
    place = np.arange(len(seen)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[stretch]
    goes_on = np.concatenate(([False], repeat[1:] & repeat[:-1] & (stretch[1:] == stretch[:-1]) & (source[1:] == source[:-1])))
    begin = np.flatnonzero(repeat & ~goes_on)
    length = np.diff(np.append(np.cumsum(repeat)[begin] - 1, repeat.sum())) if len(begin) else begin
    return _covered(owner[begin], keys[stretch[begin]], place[begin], length)[["doc_key", "doc_id", "span"]]


def duplicate_factors(docs: DataFrame, words: int = 13) -> DataFrame:
    """``doc_key, doc_id, span``: runs of windows of ``words`` words that start in a document with a smaller id.

    ``docs`` has ``doc_key`` (32 bits that tell rows of equal id apart), ``doc_id`` and ``data``
    (bytes).  A span is the first window's word position times 2^32 plus the number of windows.
    """
    bound_batches(docs.sparkSession)
    total = docs.agg(F.sum(F.length("data"))).first()[0] or 0
    buckets = max(16, total // (6 * BUCKET_WORDS))
    hot = docs.sparkSession.sparkContext.broadcast(hot_anchors(docs, words, total))
    packed = docs.mapInPandas(_cut(words, buckets, hot, GROUP_BYTES),
                              f"bucket int, {FACTOR}, windows binary, ids binary, keys binary, starts binary, counts binary")
    # One pass makes both what was settled within a batch and what has to meet in a bucket.
    packed = packed.withColumn("bucket", F.when(F.col("bucket") >= 0, F.col("bucket")).otherwise(-1 - F.pmod(F.xxhash64("doc_id"), F.lit(buckets))))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        return _factor(frame) if frame["bucket"].iloc[0] >= 0 else frame[["doc_key", "doc_id", "span"]]
    return packed.groupBy("bucket").applyInPandas(run, FACTOR)


def drop_repeated_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: every text without the passages that an earlier document has.

    A word goes when a window of ``words`` consecutive words covers it that also
    starts in a document with a smaller ``doc_id``; all windows are judged on the
    given texts.  Kept words are joined by one space.  A null text counts as empty, a
    null ``doc_id`` as the smallest, equal rows get equal results, and other columns
    are ignored.  ``doc_id`` is an integer.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.hash("doc_id", "text").cast("long").alias("doc_key"), data.alias("data"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("order_id")
    found = duplicate_factors(rows.select(order.alias("doc_id"), "doc_key", "data"), words)
    found = found.groupBy(F.col("doc_id").alias("order_id"), "doc_key").agg(F.collect_list("span").alias("spans"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, span in zip(texts, spans):
            parts = bytes(text).split()
            n = len(parts)
            if span is not None:
                change = np.zeros(n + 1, np.int64)
                first = np.asarray(span) >> 32
                np.add.at(change, first, 1)
                np.add.at(change, first + (np.asarray(span) & 0xFFFFFFFF) + words - 1, -1)
                parts = [parts[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0)]
            out.append((b" ".join(parts).decode("utf-8", "replace"), n, n - len(parts)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    joined = rows.select("doc_id", order, "doc_key", "data").join(found.hint("shuffle_hash"), ["order_id", "doc_key"], "left")
    return joined.select("doc_id", rest("data", "spans").alias("r")).select("doc_id", "r.*")
