"""Benchmark decontamination by greedy string tiling.

A document that shares a run of ``min_tile`` words with a benchmark item is
compared with it: the longest common run of unmarked words is marked in both,
then the next longest, until none of ``min_tile`` words is left.  Tiles may lie in
any order, so a passage whose sentences were moved is caught as well.  The
document is contaminated when its tiles cover enough of the item.

Documents never move: the benchmark's runs travel to them, in blocks of at most
``BLOCK_WORDS`` words, so what is broadcast has a fixed bound however large the
benchmark is.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.tables import bound_batches
from tidewell.llm.words import windows, word_hashes

BLOCK_WORDS = 2_000_000
FOUND = "item_id long, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>"

# Punctuation separates words here, so altered punctuation hides nothing.
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[i for i in range(128) if not chr(i).isalnum()]] = True


def plain_words(text: str) -> np.ndarray:
    """Hashes of the lower-case words of ``text``, split at white space and ASCII punctuation."""
    return word_hashes(text.lower().encode("utf-8", "replace"), _BREAKS)


def greedy_tiles(doc: np.ndarray, item: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs as ``(doc_word, item_word, words)``, longest first."""
    used_doc, used_item = np.zeros(len(doc), bool), np.zeros(len(item), bool)

    def free(hashes, used, size):
        """Positions and Karp-Rabin hashes of the runs without a marked word."""
        marks = np.concatenate(([0], np.cumsum(used)))
        at = np.flatnonzero(marks[size:] == marks[:-size])
        return at, windows(hashes, size)[at]

    def common(size):
        (at_doc, runs), (at_item, wanted) = free(doc, used_doc, size), free(item, used_item, size)
        hit = np.isin(runs, wanted)
        return at_doc[hit], runs[hit], at_item, wanted

    tiles, longest = [], min(len(doc), len(item))
    while longest >= min_tile and len(common(min_tile)[0]):
        low, high = min_tile, longest  # a common run of some length implies shorter ones
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        longest = low
        at_doc, runs, at_item, wanted = common(longest)
        places: dict[int, list[int]] = {}
        for i, h in zip(at_item.tolist(), wanted.tolist()):
            places.setdefault(h, []).append(i)
        for d, h in zip(at_doc.tolist(), runs.tolist()):
            if used_doc[d:d + longest].any():
                continue
            i = next((i for i in places[h] if not used_item[i:i + longest].any()), None)
            if i is not None:
                used_doc[d:d + longest] = used_item[i:i + longest] = True
                tiles.append((d, i, longest))
    return tiles


class TileIndex:
    """The runs of ``min_tile`` words of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, np.ndarray]], min_tile: int):
        self.items, self.min_tile = items, min_tile
        runs = [windows(words, min_tile) for _, words in items]
        owner = np.repeat(np.arange(len(items)), [len(r) for r in runs])
        runs = np.concatenate(runs)
        order = np.argsort(runs, kind="stable")
        self.runs, self.owner = runs[order], owner[order]

    def matches(self, text: str | None, min_coverage: float) -> list[tuple]:
        doc = plain_words(text or "")
        seeds = np.unique(windows(doc, self.min_tile))
        low, high = np.searchsorted(self.runs, seeds), np.searchsorted(self.runs, seeds, "right")
        hit = high > low
        shared = {int(o) for a, b in zip(low[hit], high[hit]) for o in self.owner[a:b]}
        out = []
        for i in sorted(shared):
            item_id, words = self.items[i]
            tiles = greedy_tiles(doc, words, self.min_tile)
            coverage = sum(t[2] for t in tiles) / len(words)
            if coverage >= min_coverage:
                out.append((item_id, coverage, tiles))
        return out


def _blocks(benchmark: DataFrame, min_tile: int):
    items, held = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        words = plain_words(row.text)
        if len(words) >= min_tile:
            items.append((row.item_id, words))
            held += len(words)
        if held >= BLOCK_WORDS:
            yield items
            items, held = [], 0
    if items:
        yield items


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_tile: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for every document that holds enough of a benchmark item.

    ``coverage`` is the share of the item's words under tiles of at least
    ``min_tile`` words.  Null and empty texts match nothing; items of fewer than
    ``min_tile`` words are no evidence and are left out.  Repeated rows are each
    reported.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {FOUND}"

    def scan(items):
        index = docs.sparkSession.sparkContext.broadcast(TileIndex(items, min_tile))

        def run(frames):
            for frame in frames:
                rows = [(doc_id, *found) for doc_id, text in zip(frame["doc_id"], frame["text"])
                        for found in index.value.matches(text, min_coverage)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "tiles"])
        return docs.select("doc_id", "text").mapInPandas(run, schema)

    parts = [scan(items) for items in _blocks(benchmark, min_tile)]
    return functools.reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the contaminated documents; rows with a null ``doc_id`` are judged as one document."""
    bad = find_contamination(docs, benchmark, **options).select(F.col("doc_id").alias("_bad")).distinct()
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_bad")), "left_anti")
