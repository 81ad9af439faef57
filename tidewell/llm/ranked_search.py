"""Ranked lexical search: the documents that score highest for each item, by MaxScore with pair bounds.

Documents are searched in blocks.  For every term of the items a block holds the
documents with that term and its impact on their scores; for pairs of terms that
items have in common it holds the documents with both and the highest joint
impact.  An item's terms are bounded in pairs: common terms seldom peak in the same
document, so the joint bound is lower than the sum of both maxima, and more terms are
left aside until a document's other terms have brought it within reach of the best found.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.tables import bound_batches
from tidewell.llm.words import word_hashes
from tidewell.sinks.files import stage_table

BLOCK_DOCS = 16_384
BLOCK_TERMS = 2_000_000
# Terms are runs of ASCII letters and digits and of whatever lies beyond ASCII.
_BORDER = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def term_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per term, in order; only A-Z are lower-cased."""
    return word_hashes(bytes(text or b"").lower(), _BORDER)


@dataclass
class Statistics:
    """What scores need to know of the corpus: per term its weight and how many documents hold it; documents and terms in all."""

    weight: np.ndarray
    held_by: np.ndarray
    docs: int
    terms: int

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences of a term add to the score of a document of ``length`` terms."""
        damping = 10 + 90 * length * self.docs // max(self.terms, 1)
        return self.weight[term] * (1_000_000_000 * count // (1000 * count + 8 * damping))


def term_weight(docs: int, held_by: int) -> int:
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * held_by + 1)))


class Block:
    """Postings of one block of documents, and the joint maxima of pairs of terms."""

    def __init__(self, docs: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.argsort(term, kind="stable")
        self.docs, self.doc, self.impact = docs, doc[order], impact[order]
        terms, starts = np.unique(term[order], return_index=True)
        self.span = dict(zip(terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))
        self.most: dict[tuple[int, ...], int] = {}
        self.scratch = np.zeros(len(docs), np.int64)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = self.span.get(term, (0, 0))
        return self.doc[start:end], self.impact[start:end]

    def bound(self, terms: tuple[int, ...]) -> int:
        """The most that one term, or two together, add to any document here."""
        if terms not in self.most:
            highest = [int(self.postings(t)[1].max(initial=0)) for t in terms]
            if all(highest) and len(terms) == 2:
                (first, added), (second, more) = map(self.postings, terms)
                self.scratch[first] = added
                both = self.scratch[second] > 0
                highest.append(int((self.scratch[second[both]] + more[both]).max(initial=0)))
                self.scratch[first] = 0
            self.most[terms] = max(highest)
        return self.most[terms]

    def search(self, pairs: list[tuple[int, ...]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` (and above 0) for the terms in ``pairs``, and their scores."""
        ranked = sorted((bound, pair) for pair in pairs if (bound := self.bound(pair)))
        reach = np.cumsum([0, *(bound for bound, _ in ranked)])
        aside = int(np.searchsorted(reach, max(least, 1), "left")) - 1  # these alone don't reach ``least``
        score = np.zeros(len(self.docs), np.int64)
        for _, pair in ranked[aside:]:
            for term in pair:
                doc, impact = self.postings(term)
                score[doc] += impact
        found = np.flatnonzero(score)
        for i in range(aside, 0, -1):
            found = found[score[found] + reach[i] >= least]
            if not len(found):
                break
            for term in ranked[i - 1][1]:
                doc, impact = self.postings(term)
                at = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                score[found] += np.where(doc[at] == found, impact[at], 0) if len(doc) else 0
        found = found[score[found] >= max(least, 1)]
        return self.docs[found], score[found]


def in_pairs(terms: list[int], held_by: np.ndarray) -> list[tuple[int, ...]]:
    """An item's terms in twos, the commonest together, so that items share their pairs."""
    ranked = sorted(terms, key=lambda t: (-held_by[t], t))
    return [tuple(ranked[i:i + 2]) for i in range(0, len(ranked), 2)]


class Best:
    """The ``k`` highest scores of one item so far, ties by smaller document id."""

    def __init__(self, k: int):
        self.k, self.docs, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 0

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate((self.docs, docs)), np.concatenate((self.scores, scores))
        order = np.lexsort((docs, -scores))[:self.k]
        self.docs, self.scores = docs[order], scores[order]


def _item_terms(items: DataFrame) -> DataFrame:
    """``query, item_id, terms`` for every row of ``items``: a number of its own and its distinct terms' hashes."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["terms"] = [np.unique(term_hashes(text)).view(np.int64) for text in frame.pop("data")]
            yield frame

    kind = items.schema["item_id"].dataType.simpleString()
    numbered = items.select(F.monotonically_increasing_id().alias("query"), "item_id", F.col("text").cast("binary").alias("data"))
    return numbered.mapInPandas(run, f"query long, item_id {kind}, terms array<long>")


def _occurrences(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id, length, terms, counts``: each document's number of terms, and which of ``known`` it holds how often."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame.pop("data"):
                hashes = term_hashes(text)
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                held = np.unique(place[known[place] == hashes], return_counts=True) if len(known) else (place[:0], place[:0])
                rows.append((len(hashes), held[0].astype(np.int32), held[1].astype(np.int32)))
            yield frame.join(pd.DataFrame(rows, columns=["length", "terms", "counts"], index=frame.index))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("data")).mapInPandas(
        run, "doc_id long, length long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query, doc_id, score``: for each of a bounded number of queries the best documents of every task."""
    asked = queries.select("query", "terms").toArrow()
    known = np.unique(asked["terms"].combine_chunks().flatten().to_numpy().view(np.uint64))
    held = stage_table(_occurrences(docs, known), "term-occurrences")
    count, terms = held.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held_by = np.zeros(len(known), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held_by[term] = n
    corpus = Statistics(np.array([term_weight(count, n) for n in held_by.tolist()], np.int64), held_by, count, terms)
    pairs = {query: in_pairs(np.searchsorted(known, np.array(hashes, np.int64).view(np.uint64)).tolist(), held_by)
             for query, hashes in zip(asked["query"].to_pylist(), asked["terms"].to_pylist())}
    shared = docs.sparkSession.sparkContext.broadcast((corpus, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, pairs = shared.value
        best = {query: Best(k) for query in pairs}

        def search(part: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(part).combine_chunks()
            terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
            doc, term = pc.list_parent_indices(terms).to_numpy(), terms.flatten().to_numpy()
            impact = corpus.impacts(term, counts.flatten().to_numpy().astype(np.int64), table["length"].to_numpy()[doc])
            some = impact > 0
            block = Block(table["doc_id"].to_numpy(), doc[some], term[some], impact[some])
            for query, found in best.items():
                found.add(*block.search(pairs[query], found.least))

        part, rows = [], 0
        for batch in batches:
            part.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK_DOCS:
                search(part)
                part, rows = [], 0
        if rows:
            search(part)
        for query, found in best.items():
            yield pa.RecordBatch.from_pydict({"query": pa.array([query] * len(found.docs), pa.int64()), "doc_id": found.docs, "score": found.scores})

    return held.mapInArrow(run, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: for every row of ``items`` the ``k`` documents with the highest scores above 0.

    A document's score adds up, over the item's distinct terms, the term's weight,
    which falls with the share of documents that hold it, times a saturating function
    of its count there, damped in long documents.  Equal scores rank by smaller
    ``doc_id``.  Scores are integers, so they don't depend on the order of work.

    A null or empty text has no terms: such a document isn't counted, such an item has
    no result.  A document without an id takes no part.  Repeated rows count and rank
    each for themselves.  Other columns are ignored.

    Items are searched in blocks of about ``block_terms`` terms, each against all
    documents, so what tasks hold of the items doesn't grow with their number.
    """
    bound_batches(docs.sparkSession)
    queries = stage_table(_item_terms(items), "item-terms")
    blocks = -(-(queries.agg(F.sum(F.size("terms"))).first()[0] or 1) // block_terms)
    docs = docs.where("doc_id is not null")
    found = reduce(DataFrame.unionAll, [_search_block(docs, queries.where(F.pmod("query", F.lit(blocks)) == i), k) for i in range(blocks)])
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
