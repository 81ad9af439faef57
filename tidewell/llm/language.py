"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text recognises every string
that occurs in it.  A text is parsed against each automaton into phrases, every
phrase being the longest match from where the last one ended; the language that
needs the fewest phrases, normalised by how much text its automaton has seen,
explains the text best.

The automata are fitted on a bounded sample of labelled rows (``sample_rows``
texts per language, ``sample_chars`` characters of each, ``sample_bytes`` bytes in
all); prediction reads every text whole.  Texts are parsed in stretches of 256
bytes, all stretches of a batch and all languages at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.tables import bound_batches

STRETCH = 256
NEW = np.int32(1 << 30)  # marks a transition that starts a phrase
GROUP_BYTES = 8 << 20

# ASCII other than letters separates words; letters are lower-cased, other bytes stay.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[i for i in range(128) if not chr(i).isalpha()]] = 32


def letters_only(text: str) -> np.ndarray:
    """Lower-case bytes of ``text`` with every run of other ASCII as one space."""
    data = _PLAIN[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    space = data == 32
    return data[~(space & np.concatenate(([True], space[:-1])))] if len(data) else data


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``data``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in data:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Parses texts against one automaton per language; see the module's description."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        used = sorted(set().union(*map(set, samples.values()))) if samples else []
        self.code = np.full(256, len(used), np.uint8)  # a byte no sample has: never matched
        self.code[used] = np.arange(len(used))
        self.width = len(used) + 2  # the last code fills up short stretches and changes nothing
        tables, self.roots, self.cost = [], [], []
        offset = 0
        for name in self.languages:
            moves = suffix_automaton(samples[name])
            table = np.full((len(moves), self.width), offset, np.int32)
            for c, to in moves[0].items():
                table[:, self.code[c]] = to + offset
            table |= NEW
            for state, out in enumerate(moves[1:], 1):
                for c, to in out.items():
                    table[state, self.code[c]] = to + offset
            table[:, -1] = offset
            tables.append(table)
            self.roots.append(offset)
            self.cost.append(math.log2(len(samples[name]) + 2))
            offset += len(moves)
        self.table = np.concatenate(tables).ravel() if tables else np.empty(0, np.int32)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases needed per text and language; texts are non-empty."""
        sizes = np.array([-(-len(t) // STRETCH) for t in texts])
        grid = np.full((sizes.sum(), STRETCH), self.width - 1, np.uint8)
        flat, firsts = grid.ravel(), np.concatenate(([0], np.cumsum(sizes)[:-1]))
        for first, t in zip(firsts, texts):
            flat[first * STRETCH:first * STRETCH + len(t)] = self.code[t]
        steps = np.ascontiguousarray(grid.T)
        out = np.empty((len(texts), len(self.languages)))
        for i, root in enumerate(self.roots):
            state = np.full(len(grid), root, np.int32)
            count = np.zeros(len(grid), np.int32)
            for codes in steps:
                state *= self.width
                state += codes
                state = self.table.take(state)
                count += state >> 30
                state &= NEW - 1
            out[:, i] = np.add.reduceat(count, firsts)
        return out

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        found, score = ["und"] * len(texts), np.zeros(len(texts))
        waiting, held = [], 0

        def flush():
            if not waiting:
                return
            rates = self.phrases([t for _, t in waiting]) * np.array(self.cost)
            order = np.argsort(rates, axis=1, kind="stable")
            for (i, _), rate, best in zip(waiting, rates, order):
                found[i] = self.languages[best[0]]
                score[i] = 1 - rate[best[0]] / rate[best[1]] if len(best) > 1 else 1.0

        for i, text in enumerate(texts):
            if self.languages and text is not None and any(map(str.isalpha, text)):
                waiting.append((i, letters_only(text)))
                held += len(waiting[-1][1])
                if held > GROUP_BYTES:
                    flush()
                    waiting, held = [], 0
        flush()
        return pd.DataFrame({"lang_pred": found, "score": score})


def fit_languages(labelled: DataFrame, sample_rows: int = 100, sample_chars: int = 1000,
                  sample_bytes: int = 40_000) -> CrossParser:
    """One automaton per non-null ``lang`` of ``labelled`` (``text, lang``) from a bounded sample of its texts.

    The sample is the rows with the smallest hash of their text, so it doesn't
    depend on how the table is stored.  Languages without a letter are not learned.
    """
    clean = labelled.where("lang is not null and text is not null").select(
        "lang", F.substring("text", 1, sample_chars).alias("text"), F.xxhash64("text").alias("h"))
    ranked = clean.where(F.col("text").rlike(r"\p{L}")).distinct().withColumn(
        "r", F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))).where(F.col("r") <= sample_rows)
    samples: dict[str, bytes] = {}
    for row in ranked.orderBy("lang", "r").collect():
        samples[row.lang] = (samples.get(row.lang, b"") + letters_only(row.text).tobytes())[:sample_bytes]
    return CrossParser(samples)


def predict_language(docs: DataFrame, parser: CrossParser, text: Column | str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of these names.

    ``lang_pred`` is ``und`` for a null text or one without a letter, else a learned
    language.  ``score`` is how many phrases fewer than the second-best language it
    needed, as a share (0 for ``und``).  Equal counts go to the first in name order.
    """
    bound_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(parser)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.value.predict(texts)

    return docs.drop("lang_pred", "score").withColumn("_p", predict(text)).select("*", "_p.*").drop("_p")
