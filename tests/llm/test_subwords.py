"""The cache of encoded words."""

from __future__ import annotations

import gc
import re

import numpy as np

from tidewell.llm.subwords import WordCache


def test_encoding_many_words_starts_no_search_for_cycles():
    def learn(words: list[str]) -> list[bytes]:
        held = [[word] for word in words]  # enough lists to start a search, were it on
        return [np.int32(len(word)).tobytes() for [word] in held]

    searches = []
    cache = WordCache(re.compile("  "), str.split, learn)
    gc.callbacks.append(lambda phase, info: searches.append(phase))
    try:
        ids = cache.encode([" ".join(map(str, range(50_000)))])
        during = len(searches)
    finally:
        gc.callbacks.pop()
    assert (len(ids[0]), during, gc.isenabled()) == (50_000, 0, True)


def test_each_distinct_word_is_looked_up_once():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    cache = WordCache(re.compile("  "), re.compile(" *[^ ]+| +").findall, lambda words: [np.int32(len(w)).tobytes() for w in words])
    cache.known = Counted()
    ids = cache.encode(["ab c " * 1000 + "é", "", "x  y", "c c"])
    assert ids.to_pylist() == [[2, *[2, 3] * 999, 2, 2], [0], [1, 3], [1, 2]]
    assert cache.known.lookups < 10
