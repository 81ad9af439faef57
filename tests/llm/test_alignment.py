"""Alignment of two tokenizers equals a direct comparison of both libraries' tokens."""

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tests.llm.test_byte_pairs import ODD
from tidewell.llm import alignment as al
from tidewell.llm.tables import read_table
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def direct(texts):
    """Groups and links of every text, found token by token."""
    one, two = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    size = {i: len(token) for token, i in al.read_byte_level(BYTES).items()}
    out = []
    for text in texts:
        whole = " " + (text or "")
        a = one.encode(whole, add_special_tokens=False).ids
        b = two.encode(text or "")
        b_text = b"".join(bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b)
        if not text or b_text != whole.encode():
            out.append(([], [], "", []))
            continue
        a_ends, b_ends, at = {}, {}, 0
        for n, i in enumerate(a):
            at += size[i]
            a_ends[at] = n
        at = 0
        for n, i in enumerate(b):
            at += 1 if two.is_byte(i) else len(two.id_to_piece(i).replace("▁", " ").encode())
            b_ends[at] = n
        borders = sorted(a_ends.keys() & b_ends.keys())
        groups, x, y = [], 0, 0
        for end in borders:
            groups.append(",".join(map(str, a[x:a_ends[end] + 1])) + "|" + ",".join(map(str, b[y:b_ends[end] + 1])))
            x, y = a_ends[end] + 1, b_ends[end] + 1
        out.append((a, b, ";".join(groups), [(a[a_ends[e]], b[b_ends[e]]) for e in borders]))
    return out


def check(docs, texts):
    expected = direct(texts)
    aligned = al.align_tokens(docs, BYTES, PIECES).cache()
    for row in aligned.collect():
        a, b, groups, _ = expected[row.doc_id]
        assert (row.a_ids, row.b_ids) == (a, b)
        assert hashlib.sha256(row.groups).digest() == hashlib.sha256(groups.encode()).digest()
    links = aligned.select("doc_id", al.linked_ids("a").alias("a_ids"), al.linked_ids("b").alias("b_ids"))
    counts = Counter(link for *_, found in expected for link in found)
    found = al.count_links(links)
    assert {(a, b): n for a, b, n in found.collect()} == counts
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    rows = {r.doc_id: (r.n_best, r.count_sum) for r in al.weigh_links(links, found).collect()}
    assert rows == {i: (sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found)) for i, (*_, found) in enumerate(expected)}


def test_odd_texts(spark):
    texts = [*ODD, "▁", "a▁b", "twice over", "twice over", "a  b\n\n  c", "a\x01b \x01 c", "\x01"]
    check(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, a_ids int").repartition(3), texts)


def test_corpus(spark):
    from tests.conftest import scale_dir
    texts = [r.text for r in read_table(spark, scale_dir(), "documents").collect()]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), texts)


def test_nothing_to_align(spark):
    for rows in ([], [(1, None)]):
        links = al.align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), BYTES, PIECES).select("doc_id", "a_ids", "b_ids")
        assert [tuple(r) for r in al.weigh_links(links, al.count_links(links)).collect()] == [(1, 0, 0)] * len(rows)
