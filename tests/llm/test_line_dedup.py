"""Line dedup equals a direct search for repeated runs over small made-up texts."""

import random

from tidewell.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, n_chars long, place string, lines_removed string"


def direct(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        if text is None:
            out[doc_id, text] = None
            continue
        lines = text.split("\n")
        written = [i for i, x in enumerate(lines) if x.strip(" ")]
        size, gone = min(window, len(written)), set()
        for i in range(len(written) - size + 1 if size else 0):
            run = tuple(lines[j] for j in written[i:i + size])
            if run in seen:
                gone.update(written[i:i + size])
            seen.add(run)
        out[doc_id, text] = "" if gone and len(gone) == len(written) else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_equals_direct_search(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c", "dd", "common", "", " "], [1, 1, 1, 1, 4, 1, 1], k=rng.randrange(1, 14)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "\n\n"), (403, "only"), (404, "only"), (405, "x\n" * 3000), (None, "k\nl\nm"), (406, "k\nl\nm"), (400, None), (1, rows[1][1])]
    for window in (1, 2, 3):
        got = drop_repeated_lines(spark.createDataFrame([(*r, 7, "p", "clash") for r in rows], SCHEMA), window).collect()
        want = direct(rows, window)
        assert len(got) == len(rows)
        assert sorted(map(repr, (r.text for r in got))) == sorted(repr(want[r]) for r in rows)
        assert all(r.text == want[r.doc_id, t] for r in got for d, t in rows if d == r.doc_id and r.doc_id not in (1, 400))
        assert all(r.n_chars == (7 if not r.lines_removed else len(r.text)) for r in got)


def test_single_repeated_line_between_new_ones(spark):
    passage = "one long passage on a single line " * 20
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\n{passage}\nd"), (3, f"{passage}\n\ne")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, rows[0][1], 0), (2, "c\nd", 1), (3, "\ne", 1)]


def test_empty(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
