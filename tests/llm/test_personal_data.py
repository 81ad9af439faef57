"""Fixed forms equal their plain patterns; contexts learned from them find more. All data here is made up."""

import random
import re

from tidewell.llm.personal_data import IP, emails, find_personal_data, fixed_forms, luhn

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+){3}")
SCHEMA = "doc_id long, text string, value string"


def test_emails_equal_the_plain_pattern():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("ab.@@-% ", k=rng.randrange(16)))
        assert list(emails(text)) == [m.span() for m in EMAIL.finditer(text)], text


def test_addresses_equal_the_plain_pattern_and_long_digit_runs_stay_linear():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("0129..a ", k=rng.randrange(25)))
        assert [m.span() for m in IP.finditer(text)] == [m.span() for m in ADDRESS.finditer(text)], text
    assert not list(IP.finditer("7" * 2_000_000))


def test_fixed_forms():
    text = "é 4111 1111 1111 1111, 4111-1111-1111-1112 255.1.2.3 256.1.2.3 0.0.0.0001 +1 (743) 555-3824 +12 a@b.c"
    got = [(k, text[a:b]) for k, a, b in fixed_forms(text)]
    assert got == [("email", "a@b.c"), ("ip", "255.1.2.3"), ("ip", "0.0.0.0001"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824")]
    assert luhn("79927398713") and not luhn("79927398710")


def test_contexts_of_seeds_find_unseen_identifiers(spark):
    rows = [(i, f"word please call me at +1 (743) 555-{1000 + i} or so", "x") for i in range(20)]
    rows += [(50, "please call me at (743) 555-9999 now", "x"), (51, "a count of 7435558888 things", "x"),
             (52, None, "x"), (53, "", "x"), (50, "please call me at (743) 555-9999 now", "x"), (54, "x 1" * 50_000, "x")]
    got = sorted((r.doc_id, [(s.kind, s.start, s.end, s.base) for s in r.spans]) for r in
                 find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [s for i, s in got if i < 20] == [[("phone", 23, 40, True)]] * 20
    assert [s for i, s in got if i == 50] == [[("phone", 18, 32, False)]] * 2
    assert [s for i, s in got if 50 < i < 54] == [[]] * 3
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
