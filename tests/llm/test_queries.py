"""Digests of the corpus queries agree with direct computation over the small tables."""

import hashlib
import os

from tests.conftest import scale_dir
from tidewell.llm import queries
from tidewell.llm.personal_data import KINDS, fixed_forms


def test_personal_data_digest(spark):
    docs = spark.read.parquet(os.path.join(scale_dir(), "documents.parquet")).collect()
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, scale_dir()).collect()}
    assert len(got) == len(docs)
    for doc in docs:
        spans = sorted(fixed_forms(doc.text or ""), key=lambda s: (KINDS.index(s[0]), s[1]))
        row = got[doc.doc_id]
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()
        assert {"%s:%d:%d" % s for s in spans} <= set(row.spans.split(",")) | {""}


def test_documents_are_all_returned(spark):
    n = spark.read.parquet(os.path.join(scale_dir(), "documents.parquet")).count()
    assert queries.document_languages(spark, scale_dir()).count() == n
    assert queries.documents_without_repeated_lines(spark, scale_dir()).count() == n
