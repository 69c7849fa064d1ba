"""Tests that compare secret detection with reference regular expressions. All secrets in this file are fake."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beatbook.llm import jobs
from beatbook.llm.tables import read
from tests.llm.helpers import make_documents_df, read_sample_rows, table

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_assignment_span_includes_key_and_requires_min_value_length(spark, tmp_path):
    texts = [
        f'😀 token = "{"a1" * 12}"',
        f"Secret:AKIA{'Z' * 16}",
        "password = 12345 passwd=123456",
    ]
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    expected = [
        (0, 1, 0, 1, "assign:2:35,hex:11:35"),
        (1, 1, 1, 0, "assign:0:27,access:7:27"),
        (2, 1, 0, 0, "assign:17:30"),
    ]
    assert sorted(map(tuple, jobs.secret_spans(spark, str(tmp_path)).collect())) == [
        (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for *counts, serialized_spans in expected
    ]


def test_sample_corpus_secret_spans_match_reference(spark, data_dir):
    results_by_id = {
        row.doc_id: row for row in jobs.secret_spans(spark, data_dir).collect()
    }
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        assert tuple(results_by_id[doc_id]) == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
