"""The named text queries on small tables, against plain Python."""

import hashlib
import re

import pytest

from strata.llm import queries


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = str(data_root / "sf0.01")
    return folder, {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_secret_spans(spark, tables):
    folder, texts = tables
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = sorted((m.start(), i, m.end(), kind) for i, (kind, (p, g, least)) in enumerate(patterns.items())
                       for m in re.finditer(p, texts[r.doc_id], re.ASCII) if len(m[g]) >= least)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[3] == k for s in spans) for k in patterns)
        assert r.base_sha256 == digest(",".join(f"{k}:{s}:{e}" for s, _, e, k in spans))
    assert any(r.n_assign or r.n_access or r.n_hex for r in rows)


def test_benchmark_overlap(spark, tables):
    folder, texts = tables
    rows = queries.benchmark_overlap(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert any(r.contaminated for r in rows)
    for r in rows:
        assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)
        assert (r.n_items > 0) == (r.n_hit > 0) == (r.items_sha256 != digest("")) == bool(r.spans)
