"""Tests for the source divergence audit against a pure Python reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from barlytics.llm import divergence, queries, queries_sql, term_digests
from barlytics.llm.divergence import AuditSettings, audit_sources
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    count_row_values,
    generate_text,
    run_sql,
)


def corpus(spark, rows):
    schema = pa.schema(dict.fromkeys(("lang", "source", "text"), pa.string()))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = (
        lit("extra").alias(name)
        for name in (*CONFLICTING_COLUMNS, "digest", "term", "value", "rank")
    )
    return spark.createDataFrame(table).select("*", *extra_cols).repartition(3)


def expected(rows, settings: AuditSettings) -> Counter:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(term_counts: Counter, vocab: list[bytes]) -> dict[bytes, int]:
        total = sum(term_counts[term] + settings.smoothing for term in vocab)
        return {
            term: 1 + 10**9 * (term_counts[term] + settings.smoothing) // total
            for term in vocab
        }

    def compute_divergences(p: dict, q: dict) -> dict[bytes, int]:
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    result = Counter()
    for lang, sources in counts.items():
        vocab = [
            term
            for term, count in doc_freqs[lang].items()
            if count >= settings.min_documents
        ]
        baseline = compute_shares(sum(sources.values(), Counter()), vocab)
        source_shares = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, p in source_shares.items():
            other_sources, term_counts = (
                source_shares.keys() - {source},
                sources[source],
            )
            pairs = {
                name.encode(): sum(compute_divergences(p, source_shares[name]).values())
                for name in other_sources
            }
            terms = {
                t: score
                for t, score in compute_divergences(p, baseline).items()
                if term_counts[t] and p[t] > baseline[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, settings.top_terms),
            ):
                ranked = sorted((-score, item) for item, score in scores.items())[
                    :limit
                ]
                for rank, (neg_score, item) in enumerate(ranked, 1):
                    result[lang, source, part, item.decode(), -neg_score, rank] += 1
    return result


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    languages = ["en", "de", None]
    sources = ["hot"] * 6 + ["a", "B", "é", "𝒳", "ｚ", "", None]
    tied_text = "École école ÉCOLE it's x9y_z 𝒳 ｚ   " + " ".join("abcdefghijklmnop")
    return [
        *(
            (rng.choice(languages), rng.choice(sources), generate_text(40, seed))
            for seed in range(150)
        ),
        *[("en", "tied", tied_text)] * 4,
        *[
            ("en", "silent", None),
            ("en", "digits", "12 34"),
            ("xx", "a", "once"),
            ("xx", "b", ""),
        ],
        *[("alone", "a", "same " + "q" * 100_000)] * 3,
        ("de", "long", generate_text(150_000, 1)),
    ]


def test_edge_cases_and_ties_match_reference_with_small_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    monkeypatch.setattr(divergence, "TILE_TERMS", 20)
    rows = make_edge_case_corpus()
    settings = AuditSettings(min_documents=3)
    assert count_row_values(
        audit_sources(corpus(spark, rows), settings), "*"
    ) == expected(rows, settings)


def test_detects_and_resolves_digest_collisions(spark, monkeypatch):
    split_calls = []
    original_split = term_digests._split
    monkeypatch.setattr(
        term_digests,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    rows = make_edge_case_corpus()
    settings = AuditSettings(min_documents=3, digest_bits=4)
    assert count_row_values(
        audit_sources(corpus(spark, rows), settings), "*"
    ) == expected(rows, settings)
    assert len(split_calls) >= 2


def test_smoothed_shares_are_exact_for_large_counts(spark):
    counts = [0, 9_223_372_033, 9_223_372_034, 9_223_372_035, 10**13 + 7]
    total = 3 * 10**13
    df = spark.createDataFrame(
        pa.table({"n": counts, "total": [total] * 5, "terms": [9] * 5})
    )
    actual = [
        row[0]
        for row in df.select(divergence._smoothed_share(col("n"), "total", 2)).collect()
    ]
    assert actual == [1 + 10**9 * (count + 2) // (total + 18) for count in counts]


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(corpus(spark, [])).collect() == []


def test_rejects_settings_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        AuditSettings(smoothing=0)


def test_query_matches_reference_sql(spark, sample_dir):
    expected_rows = run_sql(queries_sql.SOURCE_DIVERGENCE, sample_dir)
    assert_same_rows(queries.source_divergence(spark, sample_dir), expected_rows)
