"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barlytics.llm import near_dedup, overlap_bounds, queries
from barlytics.llm.minhash import ShingleSets, SimilaritySettings
from barlytics.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import (
    Rows,
    count_row_values,
    documents,
    generate_text,
    run_sql,
    words,
)


def shingles(text: str | None) -> set:
    tokens = tuple((text or "").encode().lower().split())
    return {tokens[i : i + 5] for i in range(max(len(tokens) - 4, bool(tokens)))}


def expected(rows: Rows, threshold_pct: int) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and b not in components[a]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    result = Counter()
    for index, (doc_id, _) in enumerate(rows):
        canonical = min(
            components[index], key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i)
        )
        result[
            doc_id, len(shingle_sets[index]), rows[canonical][0], index == canonical
        ] += 1
    return result


def replace_random_words(base: list[str], num_edits: int, seed: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(base)), num_edits))
    return " ".join(
        f"x{seed}" if i in edit_positions else word for i, word in enumerate(base)
    )


def make_adversarial_corpus() -> Rows:
    base = words(200, 1)
    stream = words(400, 2)
    passage = words(60, 3)
    unique_words = [f"w{i}" for i in range(30)]
    texts = [
        *(replace_random_words(base, seed % 6, seed) for seed in range(90)),
        *(" ".join(stream[start : start + 100]) for start in range(0, 300, 6)),
        *(" ".join(passage + words(seed % 15, seed)) for seed in range(40)),
        *(" ".join(unique_words[:count]) for count in (21, 24, 30)),
        *(generate_text(50, seed) for seed in range(10, 30)),
        *[
            None,
            "",
            " \t\n",
            "One two",
            "one\tTWO ",
            "two one",
            "École",
            "école",
            "a a a a a a a",
        ],
        *[
            "a a a a a",
            generate_text(150_000, 4),
            generate_text(150_000, 4) + " and more",
        ],
    ]
    random.Random(0).shuffle(texts)
    edge_cases = [
        (None, " ".join(base)),
        (None, "alone"),
        (7, "id used twice"),
        *[(900, "repeated")] * 2,
    ]
    return [*enumerate(texts), *edge_cases]


def test_adversarial_corpus_matches_brute_force_with_small_tiles(spark, as_if_large):
    rows = make_adversarial_corpus()
    result_df = find_near_duplicates(
        documents(spark, rows), SimilaritySettings(85), tile_texts=8
    )
    assert count_row_values(result_df, "*") == expected(rows, 85)


@pytest.fixture
def moved(monkeypatch) -> dict[str, list]:
    """Capture the DataFrames of texts assigned to tiles and of shuffled shingles."""
    captured_dfs = {"texts": [], "shingles": []}

    def install_spy(module, name: str, kind: str, capture_output: bool) -> None:
        original = getattr(module, name)

        def spy(df, *args):
            result_df = original(df, *args)
            captured_dfs[kind].append(result_df if capture_output else df)
            return result_df

        monkeypatch.setattr(module, name, spy)

    install_spy(near_dedup, "_link_tiles", "texts", capture_output=False)
    install_spy(overlap_bounds, "_tally_shingles", "shingles", capture_output=True)
    install_spy(overlap_bounds, "_post_rarest", "shingles", capture_output=True)
    return captured_dfs


def test_pages_sharing_only_a_template_are_not_candidates(spark, monkeypatch):
    def make_page(page_id: int, num_unique_words: int) -> str:
        template = [f"t{i}" for i in range(104)]
        return " ".join(template + [f"p{page_id}w{i}" for i in range(num_unique_words)])

    candidate_dfs = []

    def tiles_to_visit_spy(texts_df, similarity):
        assignments_df = overlap_bounds.tiles_to_visit(texts_df, similarity)
        candidate_dfs.append(assignments_df.select("node").join(texts_df, "node"))
        return assignments_df

    monkeypatch.setattr(near_dedup, "tiles_to_visit", tiles_to_visit_spy)
    # Each pair has 119 and 140 shingles, so its Jaccard similarity is exactly at the threshold.
    pairs = [
        make_page(page_id, num_unique)
        for page_id in range(-4, 0)
        for num_unique in (19, 40)
    ]
    pages = [make_page(page_id, 10 + page_id % 20) for page_id in range(200)]
    rows = list(enumerate(pages + pairs))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilaritySettings(85), tile_texts=8
    )
    assert count_row_values(result_df, "*") == expected(rows, 85)
    tile_counts = count_row_values(candidate_dfs[0], "text")
    assert not any(tile_counts[text,] for text in pages)


def test_shuffle_scales_linearly_for_near_duplicates_sharing_a_template(spark, moved):
    def count_shuffled_rows(num_docs: int) -> np.ndarray:
        template = " ".join(f"t{i}" for i in range(150))
        shared = [
            " ".join(f"p{n // 2}w{i}" for i in range(25)) for n in range(num_docs)
        ]
        rows = [(n, f"{template} {shared[n]} own{n}") for n in range(num_docs)]
        actual = count_row_values(
            find_near_duplicates(documents(spark, rows)), "doc_id", "component_id"
        )
        assert actual == Counter((n, n - n % 2) for n in range(num_docs))
        counts = [sum(df.count() for df in dfs) for dfs in moved.values()]
        for dfs in moved.values():
            dfs.clear()
        return np.array(counts)

    baseline_counts = count_shuffled_rows(1_000)
    scaled_counts = count_shuffled_rows(5_000)
    assert all(baseline_counts > 0) and all(scaled_counts <= 6 * baseline_counts)
    assert scaled_counts[0] <= 4 * 5_000


def test_finds_borderline_matches_across_tiles(spark, moved):
    """With 100 template and 13 other shingles, 100/126 misses the threshold but 101/125 meets it."""
    template = [f"t{i}" for i in range(104)]
    first_words = [f"first{n // 2 if n < 60 else n}" for n in range(90)]
    suffixes = [
        [word, *(f"p{n}w{i}" for i in range(12))] for n, word in enumerate(first_words)
    ]
    rows = [(n, " ".join(template + suffix)) for n, suffix in enumerate(suffixes)]
    result_df = find_near_duplicates(documents(spark, rows), tile_texts=8)
    assert count_row_values(result_df, "*") == expected(rows, 80)
    assert result_df.filter("kept").count() == 60 and len(moved["texts"]) == 2


def test_finds_incidental_matches_among_variants_without_base_text(spark, moved):
    base = [f"w{i}" for i in range(100)]
    rows = [
        (seed, replace_random_words(base, 2 + seed % 2, seed)) for seed in range(300)
    ]
    result_df = find_near_duplicates(documents(spark, rows), tile_texts=16)
    assert count_row_values(result_df, "*") == expected(rows, 80)
    assert len(moved["texts"]) == 2


def test_query_matches_brute_force(spark, sample_dir):
    table = run_sql("SELECT doc_id, text FROM documents", sample_dir)
    rows = list(zip(*table.to_pydict().values()))
    assert count_row_values(
        queries.near_duplicates(spark, sample_dir), "*"
    ) == expected(rows, 85)


def test_minhash_values_collide_independently_at_jaccard_rate():
    texts = []
    for pair_id in range(400):
        tokens = [f"p{pair_id}w{i}" for i in range(104)]
        texts += [" ".join(tokens), " ".join(tokens[:84])]
    signatures = ShingleSets.of(pa.array(texts), 5).signatures(64)
    matches = np.sum(signatures[::2] == signatures[1::2], axis=1)
    assert matches.mean() == pytest.approx(64 * 0.8, abs=0.6)
    assert matches.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.25)
    assert matches.min() >= SimilaritySettings(80).min_matches


def test_texts_without_words_have_no_signature():
    assert ShingleSets.of(pa.array(["", None, " "]), 5).signatures(64).shape == (0, 64)


def test_rejects_threshold_too_low_for_signature_length():
    assert SimilaritySettings(100).min_matches == 64
    with pytest.raises(ValueError, match="coordinates"):
        SimilaritySettings(percent=10)
