"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    Rows,
    generate_edge_case_rows,
    to_row_multiset,
    documents,
    apply_random_edits,
    lowercase_ascii,
    numbered,
    generate_words,
    split_on_whitespace,
    with_conflicting_columns,
)
from wagebasket.llm.components import connected_components
from wagebasket.llm.jaccard_join import JaccardJoin, SimilarityConfig, TuningConfig
from wagebasket.llm.prefix_signatures import signatures
from wagebasket.operators.sizing import Limits

LOW_MEMORY_TUNING = TuningConfig(
    (2, 5), 3000, block_bytes=4000, limits=Limits(group_rows=50, broadcast_bytes=0)
)


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_on_whitespace(lowercase_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[i : i + shingle_size]) for i in starts)


def is_similar(left: set, right: set, threshold_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def find_connected_components(n_nodes: int, edges) -> list[frozenset[int]]:
    components = [frozenset([n]) for n in range(n_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def generate_near_duplicate_clusters(seed: int) -> Rows:
    """Generate star and chain clusters with many pairs above and below any typical threshold."""
    rng, texts = random.Random(seed), []
    for length in (8, 40, 120):
        base_words = chain_words = generate_words(rng, length, 50)
        for _ in range(15):
            chain_words = apply_random_edits(rng, chain_words, 1, 50)
            texts += [
                apply_random_edits(rng, base_words, rng.randint(0, 5), 50),
                chain_words,
            ]
    return [
        (1000 + n, " ".join(words))
        for n, words in enumerate(rng.sample(texts, len(texts)))
    ]


@pytest.mark.parametrize(
    ("similarity", "tuning"),
    [
        (SimilarityConfig(), TuningConfig()),
        (SimilarityConfig(3, 90), LOW_MEMORY_TUNING),
        (SimilarityConfig(1, 60), TuningConfig((3,), 5000)),
    ],
)
def test_components_match_brute_force(spark, similarity, tuning):
    rows = generate_edge_case_rows() + generate_near_duplicate_clusters(1)
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_similar(shingle_sets[a], shingle_sets[b], similarity.percent)
    ]
    components = find_connected_components(len(rows), edges)
    min_ids = {
        component: min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    }

    docs = with_conflicting_columns(documents(spark, rows))
    join = JaccardJoin(docs, similarity, tuning)
    assert to_row_multiset(join.components()) == Counter(
        (doc_id, len(shingle_set), min_ids[component], len(component))
        for (doc_id, _), shingle_set, component in zip(rows, shingle_sets, components)
    )
    deduplicated = join.deduplicated()
    assert deduplicated.columns == docs.columns
    assert to_row_multiset(deduplicated, "doc_id") == Counter(zip(min_ids.values()))


@pytest.mark.parametrize("tuning", [TuningConfig(), LOW_MEMORY_TUNING])
def test_finds_all_links_between_distinct_shingle_sets(spark, tuning):
    rows = generate_near_duplicate_clusters(2)
    representative_ids = {}
    for doc_id, text in sorted(rows):
        representative_ids.setdefault(shingles(text, 3), doc_id)
    expected = Counter(
        (
            representative_ids[left],
            representative_ids[right],
            len(left & right) / len(left | right),
        )
        for left, right in combinations(representative_ids, 2)
        if is_similar(left, right, 80)
    )
    join = JaccardJoin(documents(spark, rows), SimilarityConfig(3, 80), tuning)
    assert to_row_multiset(join.links()) == expected
    assert to_row_multiset(join.membership()) == Counter(
        (n, representative_ids[shingles(text, 3)]) for n, text in rows
    )


def test_link_counts_match_brute_force(spark):
    rows = generate_edge_case_rows() + generate_near_duplicate_clusters(3)
    shingle_sets = [shingles(text, 3) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    degrees = Counter(
        n
        for a, b in pairs
        if is_similar(shingle_sets[a], shingle_sets[b], 80)
        for n in (a, b)
    )
    join = JaccardJoin(
        with_conflicting_columns(documents(spark, rows)), SimilarityConfig(3, 80)
    )
    assert to_row_multiset(join.link_counts()) == Counter(
        (row[0], degrees[n]) for n, row in enumerate(rows)
    )


@pytest.fixture
def verified_rows(monkeypatch) -> list[int]:
    """Record the number of shingle sets passed to each verification round."""
    counts, original_verify = [], JaccardJoin._verify

    def verify_spy(self, tiles, spanning):
        counts.append(tiles.count())
        return original_verify(self, tiles, spanning)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, verified_rows):
    rng = random.Random(4)
    base_words = generate_words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, base_words, 1)) for _ in range(3000)]
    join = JaccardJoin(
        numbered(spark, texts), tuning=TuningConfig(slice_shingles=2**15)
    )
    assert to_row_multiset(join.components(), "component_id") == {(0,): 3000}
    assert sum(verified_rows) < 8 * 3000


def make_two_similar_clusters(cluster_size: int) -> list[str]:
    """Build near-duplicates of two texts that share 124 words and have 6 unique words each."""
    body = " ".join(f"body{n}" for n in range(124))
    suffixes = [
        " ".join(f"{variant}{n}" for n in range(6)) for variant in ("old", "new")
    ]
    return [
        f"{body} {suffixes[n // cluster_size]} serial{n}"
        for n in range(2 * cluster_size)
    ]


def test_large_clusters_just_below_threshold_are_not_cross_compared(
    spark, verified_rows
):
    docs = numbered(spark, make_two_similar_clusters(1500))
    join = JaccardJoin(
        docs, SimilarityConfig(1, 90), TuningConfig(slice_shingles=2**15)
    )
    assert to_row_multiset(join.components(), "component_id") == {
        (0,): 1500,
        (1500,): 1500,
    }
    assert sum(verified_rows) < 3 * 3000


@pytest.mark.parametrize(
    "limits", [Limits(), Limits(group_rows=100, broadcast_bytes=0)]
)
def test_finds_single_link_between_two_large_clusters(spark, verified_rows, limits):
    texts = make_two_similar_clusters(300) + ["very often seen over here"] * 700
    # Make the first text the hub so that comparing against the hub does not find the link.
    texts[0] += " seen over here"
    # Two more shared words raise the similarity to 126/140. They are too frequent for a signature.
    for i in (7, 477):
        texts[i] += " very often"
    tuning = TuningConfig(slice_shingles=2**15, limits=limits)
    join = JaccardJoin(numbered(spark, texts), SimilarityConfig(1, 90), tuning)
    assert to_row_multiset(join.components(), "component_id") == {
        (0,): 600,
        (600,): 700,
    }
    assert verified_rows[-1] == 2


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join("abcdefghij"[:size]) for size in (10, 9, 7, 6)]
    components = JaccardJoin(
        numbered(spark, texts), SimilarityConfig(1, 90)
    ).components()
    assert set(to_row_multiset(components, "doc_id", "component_id")) == {
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    }


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 100])
def test_sets_at_similarity_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        union_size = int(rng.choice([rng.integers(1, 20), rng.integers(20, 300)]))
        tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        frequencies = rng.integers(rng.integers(2, 30), 31, union_size)
        # Worst case: the tokens that appear in only one set are the rarest.
        unshared = np.argsort(frequencies, kind="stable")[
            : union_size * (100 - percent) // 100
        ]
        exclusions = np.split(
            rng.permutation(unshared), [rng.integers(len(unshared) + 1)]
        )
        set_indices = [
            np.delete(np.arange(union_size), excluded) for excluded in exclusions
        ]
        left, right = (
            signatures(tokens[idx], frequencies[idx], len(idx), percent, (9, 19))
            for idx in set_indices
        )
        assert np.intersect1d(left, right).size


def test_frequent_tokens_form_signatures_only_in_combinations():
    tokens = np.sort(np.random.default_rng(1).integers(0, 2**64, 500, np.uint64))
    rare, frequent = (
        signatures(tokens, np.full(500, n), 500, 90, (16, 1024)) for n in (2, 5000)
    )
    assert rare.tolist() == tokens[:51].tolist()
    assert not np.isin(frequent, tokens).any()
    assert len(frequent) < 1500


def test_connected_components_handles_large_path_and_star_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((n, n + 1) for n in range(300, 380))]
    edges += [(n, 499) for n in range(400, 499)] + [(390, 390)]
    roots = connected_components(spark.createDataFrame(edges, "low long, high long"))
    components = find_connected_components(500, edges)
    assert to_row_multiset(roots) == Counter(
        (n, min(c)) for n, c in enumerate(components) if n != min(c)
    )
