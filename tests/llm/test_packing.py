"""Test best-fit packing under source and duplicate constraints."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, shiftright

from tests.llm.corpora import (
    generate_edge_case_rows,
    to_row_multiset,
    documents,
    split_on_whitespace,
    with_conflicting_columns,
)
from wagebasket.llm import jobs
from wagebasket.llm.packing import BinConstraints, pack_documents

SCHEMA = "doc_id long, source string, family long, size long"


def pack(spark, rows, constraints, partitions=3, **kwargs):
    docs_df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return pack_documents(docs_df, constraints, col("size"), col("family"), **kwargs)


def validate_bins(placements, constraints: BinConstraints) -> list[list]:
    """Assert that every bin satisfies the constraints and return each bin's chunks in order."""
    bins = defaultdict(list)
    for chunk in sorted(placements, key=lambda chunk: (chunk.bin_id, chunk.bin_offset)):
        assert chunk.bin_offset == sum(
            previous.n_tokens for previous in bins[chunk.bin_id]
        )
        bins[chunk.bin_id].append(chunk)
    for chunks in bins.values():
        assert (
            chunks[0].bin_tokens
            == sum(chunk.n_tokens for chunk in chunks)
            <= constraints.capacity
        )
        for column, limit in (("source", constraints.per_source), ("cluster", 1)):
            counts = Counter(
                chunk[column] for chunk in chunks if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return list(bins.values())


def test_packing_matches_best_fit_decreasing_reference(spark):
    rng = random.Random(1)
    constraints = BinConstraints(capacity=500, per_source=2)
    sizes = rng.sample(range(1, 400), 250)
    rows = [
        (n, rng.choice("aabc"), rng.randrange(12), size) for n, size in enumerate(sizes)
    ]

    expected = []
    for row in sorted(rows, key=lambda row: -row[3]):
        compatible_bins = [
            bin_rows
            for bin_rows in expected
            if sum(other[3] for other in bin_rows) + row[3] <= 500
            and sum(other[1] == row[1] for other in bin_rows) < 2
            and all(other[2] != row[2] for other in bin_rows)
        ]
        if compatible_bins:
            max(
                compatible_bins,
                key=lambda bin_rows: sum(other[3] for other in bin_rows),
            ).append(row)
        else:
            expected.append([row])

    bins = validate_bins(pack(spark, rows, constraints).collect(), constraints)
    actual = [[chunk.doc_id for chunk in bin_rows] for bin_rows in bins]
    assert actual == [[row[0] for row in bin_rows] for bin_rows in expected]


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark):
    rows = generate_edge_case_rows()
    constraints = BinConstraints(capacity=100, per_source=2)
    expected = Counter()
    for doc_id, text in rows:
        size = len(split_on_whitespace(text)) + 1
        expected.update(
            (doc_id, start, min(100, size - start)) for start in range(0, size, 100)
        )
    docs_df = with_conflicting_columns(documents(spark, rows))
    placements = pack_documents(docs_df, constraints, pool_pieces=40).collect()
    validate_bins(placements, constraints)
    assert (
        Counter((p.doc_id, p.first_token, p.n_tokens) for p in placements) == expected
    )


def test_hot_key_is_balanced_across_pools_regardless_of_row_order(spark):
    rows = [(0, "hot", 0, 10)] * 301 + [(n, None, None, n % 50) for n in range(1, 600)]
    rows.append((600, None, None, None))
    constraints = BinConstraints(capacity=64)
    packed_df = pack(spark, rows, constraints, pool_pieces=100)
    validate_bins(packed_df.collect(), constraints)
    counts_by_pool = to_row_multiset(
        packed_df.filter("doc_id = 0"), shiftright("bin_id", 24)
    )
    assert counts_by_pool.total() == 301 and set(counts_by_pool.values()) == {33, 34}
    assert to_row_multiset(packed_df) == to_row_multiset(
        pack(spark, rows[::-1], constraints, partitions=5, pool_pieces=100)
    )


def test_bin_utilisation_exceeds_98_percent(spark, sample_dir):
    bins = validate_bins(
        jobs.packed_sequences(spark, sample_dir).collect(), BinConstraints()
    )
    assert sum(chunks[0].bin_tokens for chunks in bins) > 0.98 * 2048 * len(bins)


def test_rejects_invalid_constraints():
    with pytest.raises(ValueError, match="at least 1"):
        BinConstraints(per_source=0)


def test_source_skew_does_not_leave_bins_underfilled(spark):
    rng = random.Random(2)
    constraints = BinConstraints(capacity=1000, per_source=3)
    rows = [
        (n, "hot" if n % 3 == 0 else f"s{n % 40}", n, rng.randint(1, 400))
        for n in range(3000)
    ]
    bins = validate_bins(pack(spark, rows, constraints).collect(), constraints)
    assert sum(size for *_, size in rows) > 0.99 * 1000 * len(bins)
