"""Test candidate pair coverage in tiles and candidate pruning by overlap bound."""

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.corpora import to_row_multiset
from wagebasket.llm.overlap_bound import filter_by_overlap_bound
from wagebasket.llm.tiles import Tiler
from wagebasket.operators.sizing import Limits


@pytest.mark.parametrize("among_apart", [True, False])
def test_tiles_cover_all_candidate_pairs_with_bounded_size(spark, among_apart):
    flagged_nodes = range(30)
    other_nodes = range(30, 100)
    rows = [(1, node, 10, node in flagged_nodes) for node in range(100)]
    members_df = spark.createDataFrame(
        rows, "hub long, node long, weight long, is_apart boolean"
    )
    tiles = defaultdict(list)
    for row in Tiler(100, Limits()).crossing(members_df, among_apart).collect():
        tiles[row.tile].append(row.node)

    covered_pairs = {
        pair for nodes in tiles.values() for pair in combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {
        *product(flagged_nodes, other_nodes),
        *(combinations(flagged_nodes, 2) if among_apart else ()),
    }
    assert len(tiles) == 3 * 7 + 6 * among_apart
    assert max(map(len, tiles.values())) < 40


def test_overlap_bound_retains_both_nodes_of_every_matching_pair(spark):
    rng, threshold_pct = random.Random(5), 80
    rows, matched_nodes = [], set()
    for hub in range(300):
        sides = {}
        for is_apart, offset in ((True, 100), (False, 200)):
            base_shingles = {*range(30), *range(offset, offset + rng.randint(0, 6))}
            sides[is_apart] = {
                offset + n: base_shingles
                ^ set(rng.sample(range(60), rng.randint(0, 4)))
                for n in range(5)
            }
            for node, shingles in sides[is_apart].items():
                shingle_bytes = np.array(sorted(shingles), np.int64).tobytes()
                rows.append((hub, node, is_apart, len(shingles), shingle_bytes))
        for (a, shingles_a), (b, shingles_b) in product(
            sides[True].items(), sides[False].items()
        ):
            if 100 * len(shingles_a & shingles_b) >= threshold_pct * len(
                shingles_a | shingles_b
            ):
                matched_nodes |= {(hub, a), (hub, b)}

    schema = "hub long, node long, is_apart boolean, n_shingles long, shared binary"
    candidates = to_row_multiset(
        filter_by_overlap_bound(
            spark.createDataFrame(rows, schema), threshold_pct, Limits()
        ),
        "hub",
        "node",
    )
    assert matched_nodes <= set(candidates)
    assert len(candidates) < 1.5 * len(matched_nodes) < len(rows)
