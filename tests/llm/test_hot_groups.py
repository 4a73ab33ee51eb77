"""Data skew tests: one row, line or node dominates, and neither join side can be broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import greatest, lit

from tests.llm.corpora import to_row_multiset, documents, numbered
from tests.plans import max_partition_fraction
from wagebasket.folders import pin
from wagebasket.llm import line_dedup
from wagebasket.llm.components import follow
from wagebasket.llm.jaccard_join import JaccardJoin, TuningConfig
from wagebasket.operators.sizing import Limits

pytestmark = pytest.mark.usefixtures("like_a_large_run")

NO_BROADCAST = Limits(group_rows=20, broadcast_bytes=0)
FOOTER = "the footer of every page"


@pytest.fixture
def sorted_lines(monkeypatch) -> list:
    """Capture the range-partitioned lines from each line deduplication run."""
    captured = []
    original_open_runs = line_dedup._open_runs

    def open_runs_spy(partitioned_lines):
        captured.append(partitioned_lines)
        return original_open_runs(partitioned_lines)

    monkeypatch.setattr(line_dedup, "_open_runs", open_runs_spy)
    return captured


def test_root_lookup_for_hot_node_is_spread_across_tasks(spark):
    rows = spark.range(1000).withColumn("node", greatest("id", lit(900)))
    roots = spark.createDataFrame([(900, 7), (950, 7)], "node long, root long")
    resolved = follow(rows, ["node"], roots, NO_BROADCAST)
    assert dict(resolved.collect()) == {
        n: 7 if n <= 900 or n == 950 else n for n in range(1000)
    }
    assert max_partition_fraction(resolved) < 1 / 3


def test_hub_to_tile_join_is_spread_across_tasks(spark):
    join = JaccardJoin(
        numbered(spark, [FOOTER, FOOTER]), tuning=TuningConfig(limits=NO_BROADCAST)
    )
    tiles = spark.range(1000).withColumn("node", lit(join._nodes.first().node))
    tiles_with_sets = join._with_sets(tiles)
    assert to_row_multiset(tiles_with_sets, "id", "n_shingles") == Counter(
        (n, 1) for n in range(1000)
    )
    assert max_partition_fraction(tiles_with_sets) < 1 / 3


def test_duplicate_row_is_sorted_once_per_task_and_rewritten_in_parallel(
    spark, sorted_lines
):
    rows = [(1, FOOTER)] + [(None, f"own\n{FOOTER}")] * 1000
    docs = pin(documents(spark, rows, 20).selectExpr("*", "map(1, 2) AS tags"))
    cleaned = line_dedup.apply_keep_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs), NO_BROADCAST
    )
    assert to_row_multiset(cleaned, "doc_id", "text") == {
        (1, FOOTER): 1,
        (None, "own"): 1000,
    }
    assert sorted_lines[0].count() == 21
    assert max_partition_fraction(cleaned) < 1 / 3


def test_hot_line_in_null_id_documents_spans_range_partitions(spark, sorted_lines):
    rows = [(1, FOOTER)] + [(None, f"{n}\n{FOOTER}") for n in range(1000)]
    cleaned = line_dedup.drop_shared_lines(documents(spark, rows))
    assert to_row_multiset(cleaned, "text") == Counter(
        zip([FOOTER, *map(str, range(1000))])
    )
    assert max_partition_fraction(sorted_lines[0]) < 1 / 3
