"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from wagebasket.folders import checkpoint_to_parquet
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits

_EDGE_COLUMNS = ["low", "high"]


def connected_components(
    edges: DataFrame,
    previous_roots: DataFrame | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has integer columns `low` and `high` and is evaluated once. `previous_roots` is an
    earlier result whose components may be merged by the new edges.

    Each iteration links every node to its smallest neighbour, contracts the resulting trees and
    keeps only edges between different trees. Two iterations at least halve the node count. Minima
    use map-side aggregation and joins are salted, so nodes may have arbitrarily high degree.
    """
    roots = previous_roots
    edges = _canonicalize_edges(edges)
    if previous_roots is not None and not edges.isEmpty():
        edges = _canonicalize_edges(
            follow(edges, _EDGE_COLUMNS, previous_roots, limits)
        )
    while roots is None or not edges.isEmpty():
        tree_roots = _find_tree_roots(edges, limits)
        if roots is None:
            roots = tree_roots
        else:
            roots = checkpoint_to_parquet(
                follow(roots, ["root"], tree_roots, limits).unionByName(tree_roots)
            )
        edges = _canonicalize_edges(follow(edges, _EDGE_COLUMNS, tree_roots, limits))
    return roots


def follow(
    rows: DataFrame,
    columns: list[str],
    roots: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Replace the node IDs in `columns` with their roots, using joins that tolerate any key skew."""
    for name in columns:
        root_lookup = roots.select(col("node").alias(name), col("root").alias("_root"))
        joined = join_skewed(rows, root_lookup, [name], "left", limits)
        rows = joined.withColumn(name, coalesce("_root", name)).select(rows.columns)
    return rows


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints, drop self-loops, deduplicate and checkpoint the result."""
    ordered = edges.select(
        least(*_EDGE_COLUMNS).alias("low"), greatest(*_EDGE_COLUMNS).alias("high")
    )
    return checkpoint_to_parquet(ordered.filter("low < high").distinct())


def _find_tree_roots(edges: DataFrame, limits: Limits) -> DataFrame:
    """Link each node to its smallest neighbour, then apply pointer jumping until convergence."""
    parents = checkpoint_to_parquet(
        edges.groupBy("high").agg(F.min("low")).toDF("node", "root")
    )
    while True:
        with_previous_parent = parents.withColumn("parent", col("root"))
        parents = checkpoint_to_parquet(
            follow(with_previous_parent, ["root"], parents, limits)
        )
        if parents.filter("root != parent").isEmpty():
            return parents.select("node", "root")
