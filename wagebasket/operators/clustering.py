"""K-means whose result depends on neither the order of the rows nor their partitioning.

MLlib's k-means draws its start per partition, so it would give a different answer whenever the
cluster or the files changed. Each pass here is one aggregation that returns only the centres.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, get, lit

from wagebasket.folders import pin
from wagebasket.operators.ordering import running_total

# Executors then need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Coordinates are summed as whole multiples of this and of its square, because whole numbers add up
# alike in any order.
_GRID = 2.0**-32
_BATCH_SUMS_SCHEMA = "cluster int, axis int, size long, coarse long, fine long, lowest_id long, newcomers long"


class _RangeAssigner(NamedTuple):
    """A split by position: each cluster starts at one of `starts`."""

    starts: list[int]

    def assign(self, points: pd.DataFrame) -> np.ndarray:
        return np.searchsorted(self.starts, points["position"], side="right") - 1


class _CentroidAssigner(NamedTuple):
    """A split that gives each point its nearest centre."""

    centres: list[list[float]]

    def distances(self, points: pd.DataFrame) -> np.ndarray:
        return np.linalg.norm(
            np.stack(points["vector"])[:, None] - self.centres, axis=2
        )

    def assign(self, points: pd.DataFrame) -> np.ndarray:
        return self.distances(points).argmin(axis=1)


_Assigner = _RangeAssigner | _CentroidAssigner


class _Cluster(NamedTuple):
    index: int
    lowest_id: int
    newcomers: int
    mean: list[float]


def k_means(
    points: DataFrame,
    id_column: str,
    vector: str,
    k: int,
    start_order: str,
    unsettled_share: float = 0.005,
) -> DataFrame:
    """Split points into `k` non-empty clusters, or fewer if there are fewer different vectors.

    Starts from `k` equal runs in ascending `start_order` and improves on them until no more than
    `unsettled_share` of the points would change cluster. Returns each id with its `cluster_no`,
    counted from 1 in order of the clusters' lowest ids, and its `distance` from the cluster's mean.
    """
    points = pin(
        running_total(points, [], [start_order, id_column], lit(1)).select(
            col(id_column).alias("id"),
            col(vector).alias("vector"),
            (col("running_total") - 1).alias("position"),
        )
    )
    count, different = points.agg(F.count("*"), count_distinct("vector")).first()
    k = min(k, different)

    split = _RangeAssigner(
        [run * (count // k) + min(run, count % k) for run in range(k)]
    )
    clusters = _summarise_clusters(points, split, split)
    while clusters:
        proposal, improved = _reassign(points, split, clusters)
        if sum(cluster.newcomers for cluster in improved) <= unsettled_share * count:
            break
        split, clusters = proposal, improved

    numbers = np.argsort([cluster.lowest_id for cluster in clusters]).argsort() + 1
    means = _CentroidAssigner([cluster.mean for cluster in clusters])
    return _assign_clusters(points, split, means).select(
        col("id").alias(id_column),
        get(lit(numbers.astype(np.int32)), "index").alias("cluster_no"),
        "distance",
    )


def _reassign(
    points: DataFrame, split: _Assigner, clusters: list[_Cluster]
) -> tuple[_CentroidAssigner, list[_Cluster]]:
    """Give each point its nearest mean. A mean that gets none moves to the worst-served point."""
    proposal = _CentroidAssigner([cluster.mean for cluster in clusters])
    while len(improved := _summarise_clusters(points, proposal, split)) < len(clusters):
        unused = min(
            set(range(len(clusters))) - {cluster.index for cluster in improved}
        )
        worst = (
            _assign_clusters(points, proposal, proposal)
            .orderBy(desc("distance"), "id")
            .first()
        )
        proposal.centres[unused] = worst["vector"]
    return proposal, improved


def _assign_clusters(
    points: DataFrame, split: _Assigner, centres: _CentroidAssigner
) -> DataFrame:
    """Add each point's cluster `index` and its `distance` from that cluster's centre."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            index = split.assign(batch)
            distance = centres.distances(batch)[np.arange(len(batch)), index]
            yield batch.assign(index=index, distance=distance)

    return points.mapInPandas(
        place, f"{points.schema.toDDL()}, index int, distance double"
    )


def _summarise_clusters(
    points: DataFrame, split: _Assigner, earlier: _Assigner
) -> list[_Cluster]:
    """The non-empty clusters of `split`, with the number of points each has gained on `earlier`."""
    coarse, fine = (
        F.sum(col(part).cast("decimal(38,0)")) for part in ("coarse", "fine")
    )
    axes = (
        points.mapInPandas(
            partial(_compute_batch_sums, split, earlier), _BATCH_SUMS_SCHEMA
        )
        .groupBy("cluster", "axis")
        .agg(
            F.min("lowest_id").alias("lowest_id"),
            F.sum("newcomers").alias("newcomers"),
            ((coarse + fine * _GRID) * _GRID / F.sum("size")).alias("mean"),
        )
    )
    by_cluster = groupby(
        sorted(axes.collect()), attrgetter("cluster", "lowest_id", "newcomers")
    )
    return [_Cluster(*facts, [axis.mean for axis in own]) for facts, own in by_cluster]


def _compute_batch_sums(
    split: _Assigner, earlier: _Assigner, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for cluster, members in batch.groupby(split.assign(batch)):
            rest, coarse = np.modf(np.stack(members["vector"]) / _GRID)
            yield pd.DataFrame(
                {
                    "cluster": cluster,
                    "axis": np.arange(coarse.shape[1]),
                    "size": len(members),
                    "coarse": coarse.astype(np.int64).sum(axis=0),
                    "fine": (rest / _GRID).astype(np.int64).sum(axis=0),
                    "lowest_id": members["id"].min(),
                    "newcomers": (earlier.assign(members) != cluster).sum(),
                }
            )
