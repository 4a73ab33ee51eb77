"""Prune match candidates between two large collections of sets without pairwise comparison.

Two sets from opposite sides can share only tokens that occur on both sides. Let `c(x)` count those
in `x`, and let `t` be the Jaccard threshold. A match needs `(1 + t) * overlap >= t * (|x| + |y|)`,
and the overlap is at most the mean of `c(x)` and `c(y)`. With

    slack(x) = (1 + t) * c(x) - 2 * t * |x|

a match therefore needs `slack(x) + slack(y) >= 0`. A set is pruned if it fails this bound even
against the maximum slack on the other side. This takes two passes over the tokens.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from wagebasket.llm.tasks import checkpoint_and_free_shuffles
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.sizing import Limits


def filter_by_overlap_bound(
    members: DataFrame, threshold_pct: int, limits: Limits
) -> DataFrame:
    """Keep the `members` that may be `threshold_pct` similar to one on their group's other side.

    Each member has a group key `hub`, a side flag `is_apart`, a set size `n_shingles`, and `shared`,
    its packed 64-bit tokens that also occur in another set. Returns all columns except `shared`.
    """
    join = partial(join_skewed, limits=limits)
    output_schema = members.drop("shared").schema
    unpacked_schema = StructType(
        [*output_schema, StructField("tokens", ArrayType(LongType()))]
    )
    tokens = members.mapInArrow(_unpack_shingles, unpacked_schema).select(
        *output_schema.names, explode("tokens").alias("token")
    )
    common_tokens = (
        tokens.groupBy("hub", "token")
        .agg((F.min("is_apart") != F.max("is_apart")).alias("on_both_sides"))
        .filter("on_both_sides")
        .select("hub", "token")
    )
    counts = (
        join(tokens, checkpoint_and_free_shuffles(common_tokens), ["hub", "token"])
        .groupBy(output_schema.names)
        .count()
    )
    slack = (100 + threshold_pct) * col("count") - 2 * threshold_pct * col("n_shingles")
    with_slack = checkpoint_and_free_shuffles(counts.withColumn("slack", slack))

    other_side = (~col("is_apart")).alias("is_apart")
    max_slack = with_slack.groupBy("hub", other_side).agg(
        F.max("slack").alias("best_opposite")
    )
    candidates = join(
        with_slack, checkpoint_and_free_shuffles(max_slack), ["hub", "is_apart"]
    )
    return candidates.filter("slack + best_opposite >= 0").select(output_schema.names)


def _unpack_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_sets = [
            np.frombuffer(packed, np.int64) for packed in batch["shared"].to_pylist()
        ]
        tokens = pa.array(token_sets, pa.list_(pa.int64()))
        yield batch.drop_columns("shared").append_column("tokens", tokens)
