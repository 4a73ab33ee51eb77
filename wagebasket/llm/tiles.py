"""Partition arbitrarily large groups into tiles that co-locate required member pairs in one task.

Each member is a `node` with a `weight`, grouped by `hub`. Members are hash-partitioned into slices
of bounded weight, and each tile consists of one or two slices.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wagebasket.llm.tasks import checkpoint_and_free_shuffles
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.sizing import Limits


@dataclass(frozen=True)
class Tiler:
    """Generates tile assignments as (`hub`, `node`, `tile`) rows."""

    slice_weight: int
    limits: Limits

    def slice_count(self, condition: Column | None = None) -> Column:
        """Return an aggregate for the number of slices needed, filtered by `condition` if given."""
        weight = col("weight") if condition is None else when(condition, col("weight"))
        return least(ceil(F.sum(weight) / self.slice_weight), count(weight))

    def with_hubs(self, members_df: DataFrame, groups_df: DataFrame) -> DataFrame:
        """Create one tile per slice, replicating the group's hub to each.

        `groups_df` must be checkpointed and hold the `slices` count for each `hub`.
        """
        member_tile = pmod(xxhash64("node"), "slices").alias("tile")
        all_tiles = _explode_range(lit(0), col("slices"))
        joined_df = join_skewed(members_df, groups_df, ["hub"], limits=self.limits)
        hubs_df = groups_df.select("hub", col("hub").alias("node"), all_tiles)
        return joined_df.select("hub", "node", member_tile).union(hubs_df)

    def crossing(self, members_df: DataFrame, among_apart: bool = True) -> DataFrame:
        """Create tiles pairing each member flagged `is_apart` with its group's unflagged members.

        If `among_apart` is set, flagged members are also paired with each other. Otherwise, each
        group must contain both flagged and unflagged members.
        """
        is_apart, apart_slices, other_slices = map(
            col, ("is_apart", "apart_slices", "other_slices")
        )
        groups_df = members_df.groupBy("hub").agg(
            self.slice_count(is_apart).alias("apart_slices"),
            self.slice_count(~is_apart).alias("other_slices"),
        )
        joined_df = join_skewed(
            members_df,
            checkpoint_and_free_shuffles(groups_df.filter(apart_slices > 0)),
            ["hub"],
            limits=self.limits,
        )

        node_hash = xxhash64("node")
        total_slices = apart_slices + other_slices
        slice_id = when(is_apart, pmod(node_hash, apart_slices)).otherwise(
            apart_slices + pmod(node_hash, other_slices)
        )
        start = lit(0) if among_apart else when(is_apart, apart_slices).otherwise(0)
        stop = when(is_apart, total_slices).otherwise(apart_slices)
        tile = (
            least(slice_id, "met") * total_slices + greatest(slice_id, "met")
        ).alias("tile")
        return joined_df.withColumn("met", _explode_range(start, stop)).select(
            "hub", "node", tile
        )


def _explode_range(start: Column, stop: Column) -> Column:
    return explode(sequence(start, stop - 1))
