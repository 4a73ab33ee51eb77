"""Two-way fixed effects least squares for high-cardinality items and a small set of places.

Item effects are absorbed by demeaning within each task. This leaves one normal equation per place,
regardless of the number of items, and only those equations are aggregated and solved.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EQUATIONS_SCHEMA = (
    "period int, place string, other string, weight double, items long, target double"
)
_EFFECTS_SCHEMA = (
    "period int, place string, item_count long, effect double, component string"
)


def fit_place_effects(
    df: DataFrame, period_col: str, item_col: str, place_col: str, value_col: str
) -> DataFrame:
    """Fit `value = item effect + place effect` per period, given one row per item and place.

    Places linked by shared items, directly or transitively, form a connected `component` named
    after its first place. Effects average zero within each component. Returns the period, place,
    `item_count`, `effect` and `component`.
    """
    observations = collect_list(struct(place_col, value_col))
    items = df.groupBy(col(period_col).alias("period"), item_col).agg(
        observations[place_col].alias("places"), observations[value_col].alias("values")
    )
    equations = (
        items.drop(item_col)
        .mapInPandas(_build_partial_equations, _EQUATIONS_SCHEMA)
        .groupBy("period", "place", "other")
        .agg(*[F.sum(column).alias(column) for column in ("weight", "items", "target")])
    )
    effects = equations.groupBy("period").applyInPandas(
        _solve_normal_equations, _EFFECTS_SCHEMA
    )
    return effects.withColumnsRenamed({"period": period_col, "place": place_col})


def _build_partial_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield partial normal equations per batch. Diagonal entries also hold the right-hand side."""
    for batch in batches:
        for period, items in batch.groupby("period"):
            sizes = items["places"].map(len).to_numpy()
            item_indices = np.repeat(np.arange(len(items)), sizes)
            place_indices, places = pd.factorize(
                np.concatenate(items["places"].to_numpy())
            )
            values = np.concatenate(items["values"].to_numpy())
            demeaned = (
                values - (np.bincount(item_indices, values) / sizes)[item_indices]
            )

            incidence = np.zeros((len(items), len(places)))
            incidence[item_indices, place_indices] = 1
            cooccurrence = incidence.T @ (incidence / sizes[:, None])
            counts = np.diag(np.bincount(place_indices))
            entries = np.nonzero(cooccurrence)
            yield pd.DataFrame(
                {
                    "period": period,
                    "place": places[entries[0]],
                    "other": places[entries[1]],
                    "weight": (counts - cooccurrence)[entries],
                    "items": counts[entries],
                    "target": np.diag(np.bincount(place_indices, demeaned))[entries],
                }
            )


def _solve_normal_equations(equations: pd.DataFrame) -> pd.DataFrame:
    weights = equations.pivot(index="place", columns="other", values="weight")
    totals = equations.groupby("place")[["items", "target"]].sum()

    reachable = weights.notna().to_numpy()
    while not np.array_equal(next_reachable := reachable @ reachable, reachable):
        reachable = next_reachable

    # Adding each component's sum of effects to its equations enforces a sum-to-zero constraint.
    effects = np.linalg.solve(
        weights.fillna(0).to_numpy() + reachable, totals["target"].to_numpy()
    )
    return pd.DataFrame(
        {
            "period": equations["period"].iloc[0],
            "place": weights.index,
            "item_count": totals["items"].to_numpy(),
            "effect": effects,
            "component": weights.index[reachable.argmax(axis=1)],
        }
    )
