"""Distances between distributions from stored quantile sketches."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Size of a sketch; ranks are then off by about 0.001 at most.
SKETCH = 4096
_STEPS = 1000


def feature_sketches(rows: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    """A quantile sketch of each feature per group, with the group's row count."""
    wide = rows.groupBy(by).agg(F.count("*").alias("customers"), *[
        F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH)).alias(f"_{c}") for c in features])
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_{c}").alias("sketch")) for c in features]))
    return wide.select(by, "customers", each.alias("_s")).select(by, "customers", "_s.*")


def distances(pairs: DataFrame, keys: dict[str, str], names: Sequence[str]) -> DataFrame:
    """The largest difference between the shares of values up to any number (Kolmogorov-Smirnov), per group.

    A row of ``pairs`` has ``keys`` (name: type), the group's own ``sketch``, and another
    ``other`` with its row count ``weight``.  For each of ``names``, the rows with that
    flag set are pooled and compared with the group; without such rows the distance is null.
    A thousand quantiles stand for a sketch, which puts shares off by 0.001 at most.
    """
    names = list(names)

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        def share(quantiles: np.ndarray) -> np.ndarray:
            return np.maximum(np.searchsorted(quantiles, at, "right") - 1, 0) / _STEPS

        found = rows[list(keys)].head(1)
        for name in names:
            pool = rows[rows[name]].sort_values("weight")
            if pool.empty:
                found[name] = None
                continue
            at = np.unique(np.concatenate([rows["own"].iloc[0], *pool["others"]]))
            pooled = np.average([share(q) for q in pool["others"]], axis=0, weights=pool["weight"])
            found[name] = np.abs(share(rows["own"].iloc[0]) - pooled).max()
        return found

    ranks = F.lit([i / _STEPS for i in range(_STEPS + 1)])
    return (pairs.select(*keys, *names, "weight", F.kll_sketch_get_quantile_double("sketch", ranks).alias("own"),
                         F.kll_sketch_get_quantile_double("other", ranks).alias("others"))
            .groupBy(*keys).applyInPandas(compared, ", ".join([f"{k} {t}" for k, t in keys.items()]
                                                              + [f"{n} double" for n in names])))
