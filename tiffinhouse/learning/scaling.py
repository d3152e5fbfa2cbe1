"""Feature standardisation (z-scores)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.runtime.scratch import materialize_with_metrics


def materialize_and_standardize(
    df: DataFrame, features: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Column]]:
    """Materialise `df` and return it with a z-score expression per feature (0 for constant features)."""
    stat_exprs = {
        name: F.struct(
            F.avg(feature).alias("mean"), F.stddev_pop(feature).alias("spread")
        )
        for name, feature in features.items()
    }
    materialized_df, stats = materialize_with_metrics(df, stat_exprs)

    def z_score(name: str) -> Column:
        mean, stddev = stats[name]
        return (features[name] - mean) / stddev if stddev else F.lit(0.0)

    return materialized_df, {name: z_score(name) for name in features}
