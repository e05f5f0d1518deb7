"""A linear order model whose size is independent of the number of customers and warehouses.

Each categorical column is target-encoded as the deviation of the category's mean label from the
global mean, shrunk towards zero for small categories. These effects are stored in a table and
joined, so they need not fit in one process. Unseen and null categories are encoded as zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.columns import ColumnOrName
from doorstep.functions.numbers import finite_or_null
from doorstep.operators.frames import lookup_join
from doorstep.session import checkpoint_df

# Entry points train on data before this cutoff and evaluate on data after it.
DEFAULT_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)

EFFECT_SCHEMA = "member string, excess double, examples bigint"


def clip_and_log_scale(amount: ColumnOrName, max_value: float) -> Column:
    """Log-scale an amount, clipped so data entry errors cannot dominate; missing values give 0."""
    return F.log1p(
        F.least(F.greatest(finite_or_null(amount), F.lit(0)), F.lit(max_value))
    )


@dataclass(frozen=True)
class OrderModel:
    """Specification of a model's features and fitted model class.

    ``groups`` maps each categorical column to its smoothing prior: the order count at which the
    observed effect is shrunk by half. ``numbers`` lists non-null numeric columns.
    """

    groups: Mapping[str, float]
    numbers: Sequence[str]
    fitted_type: type[Transformer]

    def train(self, train_df: DataFrame, estimator: Estimator, path: str) -> bool:
        """Fit ``label`` and save to the new directory ``path``; return False if there is no data."""
        global_mean = train_df.agg(F.avg("label")).first()[0]
        if global_mean is None:
            return False
        residual = F.col("label") - global_mean
        categories = F.create_map(
            *[
                expr
                for name in self.groups
                for expr in (F.lit(name), F.col(name).cast("string"))
            ]
        )
        (
            train_df.select(F.explode(categories).alias("grouping", "member"), "label")
            .groupBy("grouping", "member")
            .agg(F.sum(residual).alias("excess"), F.count("*").alias("examples"))
            .write.parquet(f"{path}/effects", partitionBy="grouping")
        )
        # Use leave-one-out encoding to avoid target leakage in small categories.
        features_df = self._with_features(train_df, path, residual, 1)
        model = estimator.fit(checkpoint_df(features_df.select("features", "label")))
        model.save(f"{path}/regression")
        return True

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add the prediction columns of the model saved at ``path``."""
        model = self.fitted_type.load(f"{path}/regression")
        return model.transform(self._with_features(df, path, F.lit(0), 0))

    def _with_features(
        self, df: DataFrame, path: str, own_residual: Column, own_count: int
    ) -> DataFrame:
        """Add ``features``, reading each grouping separately so Spark can tell which are small."""
        reader = df.sparkSession.read.schema(EFFECT_SCHEMA)
        for name, prior in self.groups.items():
            effects_df = reader.parquet(f"{path}/effects/grouping={name}").select(
                F.col("member").try_cast(df.schema[name].dataType).alias(name),
                "excess",
                "examples",
            )
            effect = (F.col("excess") - own_residual) / (
                F.col("examples") - own_count + prior
            )
            df = lookup_join(df, effects_df, [name]).select(
                *df.columns, F.coalesce(effect, F.lit(0.0)).alias(f"{name}_effect")
            )
        input_cols = [*(f"{name}_effect" for name in self.groups), *self.numbers]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)
