"""A hedonic price model: ridge regression on the log listing price.

The brokerage's own assessment is excluded from the features because it would leak the target.
"""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.config import AS_OF
from ienami.functions.business import is_holdout, is_finite_positive
from ienami.operators.frames import create_literal_df

NUMERIC_FEATURES = [
    "floor_area",
    "land_area",
    "building_age",
    "walk_minutes",
    "station_distance",
    "land_price",
    "flood_rank",
    "energy_grade",
    "insulation_grade",
    "seismic_grade",
]
CATEGORICAL_FEATURES = [
    "property_type",
    "prefecture",
    "area_code",
    "zoning_name",
    "hazard_type",
]

_RIDGE_PENALTY = 0.003
# Predictions are clipped to the training range plus or minus this margin, in log-price units.
_EXTRAPOLATION_LIMIT = 1.0


def build_examples(
    rated_properties: DataFrame, stations: DataFrame, land: DataFrame
) -> DataFrame:
    """Return the features, price, label and `held_out` flag for each property with a valid floor area."""

    def safe_log(name: str) -> Column:
        return F.when(is_finite_positive(name), F.log(name))

    def null_if_out_of_range(value: Column, lower: int, upper: int) -> Column:
        return F.when(value.between(lower, upper), value.cast("double"))

    numeric_exprs = {
        "floor_area": safe_log("floor_area"),
        "land_area": safe_log("land_area"),
        "building_age": null_if_out_of_range(
            AS_OF.year - F.col("built_year"), -10, 100
        ),
        "walk_minutes": F.log1p(null_if_out_of_range(F.col("walk_minutes"), 0, 600)),
        "station_distance": F.log1p("station_walk_minutes"),
        "land_price": safe_log("estimated_price"),
        **{
            name: null_if_out_of_range(F.col(name), 0, 10)
            for name in NUMERIC_FEATURES
            if name.endswith(("_rank", "_grade"))
        },
    }
    return (
        rated_properties.filter(is_finite_positive("floor_area"))
        .join(stations, "property_id")
        .join(land.select("property_id", "estimated_price"), "property_id")
        .select(
            "property_id",
            is_holdout("property_id").alias("held_out"),
            "listing_price",
            F.log("listing_price").alias("label"),
            *(numeric_exprs[name].alias(name) for name in NUMERIC_FEATURES),
            *(
                F.concat_ws("=", F.lit(name), name).alias(name)
                for name in CATEGORICAL_FEATURES
            ),
        )
    )


class PriceModel:
    """A price model fitted to the output of `build_examples`, excluding the holdout set."""

    def __init__(self, rows: DataFrame):
        self._training = rows.filter(~F.col("held_out"))
        self._seen = self._training.agg(
            F.min("label").alias("lowest"),
            F.max("label").alias("highest"),
            *(F.avg(name).alias(name) for name in NUMERIC_FEATURES),
        ).first()
        self._fitted = None
        if self._seen.lowest != self._seen.highest:
            index_cols = [f"{name}_no" for name in CATEGORICAL_FEATURES]
            one_hot_cols = [f"{name}_flags" for name in CATEGORICAL_FEATURES]
            feature_cols = [
                *NUMERIC_FEATURES,
                *(f"{name}_missing" for name in NUMERIC_FEATURES),
                *one_hot_cols,
            ]
            stages = [
                StringIndexer(
                    inputCols=CATEGORICAL_FEATURES,
                    outputCols=index_cols,
                    handleInvalid="keep",
                    stringOrderType="alphabetAsc",
                ),
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
                VectorAssembler(inputCols=feature_cols, outputCol="features"),
                LinearRegression(regParam=_RIDGE_PENALTY),
            ]
            self._fitted = Pipeline(stages=stages).fit(self._imputed(self._training))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `predicted_price`, which is positive and finite even for missing or unseen feature values."""
        if self._fitted is None:
            return rows.withColumn(
                "predicted_price", F.exp(F.lit(self._seen.lowest or 0.0))
            )
        lower = F.lit(self._seen.lowest - _EXTRAPOLATION_LIMIT)
        upper = F.lit(self._seen.highest + _EXTRAPOLATION_LIMIT)
        price = F.exp(F.least(F.greatest("prediction", lower), upper))
        return self._fitted.transform(self._imputed(rows)).select(
            *rows.columns, price.alias("predicted_price")
        )

    def influence(self) -> DataFrame:
        """Return the feature importance of each `input`.

        `influence` is the standard deviation of its contribution to the log price. `slope` is its coefficient, and is
        null for categorical features.
        """
        if self._fitted is None:
            return create_literal_df(
                self._training.sparkSession,
                [],
                "input string, influence double, slope double",
            )
        weights = iter(self._fitted.stages[-1].coefficients.toArray().tolist())
        slopes = {name: next(weights) for name in NUMERIC_FEATURES}
        effects = {
            name: F.col(name) * slopes[name] + F.col(f"{name}_missing") * next(weights)
            for name in NUMERIC_FEATURES
        }
        for name, categories in zip(
            CATEGORICAL_FEATURES, self._fitted.stages[0].labelsArray, strict=True
        ):
            effects[name] = F.get(
                F.lit(np.fromiter(weights, float, len(categories))),
                F.col(f"{name}_no").cast("int"),
            )
        feature_stats = (
            F.struct(
                F.lit(name).alias("input"),
                F.stddev_pop(effect).alias("influence"),
                F.lit(slopes.get(name)).cast("double").alias("slope"),
            )
            for name, effect in effects.items()
        )
        predictions = self._fitted.transform(self._imputed(self._training))
        return predictions.agg(F.array(*feature_stats).alias("inputs")).select(
            F.inline("inputs")
        )

    def _imputed(self, rows: DataFrame) -> DataFrame:
        """Impute null numeric features with the training mean and add missing-value indicators as extra features."""
        flagged_df = rows.withColumns(
            {
                f"{name}_missing": F.col(name).isNull().cast("double")
                for name in NUMERIC_FEATURES
            }
        )
        return flagged_df.fillna(
            {name: self._seen[name] or 0.0 for name in NUMERIC_FEATURES}
        )


def evaluate_holdout_fit(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout set's size, RMSE and R-squared, measured on the log price."""
    mse = F.avg(F.pow(F.log("predicted_price") - F.log("listing_price"), 2))
    return predictions.filter("held_out").agg(
        F.count("*").alias("n_held_out"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop(F.log("listing_price")))).alias("r_squared"),
    )
