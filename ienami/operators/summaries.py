"""Declarative grouped counts, sums and averages that can be computed in full, rolled up or updated incrementally."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AGGREGATES = {"count": F.count, "sum": F.sum, "avg": F.avg}

# Running sums of ratios use decimals so that retracting a row is exact; doubles would leave rounding error.
_EXACT_DECIMAL_TYPE = "decimal(37, 17)"


@dataclass(frozen=True)
class Measure:
    """The count, sum or avg of the SQL expression `of`, over the rows that satisfy `where`. Nulls are skipped."""

    aggregate: str
    of: str
    where: str | None = None

    def __post_init__(self):
        if self.aggregate not in _AGGREGATES:
            raise ValueError(
                f"unknown aggregate {self.aggregate!r}; choose from {sorted(_AGGREGATES)}"
            )

    @property
    def value(self) -> Column:
        """The expression to aggregate, null for rows that do not satisfy `where`."""
        return (
            F.when(F.expr(self.where), F.expr(self.of))
            if self.where
            else F.expr(self.of)
        )


@dataclass(frozen=True)
class Summary:
    """Measures grouped by dimensions, which map column names to SQL expressions."""

    dimensions: Mapping[str, str]
    measures: Mapping[str, Measure]

    @property
    def key(self) -> list[str]:
        """The names of the grouping columns."""
        return list(self.dimensions)

    def compute(self, facts: DataFrame) -> DataFrame:
        """Aggregate `facts` to one row per group."""
        return facts.groupBy(*self._groups()).agg(
            *(
                _AGGREGATES[measure.aggregate](measure.value).alias(name)
                for name, measure in self.measures.items()
            )
        )

    def partials(self, facts: DataFrame, sign_col: str | None = None) -> DataFrame:
        """Compute partial aggregates (counts and sums) per group. Rows whose `sign_col` is -1 are subtracted."""
        weight = F.col(sign_col) if sign_col else F.lit(1)
        agg_exprs = [F.sum(weight).alias("_rows")]
        for name, measure in self.measures.items():
            agg_exprs.append(
                F.sum(F.when(measure.value.isNotNull(), weight)).alias(f"_count_{name}")
            )
            if measure.aggregate == "sum":
                agg_exprs.append(F.sum(measure.value * weight).alias(f"_sum_{name}"))
            elif measure.aggregate == "avg":
                sum_type = _EXACT_DECIMAL_TYPE if sign_col else "double"
                agg_exprs.append(
                    F.sum((measure.value * weight).cast(sum_type))
                    .cast(sum_type)
                    .alias(f"_sum_{name}")
                )
        return facts.groupBy(*self._groups()).agg(*agg_exprs)

    def finish(self, partials: DataFrame) -> DataFrame:
        """Add the final measure columns, derived from the counts and sums in `partials`."""

        def finalize_measure(name: str, measure: Measure) -> Column:
            count = F.coalesce(f"_count_{name}", F.lit(0))
            if measure.aggregate == "count":
                return count
            total = F.when(count > 0, F.col(f"_sum_{name}"))
            return (
                total
                if measure.aggregate == "sum"
                else F.try_divide(total.cast("double"), count)
            )

        return partials.withColumns(
            {
                name: finalize_measure(name, measure)
                for name, measure in self.measures.items()
            }
        )

    @property
    def partial_columns(self) -> list[str]:
        """The names of the partial aggregate columns, all of which are additive across groups and batches."""
        sum_cols = [
            f"_sum_{name}"
            for name, measure in self.measures.items()
            if measure.aggregate != "count"
        ]
        return ["_rows", *(f"_count_{name}" for name in self.measures), *sum_cols]

    def _groups(self) -> list[Column]:
        return [
            F.expr(expression).alias(name)
            for name, expression in self.dimensions.items()
        ]
