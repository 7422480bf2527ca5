"""Metric views: define a source, its dimensions and its measures once, then query them at any grain.

A definition is a TOML document:

    table = "contracts"              # fact table, which sets the grain of the source
    row_id = "contract_id"

    [[joins]]                        # lookup tables, each with one row per join key
    table = "properties"
    on = "property_id"
    how = "inner"
    columns = ["property_type"]

    [dimensions]                     # SQL expressions over a source row, or numeric buckets
    property_type = "property_type"
    price_band = { of = "settled_price", up_to = { low = 30_000_000, mid = 80_000_000 }, beyond = "high" }

    [measures]                       # count, sum or avg, each with an optional filter
    n = { aggregate = "count", of = "contract_id" }
    n_cut = { aggregate = "count", of = "contract_id", where = "discount_amount > 0" }

    [composed]                       # SQL expressions over previously defined measures
    cut_share = "try_divide(n_cut, n)"

    [shares]                         # a measure divided by its total across the given dimensions
    type_share = { of = "n", across = ["property_type"] }
"""

import re
import tomllib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ienami.operators.frames import create_literal_df, union_all
from ienami.operators.joins import skew_aware_join
from ienami.operators.summaries import Measure, Summary


@dataclass(frozen=True)
class Join:
    """A join that adds columns from a lookup table to the source."""

    table: str
    on: str
    how: str
    columns: Sequence[str]


@dataclass(frozen=True)
class Share:
    """A measure divided by its total over the groups that differ only in the `across` dimensions."""

    of: str
    across: Sequence[str]


@dataclass(frozen=True)
class MetricDefinition:
    """A parsed metric view definition."""

    table: str
    row_id: str
    dimensions: Mapping[str, str]
    measures: Mapping[str, Measure]
    joins: Sequence[Join] = ()
    composed: Mapping[str, str] = field(default_factory=dict)
    shares: Mapping[str, Share] = field(default_factory=dict)

    @classmethod
    def from_toml(cls, text: str) -> "MetricDefinition":
        """Parse a definition from a TOML string."""
        config = tomllib.loads(text)
        config["dimensions"] = {
            name: (
                dimension
                if isinstance(dimension, str)
                else _build_bucket_sql(**dimension)
            )
            for name, dimension in config["dimensions"].items()
        }
        config["joins"] = [Join(**join) for join in config.get("joins", [])]
        config["measures"] = {
            name: Measure(**measure) for name, measure in config["measures"].items()
        }
        config["shares"] = {
            name: Share(**share) for name, share in config.get("shares", {}).items()
        }
        return cls(**config)

    @property
    def measure_names(self) -> list[str]:
        """The names of all queryable measures, including composed measures and shares."""
        return [*self.measures, *self.composed, *self.shares]


def _build_bucket_sql(of: str, up_to: Mapping[str, float], beyond: str) -> str:
    branches = " ".join(
        f"WHEN {of} <= {upper_bound} THEN {label!r}"
        for label, upper_bound in up_to.items()
    )
    return f"CASE {branches} ELSE {beyond!r} END"


class MetricView:
    """A metric definition bound to tables. `parameters` are exposed to its expressions as literal columns."""

    def __init__(
        self,
        definition: MetricDefinition,
        table: Callable[[str], DataFrame],
        **parameters: object,
    ):
        self.definition = definition
        self._table = table
        self._parameters = parameters

    def query(
        self,
        dimensions: Sequence[str] = (),
        measures: Sequence[str] | None = None,
        where: str | None = None,
    ) -> DataFrame:
        """Compute `measures` (all by default) grouped by `dimensions`, or a single total row if there are no dimensions.

        `where` is a SQL predicate over source columns and dimensions, applied before aggregation.
        """
        return self.query_grains({"": dimensions}, measures, where).select(
            *dimensions, *self._chosen(measures)
        )

    def query_grains(
        self,
        grains: Mapping[str, Sequence[str]],
        measures: Sequence[str] | None = None,
        where: str | None = None,
    ) -> DataFrame:
        """Compute several named grouping sets in one result, labeled by `grain`. Unused dimensions are null.

        The source is aggregated once by all requested dimensions, then rolled up to the coarser grains.
        """
        definition = self.definition
        requested_dimensions = {name for names in grains.values() for name in names}
        _require_known(requested_dimensions, definition.dimensions, "dimension")
        dimensions = [
            name for name in definition.dimensions if name in requested_dimensions
        ]

        summary = Summary({name: name for name in dimensions}, definition.measures)
        result_df = summary.finish(
            _roll_up(summary.partials(self._source(dimensions, where)), summary, grains)
        )

        for name, formula in definition.composed.items():
            result_df = result_df.withColumn(name, F.expr(formula))
        for name, share in definition.shares.items():
            total_window = Window.partitionBy(
                "grain", *(name for name in dimensions if name not in share.across)
            )
            result_df = result_df.withColumn(
                name, F.try_divide(share.of, F.sum(share.of).over(total_window))
            )
        return result_df.select("grain", *dimensions, *self._chosen(measures))

    def _source(self, dimensions: Sequence[str], where: str | None) -> DataFrame:
        """Build the filtered source rows. Unreferenced left joins cannot affect the result, so they are pruned."""
        definition = self.definition
        dimension_exprs = {
            name: sql
            for name, sql in definition.dimensions.items()
            if name in {*dimensions, *_extract_identifiers(where)}
        }
        measure_exprs = (
            sql
            for measure in definition.measures.values()
            for sql in (measure.of, measure.where)
        )
        referenced_names = _extract_identifiers(
            where, *dimension_exprs.values(), *measure_exprs
        )

        # Merge a left join into a preceding inner join on the same key, so the fact table is read and shuffled once for both.
        lookups = []
        for join in definition.joins:
            if join.how == "left" and referenced_names.isdisjoint(join.columns):
                continue
            lookup_df = self._table(join.table).select(join.on, *join.columns)
            if lookups and lookups[-1][1:] == (join.on, "inner"):
                lookups.append(
                    (
                        lookups.pop()[0].join(lookup_df, join.on, join.how),
                        join.on,
                        "inner",
                    )
                )
            else:
                lookups.append((lookup_df, join.on, join.how))

        df = self._table(definition.table)
        for lookup_df, join_key, how in lookups:
            if join_key == definition.row_id:
                df = df.join(lookup_df, join_key, how)
            else:
                df = skew_aware_join(
                    df, lookup_df, [join_key], how, spread_by=[definition.row_id]
                )
        df = df.withColumns(
            {name: F.lit(value) for name, value in self._parameters.items()}
        )
        return df.withColumns(
            {name: F.expr(sql) for name, sql in dimension_exprs.items()}
        ).filter(where or "true")

    def _chosen(self, measures: Sequence[str] | None) -> Sequence[str]:
        _require_known(measures or (), self.definition.measure_names, "measure")
        return self.definition.measure_names if measures is None else measures


def _extract_identifiers(*expressions: str | None) -> set[str]:
    return set(re.findall(r"\w+", " ".join(filter(None, expressions)).lower()))


def _require_known(names: Iterable[str], valid_names: Iterable[str], kind: str) -> None:
    if unknown := set(names) - set(valid_names):
        raise ValueError(
            f"unknown {kind} {sorted(unknown)}; choose from {list(valid_names)}"
        )


def _roll_up(
    partials_df: DataFrame, summary: Summary, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    if len(grains) == 1:
        return partials_df.withColumn("grain", F.lit(next(iter(grains))))

    def null_if_unused(dimension: str) -> Column:
        matching_grains = [
            grain for grain, dimensions in grains.items() if dimension in dimensions
        ]
        return F.when(F.col("grain").isin(matching_grains), F.col(dimension))

    exploded_df = partials_df.withColumn("grain", F.explode(F.lit(list(grains))))
    grouping_sets_df = exploded_df.withColumns(
        {dimension: null_if_unused(dimension) for dimension in summary.key}
    )
    # Emit a row for each grand total even if the source is empty.
    grand_total_rows = [
        (grain,) for grain, dimensions in grains.items() if not dimensions
    ]
    return (
        union_all(
            [
                grouping_sets_df,
                create_literal_df(
                    partials_df.sparkSession, grand_total_rows, "grain string"
                ),
            ]
        )
        .groupBy("grain", *summary.key)
        .agg(*(F.sum(column).alias(column) for column in summary.partial_columns))
    )
