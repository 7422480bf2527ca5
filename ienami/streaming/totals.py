"""Materialized aggregates maintained incrementally from a silver table's change feed.

A streaming aggregation cannot retract a corrected row from its previous group, and a watermark would drop late
rows. The silver table's change feed supplies both inserts and retractions, regardless of how old the rows are.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.operators.summaries import Summary
from ienami.operators.upsert import to_signed_changes
from ienami.sources.warehouse import SIGN_COLUMN, Warehouse


class IncrementalAggregate:
    """Maintains a summary of table `source` in table `name`, along with its partial aggregates (counts and sums)."""

    def __init__(self, warehouse: Warehouse, name: str, summary: Summary, source: str):
        self.warehouse = warehouse
        self.table = warehouse[name]
        self.summary = summary
        self.source = source

    def read(self) -> DataFrame:
        """Return the summary as of the last refresh."""
        return self.table.read().drop(*self.summary.partial_columns)

    def refresh(self) -> None:
        """Apply input changes since the last refresh, rewriting only the affected groups.

        The processed input versions are committed atomically with the aggregates. An interrupted refresh is safe
        to retry, and a refresh with no new input is a no-op.
        """
        processed_versions = self.table.progress
        current_versions = {name: self.warehouse[name].version for name in self.inputs}
        if processed_versions != current_versions:
            delta_df = self.summary.partials(
                self.signed_facts(processed_versions, current_versions), SIGN_COLUMN
            )
            changes_df = (
                self._merged(delta_df)
                if processed_versions
                else delta_df.withColumn(SIGN_COLUMN, F.lit(1))
            )
            self.table.amend(
                self.summary.finish(changes_df), self.summary.key, current_versions
            )

    @property
    def inputs(self) -> list[str]:
        """The names of the upstream tables."""
        return [self.source]

    def signed_facts(
        self, processed_versions: Mapping[str, int], current_versions: Mapping[str, int]
    ) -> DataFrame:
        """Return signed fact changes between the input versions. `processed_versions` is empty on the first refresh."""
        return self.warehouse[self.source].changes(
            processed_versions.get(self.source, 0), current_versions[self.source]
        )

    def _merged(self, delta_df: DataFrame) -> DataFrame:
        group_keys = self.summary.key
        partial_columns = self.summary.partial_columns
        existing_df = self.table.read().select(
            F.struct(*group_keys).alias("_group"),
            F.struct(*partial_columns).alias("_old"),
        )
        affected_groups_df = delta_df.join(
            existing_df, F.struct(*group_keys) == F.col("_group"), "left"
        )
        old_partials = F.col("_old")

        def merge_partial(name: str) -> Column:
            total = F.coalesce(
                old_partials[name] + F.col(name), old_partials[name], F.col(name)
            )
            return total.cast(delta_df.schema[name].dataType).alias(name)

        return to_signed_changes(
            affected_groups_df,
            group_keys,
            F.when(
                merge_partial("_rows") > 0,
                F.struct(*map(merge_partial, partial_columns)),
            ),
            old_partials,
        )
