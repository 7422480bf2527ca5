"""End-to-end workflow from raw files to dashboards.

structured load ─┐
                 ├─ enrichment ─ metric definitions ─ view refresh
map load ────────┘
"""

import json
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ienami.config import AS_OF
from ienami.datasets import Datasets
from ienami.models import metrics
from ienami.session import run_concurrently
from ienami.sources.landing import Landing
from ienami.sources.raw import FEEDS
from ienami.sources.warehouse import Warehouse
from ienami.streaming.replay import FeedReplayer
from ienami.workflows.dashboards import DashboardViews
from ienami.workflows.enrichment import build_enrichment_tables
from ienami.workflows.geo import load_maps
from ienami.workflows.structured import load_structured


class Workflow:
    """A workflow run for one day. Each task reads its upstream tables and logs its outcome in `_runs/<as_of>/<n>`.

    The day's latest run is resumed if it is incomplete; otherwise a new run starts and ingests new data.
    The business feeds come from `landing` if one is given, and are otherwise backfilled from the raw tables.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        as_of: date = AS_OF,
        landing: Landing | None = None,
    ):
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.as_of = as_of
        self.landing = landing
        runs_dir = warehouse.folder / "_runs" / as_of.isoformat()
        n_runs = len(runs_dir.names())
        self._log = runs_dir / f"{n_runs:04}"
        if not n_runs or self._has_succeeded("views"):
            self._log = runs_dir / f"{n_runs + 1:04}"

    def run(self, stop_after: str | None = None) -> None:
        """Run the tasks that have not succeeded yet. A failure is logged and raised, and no downstream task starts."""
        stages = [
            {"structured": self._structured, "maps": self._maps},
            {"enrichment": self._enrichment},
            {"metrics": self._metrics},
            {"views": self._views},
        ]
        for tasks in stages:
            run_concurrently(
                self.warehouse.spark,
                {
                    name: partial(self._attempt, name, task)
                    for name, task in tasks.items()
                },
            )
            if stop_after in tasks:
                return

    def outcomes(self, task: str) -> list[dict]:
        """Return the attempt records for a task in this run, oldest first."""
        attempts_dir = self._log / task
        return [
            json.loads(attempts_dir.read_text(name)) for name in attempts_dir.names()
        ]

    def datasets(self) -> Datasets:
        """Return the datasets for the current state of the warehouse."""
        return Datasets(self.warehouse.spark, self.data_dir, self.warehouse)

    def _has_succeeded(self, task: str) -> bool:
        return any(attempt["outcome"] == "succeeded" for attempt in self.outcomes(task))

    def _attempt(self, name: str, task: Callable[[], None]) -> None:
        if self._has_succeeded(name):
            return
        previous_attempts = self.outcomes(name)
        record = {"started_at": datetime.now(UTC).isoformat(), "outcome": "failed"}
        try:
            task()
            record["outcome"] = "succeeded"
        except Exception as error:
            record["error"] = str(error)
            raise
        finally:
            record["ended_at"] = datetime.now(UTC).isoformat()
            (self._log / name).write_text(
                f"{len(previous_attempts) + 1:04}.json", json.dumps(record)
            )

    def _structured(self) -> None:
        landing = self.landing
        if landing is None:
            replayer = FeedReplayer(self.warehouse, self.data_dir, FEEDS)
            replayer.deliver(replayer.days)
            landing = replayer.landing
        load_structured(landing, self.warehouse)

    def _maps(self) -> None:
        load_maps(self.data_dir, self.warehouse)

    def _enrichment(self) -> None:
        build_enrichment_tables(self.datasets(), self.warehouse, self.as_of)

    def _metrics(self) -> None:
        metrics.register_metric_definitions(self.warehouse)

    def _views(self) -> None:
        datasets = self.datasets()
        views = DashboardViews(self.warehouse)
        views.describe_properties(datasets.rated_properties)
        views.refresh()


def full_workflow_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run all five tasks and return sales metrics from the stored tables by month, municipality and hazard type.

    The run stops after enrichment and is then resumed to execute the serving tasks.
    """
    workflow = Workflow(Warehouse(spark, output_dir), data_dir, as_of)
    workflow.run(stop_after="enrichment")
    workflow.run()
    return (
        workflow.datasets()
        .metric_view("sales_summary", as_of)
        .query(
            ["contract_month", "area_code", "hazard_type"],
            [
                "n_contracts",
                "total_settled_price",
                "total_commission",
                "avg_discount_rate",
            ],
        )
    )
