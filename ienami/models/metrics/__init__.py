"""The brokerage's four metric views, defined by the TOML files in this package."""

from importlib.resources import files

from ienami.operators.frames import create_literal_df
from ienami.operators.metric_views import MetricDefinition
from ienami.sources.warehouse import Warehouse

METRIC_VIEW_NAMES = ("sales_summary", "property", "customer", "funnel")
REGISTRY_TABLE = "metric_definitions"


def _read_bundled_definition(name: str) -> str:
    if name not in METRIC_VIEW_NAMES:
        raise ValueError(
            f"unknown metric view {name!r}; choose from {METRIC_VIEW_NAMES}"
        )
    return (files(__name__) / f"{name}.toml").read_text(encoding="utf-8")


def register_metric_definitions(warehouse: Warehouse) -> None:
    """Write the definitions to the registry table so that all warehouse readers compute the same metrics."""
    definitions = [(name, _read_bundled_definition(name)) for name in METRIC_VIEW_NAMES]
    warehouse[REGISTRY_TABLE].replace(
        create_literal_df(
            warehouse.spark, definitions, "name string, definition string"
        ).coalesce(1)
    )


def definition(name: str, warehouse: Warehouse) -> MetricDefinition:
    """Load a metric definition from the warehouse registry, falling back to the bundled definition."""
    registry = warehouse[REGISTRY_TABLE]
    registered = dict(registry.read().collect()) if registry.version else {}
    return MetricDefinition.from_toml(
        registered.get(name) or _read_bundled_definition(name)
    )
