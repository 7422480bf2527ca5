"""Group intersecting polygons into connected components.

Connectivity only needs enough links to span each component, so dense clusters avoid an all-pairs comparison.
Identical geometries are deduplicated into one node. Where distinct geometries form a dense cluster, they are first
tested against one hub polygon, and then only polygons not yet known to be connected are compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.operators.components import connected_components
from ienami.operators.joins import skew_aware_join
from ienami.operators.polygon_joins import PolygonIndex
from ienami.sources.folders import materialize

# A tile is a dense cluster if it holds more than this many edge chains indexed at its level.
PILE_SIZE = 256


def with_component(polygons_df: DataFrame, id_column: str) -> DataFrame:
    """Replace `rings` with a `component` label that uniquely identifies each polygon's connected component."""
    hashed_df = materialize(
        polygons_df.withColumn("_outline", F.md5(F.to_json("rings")))
    )
    geometries_df = hashed_df.groupBy("_outline").agg(
        F.min(id_column).alias("node"), F.any_value("rings").alias("rings")
    )
    labels_df = _assign_component_labels(
        geometries_df.drop("rings"), _build_links(geometries_df)
    ).drop("node")
    return skew_aware_join(
        hashed_df, materialize(labels_df), ["_outline"], spread_by=[id_column]
    ).drop("_outline", "rings")


def _build_links(geometries_df: DataFrame) -> DataFrame:
    index = PolygonIndex(geometries_df, "node")
    hubs_df = index.hubs(PILE_SIZE)
    if hubs_df.isEmpty():
        return index.touching()
    hub_links_df = materialize(
        index.intersecting(
            PolygonIndex(geometries_df.join(hubs_df, "node", "left_semi"), "node")
        )
    )
    component_index = PolygonIndex(
        _assign_component_labels(geometries_df, hub_links_df), "node", ["component"]
    )
    return hub_links_df.union(
        component_index.touching(differing_in="component").select(*hub_links_df.columns)
    )


def _assign_component_labels(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    components_df = connected_components(links_df.toDF("a", "b"))
    return nodes_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
