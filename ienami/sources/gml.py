"""Read point and polygon layers from GML feature elements with gml:pos or gml:posList geometry."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.functions.arrays import let, positions
from ienami.session import register_pickle_by_value
from ienami.sources import fetched
from ienami.sources.shapefiles import with_zone_attributes

register_pickle_by_value(__name__)

ZONE_ATTRIBUTES = ("@id", "classCode", "className", "scenario")

_FILE_NAME_PATTERN = r"([^/]+)_([0-9]{2})\.gml"
_RECORD_TYPE = pa.struct(
    {
        "values": pa.list_(pa.string()),
        "n_holes": pa.int32(),
        "rings": pa.list_(pa.string()),
    }
)


def decode(
    files: DataFrame,
    attributes: Sequence[str] = ZONE_ATTRIBUTES,
    section: str = "geo",
    element: str = "Zone",
) -> DataFrame:
    """Read every `element` from files matching `<section>/.../LAYER_PREF.gml`.

    Each entry in `attributes` is a child element name, or an XML attribute name prefixed with `@`.
    Spark's XML source is not used because it returns partial results for truncated files, and an incomplete hazard
    map is worse than none.
    """
    reader = partial(_read_features, element=element, attributes=attributes)
    return fetched.decode(
        fetched.filter_files_by_name(files, section, _FILE_NAME_PATTERN),
        reader,
        _RECORD_TYPE,
    )


def features(decoded: DataFrame) -> DataFrame:
    """Return one row per feature, with attributes in `values` and its polygon rings or point in `rings`."""
    return fetched.explode_records(decoded).select(
        "file_path",
        "modified_at",
        (F.col("place") + 1).alias("record_no"),
        fetched.extract_name_group(_FILE_NAME_PATTERN, 1).alias("layer"),
        fetched.extract_name_group(_FILE_NAME_PATTERN, 2).alias("pref_code"),
        "record.values",
        "record.n_holes",
        F.transform("record.rings", _parse_vertices).alias("rings"),
    )


def zones(decoded: DataFrame) -> DataFrame:
    """Return the `features` of zoning and hazard files with typed attributes."""
    return with_zone_attributes(features(decoded))


def _parse_vertices(pos_list: Column) -> Column:
    def to_vertices(coordinates: Column) -> Column:
        return F.transform(
            positions(F.floor(F.size(coordinates) / 2)),
            lambda i: F.struct(
                coordinates[2 * i + 1].alias("lng"), coordinates[2 * i].alias("lat")
            ),
        )

    tokens = F.regexp_extract_all(pos_list, F.lit(r"\P{IsWhite_Space}+"), 0)
    return let(F.transform(tokens, lambda token: token.try_cast("double")), to_vertices)


def _read_features(
    stream: BinaryIO, path: str, element: str, attributes: Sequence[str]
) -> Iterator[dict]:
    """Stream features, removing processed nodes from the tree to keep only one feature in memory at a time."""
    ancestors, feature_depth = [], 0
    for event, node in ElementTree.iterparse(stream, ("start", "end")):
        is_feature = node.tag.rpartition("}")[2] == element
        if event == "start":
            ancestors.append(node)
            feature_depth += is_feature
            continue
        ancestors.pop()
        feature_depth -= is_feature
        if not feature_depth:
            if is_feature:
                yield from (
                    _parse_feature(elem, attributes)
                    for elem in (node, *node.iterfind(f".//{{*}}{element}"))
                )
            if ancestors:
                ancestors[-1].remove(node)


def _parse_feature(feature: ElementTree.Element, attributes: Sequence[str]) -> dict:
    values = [
        feature.get(name[1:]) if name[0] == "@" else feature.findtext(f"{{*}}{name}")
        for name in attributes
    ]
    rings = feature.findall(".//{*}posList") or feature.findall(".//{*}Point/{*}pos")
    holes = feature.findall(".//{*}interior//{*}posList")
    return {
        "values": values,
        "n_holes": len(holes),
        "rings": [ring.text or "" for ring in rings],
    }
