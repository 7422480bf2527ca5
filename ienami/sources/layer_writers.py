"""Write point and polygon layers in geographic coordinates as zipped Shapefiles and GML for external GIS tools."""

import io
import re
import struct
import zipfile
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.session import register_pickle_by_value
from ienami.sources.shapefiles import (
    FILE_CODE,
    HEADER_BYTES,
    NULL_SHAPE,
    POINT_SHAPES,
    POLYGON_SHAPES,
)

register_pickle_by_value(__name__)

# The Japanese Geodetic Datum 2011 geographic coordinate system, as well-known text (WKT).
JGD2011 = (
    'GEOGCS["JGD2011",DATUM["Japanese_Geodetic_Datum_2011",SPHEROID["GRS 1980",6378137,298.257222101]],'
    'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","6668"]]'
)
MAX_FIELD_BYTES = 254

_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
_Rings = list[np.ndarray]


def build_layer_files(
    features_df: DataFrame, attributes: Sequence[str], section: str, element: str
) -> DataFrame:
    """Build `<section>/<part>/<file_name>.zip` and `.gml` files as rows that a `Volume` can stage.

    `features_df` must have `file_name`, `rings` and the `attributes` columns, whose names are limited to ten ASCII
    characters. A single ring with one vertex is a point, and a feature without rings has null geometry. Each Arrow
    batch produces its own files, which avoids a shuffle and bounds file size. Shapefile strings are truncated to
    254 bytes, and invalid XML characters are removed from GML.
    """
    if too_long := [name for name in attributes if len(name.encode("ascii")) > 10]:
        raise ValueError(f"a Shapefile cannot have the attributes {too_long}")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            folder = f"{section}/part-{TaskContext.get().partitionId()}-{batch_index}"
            for name, group in groupby(
                batch.sort_by("file_name").to_pylist(), lambda row: row["file_name"]
            ):
                values, shapes = zip(
                    *((row["values"], _rings_to_arrays(row["rings"])) for row in group)
                )
                contents = {
                    f"{folder}/{name}.zip": _encode_zipped_shapefile(
                        name, attributes, values, shapes
                    ),
                    f"{folder}/{name}.gml": _encode_gml(
                        element, attributes, values, shapes
                    ),
                }
                yield pa.record_batch(
                    {"file_path": list(contents), "file_bytes": list(contents.values())}
                )

    values = F.array(*(F.col(name).cast("string") for name in attributes))
    files_df = features_df.select(
        "file_name", values.alias("values"), "rings"
    ).mapInArrow(encode_batches, "file_path string, file_bytes binary")
    return files_df.withColumn("modified_at", F.localtimestamp())


def _rings_to_arrays(rings: list[list[dict]] | None) -> _Rings:
    return [
        np.array([(vertex["lng"], vertex["lat"]) for vertex in ring], "<f8")
        for ring in rings or ()
    ]


def _encode_bbox(rings: _Rings) -> bytes:
    vertices = np.vstack(rings or [np.zeros(2)])
    return struct.pack("<4d", *vertices.min(axis=0), *vertices.max(axis=0))


def _encode_shape(rings: _Rings) -> bytes:
    *ring_offsets, n_vertices = accumulate(map(len, rings), initial=0)
    coordinates = b"".join(ring.tobytes() for ring in rings)
    if n_vertices <= 1:
        return (
            struct.pack("<i", POINT_SHAPES[0] if n_vertices else NULL_SHAPE)
            + coordinates
        )
    parts = struct.pack(f"<{2 + len(rings)}i", len(rings), n_vertices, *ring_offsets)
    return (
        struct.pack("<i", POLYGON_SHAPES[0]) + _encode_bbox(rings) + parts + coordinates
    )


def _encode_zipped_shapefile(
    name: str,
    attributes: Sequence[str],
    values: Sequence[list],
    shapes: Sequence[_Rings],
) -> bytes:
    bodies = [_encode_shape(rings) for rings in shapes]
    records = [
        struct.pack(">ii", record_no, len(body) // 2) + body
        for record_no, body in enumerate(bodies, 1)
    ]
    offsets = accumulate(map(len, records), initial=HEADER_BYTES)
    index = [
        struct.pack(">ii", offset // 2, len(body) // 2)
        for offset, body in zip(offsets, bodies)
    ]
    extent = _encode_bbox([ring for rings in shapes for ring in rings])

    def prepend_header(parts: list[bytes]) -> bytes:
        header_prefix = struct.pack(
            ">i20xi", FILE_CODE, (HEADER_BYTES + sum(map(len, parts))) // 2
        )
        return b"".join(
            [
                header_prefix,
                struct.pack("<ii64s", 1000, max(body[0] for body in bodies), extent),
                *parts,
            ]
        )

    members = {
        "shp": prepend_header(records),
        "shx": prepend_header(index),
        "dbf": _encode_dbf(attributes, values),
    }
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for suffix, content in {**members, "prj": JGD2011, "cpg": "UTF-8"}.items():
            archive.writestr(f"{name}.{suffix}", content)
    return zip_buffer.getvalue()


def _encode_dbf(attributes: Sequence[str], values: Sequence[list]) -> bytes:
    def encode_field(text: str | None) -> bytes:
        return (text or "").encode()[:MAX_FIELD_BYTES].decode(errors="ignore").encode()

    rows = [list(map(encode_field, row)) for row in values]
    widths = [max(1, *map(len, column)) for column in zip(*rows)]
    header = struct.pack(
        "<B3xIHH20x", 3, len(rows), 33 + 32 * len(widths), 1 + sum(widths)
    )
    fields = (
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in zip(attributes, widths)
    )
    records = (b" " + b"".join(map(bytes.ljust, row, widths)) for row in rows)
    return b"".join([header, *fields, b"\r", *records, b"\x1a"])


def _encode_gml(
    element: str,
    attributes: Sequence[str],
    values: Sequence[list],
    shapes: Sequence[_Rings],
) -> bytes:
    lines = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        '<Dataset xmlns:gml="http://www.opengis.net/gml/3.2">',
    ]
    for row, rings in zip(values, shapes):
        children = (
            _format_xml_element(name, escape(text))
            for name, text in zip(attributes, row)
            if text is not None
        )
        lines.append(
            _format_xml_element(
                element, "".join([*children, _format_gml_geometry(rings)])
            )
        )
    return re.sub(_INVALID_XML_CHARS, "", "\n".join([*lines, "</Dataset>"])).encode()


def _format_gml_geometry(rings: _Rings) -> str:
    """Format rings as GML. A ring with the opposite winding order to the first is a hole in the preceding polygon."""
    pos_lists = [" ".join(map(repr, ring[:, ::-1].ravel().tolist())) for ring in rings]
    if sum(map(len, rings)) == 1:
        return _format_xml_element(
            "gml:Point", _format_xml_element("gml:pos", pos_lists[0])
        )
    clockwise_flags = [
        (ring[1:, 0] - ring[:-1, 0]) @ (ring[1:, 1] + ring[:-1, 1]) > 0
        for ring in rings
    ]
    polygons = []
    for pos_list, is_clockwise in zip(pos_lists, clockwise_flags):
        if is_exterior := is_clockwise == clockwise_flags[0]:
            polygons.append("")
        ring = _format_xml_element(
            "gml:LinearRing", _format_xml_element("gml:posList", pos_list)
        )
        polygons[-1] += _format_xml_element(
            "gml:exterior" if is_exterior else "gml:interior", ring
        )
    return "".join(_format_xml_element("gml:Polygon", polygon) for polygon in polygons)


def _format_xml_element(name: str, content: str) -> str:
    return f"<{name}>{content}</{name}>"
