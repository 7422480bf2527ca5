"""Builders for small Shapefile and GML test deliveries, and a naive reference reader for standard deliveries."""

import io
import math
import re
import struct
import zipfile
from functools import cache
from itertools import accumulate

import numpy as np

from tests.support import read_rows

GEOGRAPHIC_PRJ = 'GEOGCS["JGD2011",DATUM["JGD2011",AUTHORITY["EPSG","1128"]],AUTHORITY["EPSG","6668"]]'

_FIELD_WIDTHS = {"POLY_ID": 18, "CLASS_CD": 4, "CLASS_NM": 30, "SCENARIO": 14}
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)


def make_projected_prj(lat0, lng0, scale=0.9999, easting=0, northing=0):
    names = (
        "latitude_of_origin",
        "central_meridian",
        "scale_factor",
        "false_easting",
        "false_northing",
    )
    parameters = ",".join(
        f'PARAMETER["{n}",{v}]'
        for n, v in zip(names, (lat0, lng0, scale, easting, northing))
    )
    return f'PROJCS["plane",{GEOGRAPHIC_PRJ},PROJECTION["Transverse_Mercator"],{parameters},AUTHORITY["EPSG","6677"]]'


def shapefile(records, prj=GEOGRAPHIC_PRJ, without=None, shp_bytes=None):
    """Build a zipped Shapefile from (attribute values, rings of (x, y)) records."""
    shapes = b""
    for record_no, (_, rings) in enumerate(records, 1):
        body = struct.pack("<i", 0)
        if rings:
            *offsets, n_vertices = accumulate(map(len, rings), initial=0)
            coords = [value for ring in rings for vertex in ring for value in vertex]
            body = struct.pack(
                f"<i32x{2 + len(offsets)}i{len(coords)}d",
                5,
                len(rings),
                n_vertices,
                *offsets,
                *coords,
            )
        shapes += struct.pack(">ii", record_no, len(body) // 2) + body
    shp = (
        struct.pack(">i20xi", 9994, 50 + len(shapes) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + shapes
    )

    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(_FIELD_WIDTHS),
        1 + sum(_FIELD_WIDTHS.values()),
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), b"C", width)
            for name, width in _FIELD_WIDTHS.items()
        )
        + b"\r"
    )
    for values, _ in records:
        dbf += b" " + b"".join(
            str(v).encode("cp932").ljust(width)
            for v, width in zip(values, _FIELD_WIDTHS.values())
        )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for suffix, content in {"shp": shp[:shp_bytes], "dbf": dbf, "prj": prj}.items():
            if suffix != without:
                archive.writestr(f"layer.{suffix}", content)
    return buffer.getvalue()


def merge_archives(**archives):
    """Merge zip archives, using each keyword as the file stem of its members and interleaving them by extension."""
    members = {}
    for stem, content in archives.items():
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members |= {
                f"{stem}.{name[-3:]}": archive.read(name) for name in archive.namelist()
            }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in sorted(members, key=lambda name: name[-3:]):
            archive.writestr(name, members[name])
    return buffer.getvalue()


def gml(*zones):
    """Build a GML Dataset from (id, children as XML, [(exterior or interior, posList text)]) zones."""
    text = '<Dataset xmlns:gml="urn:example:gml">'
    for zone_id, children, rings in zones:
        rings_xml = "".join(
            f"<gml:{tag}><gml:posList>{coords}</gml:posList></gml:{tag}>"
            for tag, coords in rings
        )
        text += f'<Zone id="{zone_id}">{children}<gml:Polygon>{rings_xml}</gml:Polygon></Zone>'
    return f"{text}</Dataset>".encode()


def source_files(contents):
    return [
        {"file_path": path, "file_bytes": content} for path, content in contents.items()
    ]


def project(lat, lng, lat0, lng0, scale):
    """Compute Transverse Mercator from its definition: the meridian arc, continued to complex isometric latitudes."""
    flattening = 1 / 298.257222101
    e = math.sqrt(flattening * (2 - flattening))

    def meridian_arc(phi):
        curvature = (1 - (e * np.sin(phi * (_NODES + 1) / 2)) ** 2) ** -1.5
        return 6378137 * (1 - e * e) * phi / 2 * (_WEIGHTS @ curvature)

    phi = complex(math.radians(lat))
    isometric_lat = (
        np.arctanh(np.sin(phi))
        - e * np.arctanh(e * np.sin(phi))
        + 1j * math.radians(lng - lng0)
    )
    for _ in range(8):
        phi = np.arcsin(np.tanh(isometric_lat + e * np.arctanh(e * np.sin(phi))))
    position = scale * (meridian_arc(phi) - meridian_arc(math.radians(lat0)))
    return position.imag, position.real


def _unproject(x, y, prj):
    if not prj.startswith("PROJCS"):
        return {"lng": x, "lat": y}
    parameters = [
        float(value) for value in re.findall(r'PARAMETER\["\w+",([^]]+)', prj)[:3]
    ]
    lat, lng = parameters[:2]
    for _ in range(6):
        easting, northing = project(lat, lng, *parameters)
        lat, lng = lat + (y - northing) / 110_950, lng + (
            x - easting
        ) / 111_450 / math.cos(math.radians(lat))
    return {"lng": float(lng), "lat": float(lat)}


def _parse_shapefile_records(content):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = {name[-3:]: archive.read(name) for name in archive.namelist()}
    attributes = struct.iter_unpack("x18s4s30s14s", members["dbf"][161:-1])
    for values, (word_offset, _) in zip(
        attributes, struct.iter_unpack(">ii", members["shx"][100:]), strict=True
    ):
        shape = members["shp"][2 * word_offset + 8 :]
        rings = []
        if shape[0]:
            n_rings, n_vertices = struct.unpack_from("<ii", shape, 36)
            offsets = struct.unpack_from(f"<{n_rings}i", shape, 44)
            coords = struct.iter_unpack(
                "<dd", shape[44 + 4 * n_rings :][: 16 * n_vertices]
            )
            vertices = [_unproject(x, y, members["prj"].decode()) for x, y in coords]
            rings = [
                vertices[start:end] for start, end in zip(offsets, [*offsets[1:], None])
            ]
        yield *(value.decode("cp932").strip() or None for value in values), rings


def _parse_gml_records(content):
    for zone_id, zone in re.findall(
        '(?s)<Zone id="(.*?)">(.*?)</Zone>', content.decode()
    ):
        children = (
            re.search(f"<{name}>(.*?)<", zone)
            for name in ("classCode", "className", "scenario")
        )
        pos_lists = (
            [float(token) for token in text.split()]
            for text in re.findall("<gml:posList>([^<]*)", zone)
        )
        rings = [
            [{"lng": lng, "lat": lat} for lat, lng in zip(coords[::2], coords[1::2])]
            for coords in pos_lists
        ]
        yield zone_id, *(child and child[1] for child in children), rings


@cache
def read_deliveries(data_dir):
    """Return the records of all intact delivery files, oldest first, with coordinates in degrees."""
    rows = []
    for file in sorted(
        read_rows(data_dir, "source_files"),
        key=lambda file: (file["modified_at"], file["file_path"]),
    ):
        path = file["file_path"]
        content = file["file_bytes"]
        if path.endswith(".zip") and zipfile.is_zipfile(io.BytesIO(content)):
            records = _parse_shapefile_records(content)
        else:
            records = _parse_gml_records(content) if b"</Dataset>" in content else []
        for record_no, (
            polygon_id,
            class_code,
            class_name,
            scenario,
            rings,
        ) in enumerate(records, 1):
            layer, prefecture = path[:-4].rpartition("/")[2].split("_")
            rows.append(
                {
                    "file_path": path,
                    "record_no": record_no,
                    "layer": layer,
                    "pref_code": prefecture,
                    "polygon_id": polygon_id and int(polygon_id),
                    "class_code": class_code and int(class_code),
                    "class_name": class_name,
                    "scenario": scenario,
                    "rings": rings,
                }
            )
    return rows
