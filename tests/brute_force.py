"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

import gzip
import json
import math
import re
import unicodedata
import zlib
from datetime import date
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np

from tests.support import read_rows

METRES_PER_DEGREE = 6371008.8 * math.pi / 180


def nfkc(text):
    return text and unicodedata.normalize("NFKC", text)


def in_japan(lat, lng):
    return lat is not None and lng is not None and 20 <= lat <= 46 and 122 <= lng <= 154


def project_to_plane(lat, lng):
    return (
        complex((lng - 139) * math.cos(math.radians(35)), lat - 35) * METRES_PER_DEGREE
    )


def cell(lat, lng, edge_m):
    point = project_to_plane(lat, lng) / edge_m
    row = round(point.imag / 1.5)
    column = round(point.real / math.sqrt(3) - row / 2)
    candidates = [
        (q, r) for q in range(column - 2, column + 3) for r in range(row - 2, row + 3)
    ]
    return min(
        candidates,
        key=lambda c: (
            abs(point - complex(math.sqrt(3) * (c[0] + c[1] / 2), 1.5 * c[1])),
            c,
        ),
    )


def hex_grid_distance(a, b):
    dq, dr = a[0] - b[0], a[1] - b[1]
    return max(abs(dq), abs(dr), abs(dq + dr))


def great_circle_distances(points, sites):
    """Return the great-circle distance in metres from every point to every site."""
    lat1, lng1 = (
        np.array([[point[axis]] for point in points]) for axis in ("lat", "lng")
    )
    lat2, lng2 = (np.array([site[axis] for site in sites]) for axis in ("lat", "lng"))
    lng_term = (
        np.cos(np.radians(lat1))
        * np.cos(np.radians(lat2))
        * np.sin(np.radians(lng2 - lng1) / 2) ** 2
    )
    return (
        2
        * 6371008.8
        * np.arcsin(np.sqrt(np.sin(np.radians(lat2 - lat1) / 2) ** 2 + lng_term))
    )


def is_inside(rings, lat, lng):
    crossings = sum(
        lng
        < a["lng"] + (b["lng"] - a["lng"]) * (lat - a["lat"]) / (b["lat"] - a["lat"])
        for ring in rings
        for a, b in zip(ring, ring[1:])
        if (a["lat"] > lat) != (b["lat"] > lat)
    )
    return crossings % 2 == 1


def decompress_file(file):
    try:
        return (
            gzip.decompress(file["file_bytes"])
            if file["file_path"].endswith(".gz")
            else file["file_bytes"]
        )
    except (OSError, EOFError, zlib.error):
        return None


def _read_json_records(data_dir, path_prefix, member):
    for file in sorted(
        read_rows(data_dir, "source_files"), key=itemgetter("modified_at", "file_path")
    ):
        if file["file_path"].startswith(path_prefix):
            try:
                records = json.loads(decompress_file(file) or b"").get(member, [])
            except ValueError:
                continue
            yield from (
                (file["file_path"], index, record)
                for index, record in enumerate(records)
            )


def trades(data_dir):
    def parse_int(text):
        return (
            int(text)
            if text and text.isascii() and text.isdigit() and len(text) <= 12
            else None
        )

    for path, trade_no, trade in _read_json_records(data_dir, "trades/", "data"):
        year, quarter, prefecture = path.rpartition("/")[2].partition(".")[0].split("_")
        period = re.fullmatch(
            "(令和|平成)([0-9]{1,2})年第([1-4])四半期",
            nfkc(trade.get("Period") or "").replace("元", "1"),
        )
        quarter_start = period and date(
            (2018 if period[1] == "令和" else 1988) + int(period[2]),
            3 * int(period[3]) - 2,
            1,
        )
        yield {
            "file_path": path,
            "trade_no": trade_no,
            "file_year": int(year),
            "file_quarter": int(quarter[1]),
            "pref_code": prefecture,
            "trade_type": trade.get("Type"),
            "area_code": trade.get("MunicipalityCode"),
            "municipality": trade.get("Municipality"),
            "trade_price": parse_int(trade.get("TradePrice")),
            "area_m2": parse_int(trade.get("Area")),
            "quarter_start": quarter_start,
        }


def facilities(data_dir):
    latest_by_id = {}
    for path, _, feature in _read_json_records(data_dir, "poi/", "features"):
        properties = feature["properties"]
        lng, lat = (
            feature["geometry"]["coordinates"] if feature["geometry"] else (None, None)
        )
        if (
            in_japan(lat, lng)
            and properties.get("osm_type")
            and properties.get("osm_id")
        ):
            poi_id = f"{properties['osm_type']}/{properties['osm_id']}"
            latest_by_id[poi_id] = {
                "poi_id": poi_id,
                "region": path.rpartition("/")[2].partition("_")[0],
                "tag": properties.get("tag"),
                "poi_name": properties.get("name"),
                "brand": properties.get("brand"),
                "lat": lat,
                "lng": lng,
                **dict(zip(("cell_q", "cell_r"), cell(lat, lng, 201))),
            }
    return list(latest_by_id.values())


def towns(data_dir):
    towns_by_key = {}
    for place in sorted(read_rows(data_dir, "map_places"), key=itemgetter("place_id")):
        parts = [place["prefecture"], place["municipality"], place["place_name"]]
        if (
            place["kind"] == "town"
            and None not in parts
            and in_japan(place["lat"], place["lng"])
        ):
            key = "".join(nfkc("".join(parts)).split())
            town = {
                "town_key": key,
                "place_id": place["place_id"],
                "lat": place["lat"],
                "lng": place["lng"],
            }
            towns_by_key.setdefault(key, town | {"n_entries": 0})["n_entries"] += 1
    return towns_by_key


@cache
def elements(data_dir):
    latest_docs = {
        row["file_path"]: row
        for row in sorted(
            read_rows(data_dir, "doc_texts"), key=itemgetter("updated_at")
        )
    }
    element_rows = []
    for path, doc in latest_docs.items():
        lines = [
            (page_no, content)
            for page_no, page in enumerate(doc["page_texts"] or [], 1)
            for line in (page or "").split("\n")
            if path.startswith("pdf/")
            and (content := nfkc(line).strip())
            and not re.fullmatch("- [0-9]+ -", content)
        ]
        doc_kind = {"jyusetsu": "disclosure", "pamphlet": "brochure"}.get(
            path.split("/")[-1].split("_")[0], "other"
        )
        section_no = 0
        for element_no, (page_no, content) in enumerate(lines):
            is_heading = element_no > 0 and bool(re.match("■|第[0-9]+条", content))
            section_no += is_heading
            element_rows.append(
                {
                    "file_path": path,
                    "element_no": element_no,
                    "doc_kind": doc_kind,
                    "property_id": doc["property_id"],
                    "page_no": page_no,
                    "section_no": section_no,
                    "element_type": (
                        "heading" if is_heading else "text" if element_no else "title"
                    ),
                    "content": content,
                }
            )
    return element_rows


def sections(data_dir):
    for _, section_elements in groupby(
        elements(data_dir), itemgetter("file_path", "section_no")
    ):
        heading, *lines = section_elements
        yield heading, [line["content"] for line in lines]


def chunks(data_dir):
    for heading, lines in sections(data_dir):
        body = "".join(lines)
        for chunk_no, start in enumerate(range(0, len(body), 450)):
            yield {
                "chunk_id": f"{heading['file_path']}#{heading['section_no']}#{chunk_no}",
                **{
                    name: heading[name]
                    for name in ("file_path", "doc_kind", "property_id")
                },
                "heading": heading["content"],
                "chunk_to_embed": f"{heading['content']}\n{body[start : start + 500]}",
            }
            if start + 500 >= len(body):
                break


def parse_memo_profile(memo):
    text = nfkc(memo) or ""

    def extract_amount(keyword):
        match = re.search(keyword + "[^0-9。]{0,4}([0-9][0-9,]{0,8})万", text)
        return match and int(match[1].replace(",", "")) * 10_000

    def find_first_keyword(keywords, suffix=""):
        matches = [word for word in keywords.split() if word + suffix in text]
        return min(matches, key=lambda word: text.index(word + suffix), default=None)

    return {
        "annual_income": extract_amount("年収"),
        "budget_max": extract_amount("予算"),
        "family_type": find_first_keyword("単身 夫婦のみ 夫婦と子 二世帯"),
        "life_stage": find_first_keyword("独身 新婚 ファミリー シニア"),
        "desired_type": find_first_keyword("戸建 マンション", "希望"),
    }
