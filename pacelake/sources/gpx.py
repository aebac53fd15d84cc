"""Parse GPX track files.

The nesting and prefixes of sensor elements vary by device, so a fixed XML schema cannot describe them. Instead,
Python extracts the raw strings from each document, and Spark does all type conversion.
"""

import re
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pacelake.functions.text import parse_instant, parse_number
from pacelake.sources.archives import decode_files, explode_records

_RAW_POINT_SCHEMA = (
    "lat string, lon string, ele string, time string, hr string, cad string"
)
_SENSOR_SUFFIXES = ("hr", "cad")
_INTEGER_PATTERN = re.compile(r"[+-]?[0-9]+")
_SEGMENTS_XPATH = "{*}trk/{*}trkseg"
_POINTS_XPATH = _SEGMENTS_XPATH + "/{*}trkpt"
_PIECE_LENGTH = 64 << 10


def decode_gpx(files: DataFrame) -> DataFrame:
    """Decode each file's track points into `records`, ignoring waypoints and route points."""
    return decode_files(files, _parse_track_points, _RAW_POINT_SCHEMA)


def gpx_points(decoded: DataFrame) -> DataFrame:
    """Return one typed row per track point, numbered in document order. Unparseable values become null."""
    point = col("record")
    typed_cols = {
        "recorded_at": parse_instant(point["time"]),
        "latitude": parse_number(point["lat"]),
        "longitude": parse_number(point["lon"]),
        "altitude": parse_number(point["ele"]),
        "heartrate": point["hr"].try_cast("int"),
        "cadence": point["cad"].try_cast("int"),
    }
    return explode_records(decoded, "point_no").withColumns(typed_cols).drop("record")


def _parse_track_points(document: str | bytes) -> list[tuple]:
    try:
        return [
            _extract_point_fields(point) for point in _iter_point_elements(document)
        ]
    except (ElementTree.ParseError, LookupError, ValueError):
        raise ValueError("malformed_xml") from None


def _iter_point_elements(document: str | bytes) -> Iterator[ElementTree.Element]:
    """Yield track points incrementally and prune them, since a full tree uses far more memory than its XML text."""
    parser = ElementTree.XMLPullParser(["start"])
    root = None
    pending = []
    for start in range(0, len(document), _PIECE_LENGTH):
        parser.feed(document[start : start + _PIECE_LENGTH])
        if start + _PIECE_LENGTH >= len(document):
            parser.close()
        for _, element in parser.read_events():
            if root is None:
                root = element
        if root is not None:
            # Defer the last point, which may continue in the next chunk. The parser populates it even once detached.
            points = pending + root.findall(_POINTS_XPATH)
            yield from points[:-1]
            pending = points[-1:]
            for segment in root.iterfind(_SEGMENTS_XPATH):
                del segment[:]
    yield from pending


def _extract_point_fields(point: ElementTree.Element) -> tuple:
    text_by_tag, extensions = {}, []
    for child in point:
        tag = child.tag.rpartition("}")[2]
        if tag == "extensions":
            extensions.extend(child.iter())
        else:
            text_by_tag.setdefault(tag, (child.text or "").strip())
    return (
        point.get("lat"),
        point.get("lon"),
        text_by_tag.get("ele"),
        text_by_tag.get("time"),
        *_extract_sensor_fields(extensions),
    )


def _extract_sensor_fields(
    extensions: list[ElementTree.Element],
) -> tuple[str | None, str | None]:
    """Extract heart rate and cadence. Stop at the first non-integer reading, as later ones may be unreliable."""
    readings = {}
    for element in extensions:
        if element.tag.endswith(_SENSOR_SUFFIXES):
            text = (element.text or "").strip()
            if not _INTEGER_PATTERN.fullmatch(text):
                break
            readings["hr" if element.tag.endswith("hr") else "cad"] = text
    return readings.get("hr"), readings.get("cad")
