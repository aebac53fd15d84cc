"""Simple, unoptimized reference readers and writers for the archive formats, used to test the distributed parsers."""

import csv
import io
import math
import struct
from datetime import UTC, datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from pacelake.sources.export_csv import HEADER_TO_COLUMN, TEXT_COLUMNS

FIT_EPOCH_DATETIME = datetime(1989, 12, 31, tzinfo=UTC)


def try_convert(convert, value):
    try:
        return convert(value)
    except (TypeError, ValueError):
        return None


def read_export(file):
    lines = io.StringIO((file["content"] or "").lstrip("\ufeff"), newline="")
    try:
        header, *data_rows = filter(None, csv.reader(lines, strict=True))
    except (csv.Error, ValueError):
        return
    for row_no, fields in enumerate(data_rows, start=1):
        text_by_header = dict(reversed(list(zip(header, fields))))
        row = {
            "file_id": file["file_id"],
            "row_no": row_no,
            "athlete_id": file["athlete_id"],
        }
        for header_name, column in HEADER_TO_COLUMN.items():
            text = text_by_header.get(header_name) or None
            row[column] = (
                text
                if column in TEXT_COLUMNS
                else try_convert(int if column == "activity_id" else float, text)
            )
        yield row | {"source": "bulk_export" if "Activity ID" in header else None}


def read_gpx(file):
    def get_text(element):
        return "".join(
            node.data for node in element.childNodes if hasattr(node, "data")
        ).strip()

    try:
        points = minidom.parseString(file["content"] or "").getElementsByTagNameNS(
            "*", "trkpt"
        )
    except ExpatError:
        return
    for point_no, point in enumerate(points, start=1):
        children = {node.localName: node for node in point.childNodes if node.localName}
        text_by_tag = {name: get_text(node) for name, node in children.items()}
        sensors = {"heartrate": None, "cadence": None}
        for element in (
            children["extensions"].getElementsByTagName("*")
            if "extensions" in children
            else []
        ):
            if element.tagName.endswith(("hr", "cad")):
                if (reading := try_convert(int, get_text(element))) is None:
                    break
                sensors[
                    "heartrate" if element.tagName.endswith("hr") else "cadence"
                ] = reading
        yield {
            "file_id": file["file_id"],
            "point_no": point_no,
            "recorded_at": try_convert(datetime.fromisoformat, text_by_tag.get("time")),
            "latitude": try_convert(float, point.getAttribute("lat")),
            "longitude": try_convert(float, point.getAttribute("lon")),
            "altitude": try_convert(float, text_by_tag.get("ele")),
            **sensors,
        }


def bitwise_crc(data):
    crc = 0
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ 0xA001 if crc & 1 else crc >> 1
    return crc


def read_fit(file, always_degrees=False):
    raw_records = list(_decode_raw_fit_records(file["content"] or b""))

    def scale_field(fields, field_number, factor, offset=0):
        return (
            fields[field_number] * factor + offset if field_number in fields else None
        )

    def get_coordinate_scale(field_number):
        max_value = max(fields.get(field_number, -math.inf) for fields in raw_records)
        return 180 / 2**31 if always_degrees or max_value > 200 else 1.0

    for record_no, fields in enumerate(raw_records, start=1):
        yield {
            "file_id": file["file_id"],
            "record_no": record_no,
            "recorded_at": scale_field(
                fields, 253, timedelta(seconds=1), FIT_EPOCH_DATETIME
            ),
            "latitude": scale_field(fields, 0, get_coordinate_scale(0)),
            "longitude": scale_field(fields, 1, get_coordinate_scale(1)),
            "altitude": scale_field(fields, 2, 0.2, -500),
            "heartrate": fields.get(3),
            "cadence": fields.get(4),
            "distance": scale_field(fields, 5, 0.01),
            "speed": scale_field(fields, 6, 0.001),
        }


def _decode_raw_fit_records(content):
    if (
        content[8:12] != b".FIT"
        or len(content) != content[0] + struct.unpack_from("<I", content, 4)[0] + 2
    ):
        return
    stream = io.BytesIO(b"" if bitwise_crc(content) else content[content[0] : -2])
    definitions = {}
    while header := stream.read(1):
        if header[0] & 0x40:
            order = "big" if stream.read(2)[1] else "little"
            message_number = int.from_bytes(stream.read(2), order)
            definitions[header[0] & 15] = (
                order,
                message_number,
                [stream.read(3) for _ in range(stream.read(1)[0])],
            )
            continue
        order, message_number, field_definitions = definitions[header[0] & 15]
        fields = {}
        for field_number, size, _ in field_definitions:
            value = int.from_bytes(stream.read(size), order, signed=field_number < 2)
            if value != 2 ** (8 * size - (field_number < 2)) - 1:
                fields[field_number] = value
        if message_number == 20:
            yield fields


def make_fit_definition(local_type, message_number, fields, order="<"):
    """Build a FIT definition message. `fields` is a sequence of (field number, size in bytes) pairs."""
    header = struct.pack(
        f"{order}BBBHB", 0x40 | local_type, 0, order == ">", message_number, len(fields)
    )
    return header + b"".join(
        bytes([field_number, size, 0]) for field_number, size in fields
    )


def make_fit_file(*messages, header_size=14):
    data = b"".join(messages)
    content = (
        struct.pack("<BBHI4s", header_size, 16, 100, len(data), b".FIT").ljust(
            header_size, b"\0"
        )
        + data
    )
    return content + struct.pack("<H", bitwise_crc(content))
