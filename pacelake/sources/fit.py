"""Decode binary FIT device files. Python unpacks the raw integers, and Spark applies the unit conversions."""

import struct
from collections.abc import Iterator
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    lit,
    nullif,
    timestamp_seconds,
)

from pacelake.functions.geo import normalize_to_degrees, semicircles_to_degrees
from pacelake.sources.archives import decode_files, explode_records

# From the FIT protocol: the record message number, and its field numbers mapped to names and `struct` type codes.
RECORD_MESSAGE = 20
RECORD_FIELDS = {
    253: ("timestamp", "I"),
    0: ("position_lat", "i"),
    1: ("position_long", "i"),
    2: ("altitude", "H"),
    3: ("heart_rate", "B"),
    4: ("cadence", "B"),
    5: ("distance", "I"),
    6: ("speed", "H"),
}
# FIT uses each type's maximum as the sentinel for a missing value.
INVALID_VALUES = {"B": 2**8 - 1, "H": 2**16 - 1, "i": 2**31 - 1, "I": 2**32 - 1}
# FIT timestamps are seconds since 1989-12-31 00:00 UTC.
FIT_EPOCH = 631_065_600

_COMPRESSED_TIME = 0x80
_DEFINITION = 0x40
_DEVELOPER_FIELDS = 0x20


def decode_fit(files: DataFrame) -> DataFrame:
    """Decode each file's record messages into `records`, which is empty if the file fails validation."""
    return decode_files(
        files,
        _decode_raw_records,
        ", ".join(f"{name} long" for name, _ in RECORD_FIELDS.values()),
    )


def fit_points(decoded: DataFrame, always_degrees: bool = False) -> DataFrame:
    """Return one row per record in metres and seconds. Positions use `normalize_to_degrees` unless `always_degrees`."""
    raw_values = {
        name: nullif(col(f"record.{name}"), lit(INVALID_VALUES[code]))
        for name, code in RECORD_FIELDS.values()
    }
    max_positions = {
        f"greatest_{name}": array_max(
            array_remove(f"records.{name}", INVALID_VALUES["i"])
        )
        for name in ("position_lat", "position_long")
    }

    def to_degrees(name: str) -> Column:
        if always_degrees:
            return semicircles_to_degrees(raw_values[name])
        return normalize_to_degrees(raw_values[name], col(f"greatest_{name}"))

    typed_cols = {
        "recorded_at": timestamp_seconds(raw_values["timestamp"] + FIT_EPOCH),
        "latitude": to_degrees("position_lat"),
        "longitude": to_degrees("position_long"),
        "altitude": raw_values["altitude"] / 5 - 500,
        "heartrate": raw_values["heart_rate"].cast("int"),
        "cadence": raw_values["cadence"].cast("int"),
        "distance": raw_values["distance"] / 100,
        "speed": raw_values["speed"] / 1000,
    }
    records = explode_records(decoded.withColumns(max_positions), "record_no")
    return records.withColumns(typed_cols).drop("record", *max_positions)


def has_valid_checksum(data: bytes) -> bool:
    """Validate the trailing two-byte CRC-16/ARC by checking that the CRC polynomial divides the entire input.

    In LSB-first order, its factors are 1 + x, an even parity check, and 1 + x^14 + x^15. Squaring the latter only
    doubles its exponents, so the division takes a few shifts of one big integer instead of one step per byte.
    """
    remainder = int.from_bytes(data, "little")
    num_bits = 8 * len(data)
    has_even_parity = remainder.bit_count() % 2 == 0
    while num_bits > 15:
        scale = 2 ** (((num_bits - 1) // 15).bit_length() - 1)
        shift = min(14 * scale, num_bits - 15 * scale)
        low_bits = remainder & ((1 << shift) - 1)
        remainder = (
            remainder ^ (low_bits << 14 * scale) ^ (low_bits << 15 * scale)
        ) >> shift
        num_bits = num_bits - shift
    return has_even_parity and remainder == 0


def _decode_raw_records(content: bytes) -> list[tuple]:
    if content[8:12] != b".FIT":
        raise ValueError("not_fit")
    end = content[0] + int.from_bytes(content[4:8], "little")
    if len(content) < end + 2:
        raise ValueError("cut_off")
    if content[0] < 12:
        raise ValueError("malformed_header")
    if not has_valid_checksum(content[: end + 2]):
        raise ValueError("bad_checksum")
    try:
        return [
            values
            for message_no, values in _iter_messages(content[content[0] : end])
            if message_no == RECORD_MESSAGE
        ]
    except (LookupError, struct.error):
        raise ValueError("malformed_messages") from None


def _iter_messages(data: bytes) -> Iterator[tuple[int, tuple]]:
    """Yield each data message's global message number and its values in RECORD_FIELDS order."""
    definitions, offset, last_timestamp = {}, 0, None
    while offset < len(data):
        header, offset = data[offset], offset + 1
        compressed = header & _COMPRESSED_TIME
        if header & _DEFINITION and not compressed:
            definitions[header & 0x0F], offset = _parse_definition(data, offset, header)
            continue
        message_no, layout, get_fields = definitions[
            header >> 5 & 0x03 if compressed else header & 0x0F
        ]
        values = get_fields((*layout.unpack_from(data, offset), None))
        offset = offset + layout.size
        if compressed and last_timestamp is not None:
            # A compressed header holds the low five bits of the timestamp, which never decreases.
            last_timestamp += (header - last_timestamp) & 0x1F
            values = (last_timestamp, *values[1:])
        elif values[0] not in (None, INVALID_VALUES["I"]):
            last_timestamp = values[0]
        yield message_no, values


def _parse_definition(data: bytes, offset: int, header: int) -> tuple[tuple, int]:
    """Parse the definition at `offset`, returning (message number, struct layout, field getter) and its end offset."""
    layout = ">" if data[offset + 1] == 1 else "<"
    field_numbers = []
    message_no, field_count = struct.unpack_from(f"{layout}HB", data, offset + 2)
    end = offset + 5 + 3 * field_count
    for number, size in struct.iter_unpack("BBx", data[offset + 5 : end]):
        if (
            number in RECORD_FIELDS
            and struct.calcsize(code := RECORD_FIELDS[number][1]) == size
        ):
            layout += code
            field_numbers.append(number)
        else:
            layout += f"{size}x"
    if header & _DEVELOPER_FIELDS:
        start, end = end + 1, end + 1 + 3 * data[end]
        layout += f"{sum(data[start + 1 : end : 3])}x"
    # Undefined fields use index -1, the None that `_iter_messages` appends to the unpacked values.
    get_fields = itemgetter(
        *(
            field_numbers.index(number) if number in field_numbers else -1
            for number in RECORD_FIELDS
        )
    )
    return (message_no, struct.Struct(layout), get_fields), end
