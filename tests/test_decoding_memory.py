"""Python worker memory usage while decoding track files. All files used here are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from pacelake.plans import archives
from pacelake.sources import gpx
from pacelake.sources.archives import decode_files
from tests.builders import make_upload
from tests.comparing import values


def test_records_are_yielded_before_full_batch_is_decoded(folder):
    class Record(tuple):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    def decode(content):
        Record.alive += 1000
        return [Record((int(content), Record.alive)) for _ in range(1000)]

    folder.add(
        "gpx_files",
        *(
            make_upload(file_id, str(file_id) if file_id % 7 else None)
            for file_id in range(100)
        ),
    )
    decoded_df = decode_files(folder.read("gpx_files"), decode, "number int, alive int")
    columns = (
        "size(records) AS size",
        "array_max(records.number) AS number",
        "array_max(records.alive) AS alive",
    )
    rows = decoded_df.selectExpr("file_id", "problem", *columns).collect()
    assert values(rows, "file_id", "problem", "size", "number") == [
        (file_id, None, 1000, file_id) if file_id % 7 else (file_id, "empty", 0, None)
        for file_id in range(100)
    ]
    assert values(rows, "alive")[-1] <= 10_000


def test_track_load_limits_arrow_batch_bytes_and_restores_config(
    spark, folder, warehouse, monkeypatch
):
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def fake_commit():
        sizes.extend(
            values(
                folder.read("gpx_files")
                .coalesce(1)
                .mapInArrow(measure_batches, "size long"),
                "size",
            )
        )

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    sizes = []
    original_value = spark.conf.get(config_key)
    folder.add(
        "gpx_files",
        *(
            make_upload(file_id, f"<gpx>{' ' * 100_000}</gpx>")
            for file_id in range(100)
        ),
    )
    monkeypatch.setattr(warehouse, "commit", fake_commit)
    archives.load_track_files(
        warehouse, *map(folder.read, ("export_files", "gpx_files", "fit_files"))
    )
    assert sum(sizes) > 10_000_000
    assert max(sizes) < 3_000_000
    assert spark.conf.get(config_key) == original_value


def test_large_gpx_file_is_parsed_without_holding_full_tree_in_memory():
    children = "<ele>5</ele><time>2027-05-01T00:00:00Z</time><extensions><hr>150</hr><cad>85</cad></extensions>"
    points_xml = "".join(
        f'<trkpt lat="{i}" lon="2">{children}</trkpt>' for i in range(20_000)
    )
    document = f"<gpx><trk><trkseg>{points_xml}</trkseg></trk></gpx>"
    tracemalloc.start()
    try:
        points = gpx._parse_track_points(document)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert points == [
        (str(i), "2", "5", "2027-05-01T00:00:00Z", "150", "85") for i in range(20_000)
    ]
    assert peak_bytes - retained_bytes < 2_000_000


@pytest.mark.parametrize("encoding", [None, "utf-8", "utf-16"])
def test_gpx_parsing_is_independent_of_chunk_boundaries(monkeypatch, encoding):
    text = (
        '<?xml version="1.0"?><gpx xmlns="urn:test"><wpt lat="9"/><trk><name>Zürich 😀</name><trkseg>'
        '<trkpt lat="1"><ele>10.5</ele><extensions><a><hr>141</hr></a><cad>80</cad></extensions></trkpt>'
        '<extensions><trkpt lat="9"/></extensions></trkseg><trkseg/><trkseg><trkpt lat="2"/></trkseg></trk>'
        '<rte><trkseg><trkpt lat="9"/></trkseg></rte><trk><trkseg><trkpt lat="3" lon="4"/></trkseg></trk></gpx>'
    )
    valid, *malformed = (
        doc.encode(encoding) if encoding else doc
        for doc in (text, text[:-1], text + "<gpx/>", " ")
    )
    for chunk_size in range(1, len(valid) + 2):
        monkeypatch.setattr(gpx, "_PIECE_LENGTH", chunk_size)
        assert gpx._parse_track_points(valid) == [
            ("1", None, "10.5", None, "141", "80"),
            ("2", None, None, None, None, None),
            ("3", "4", None, None, None, None),
        ]
        for document in malformed:
            with pytest.raises(ValueError, match="malformed_xml"):
                gpx._parse_track_points(document)
