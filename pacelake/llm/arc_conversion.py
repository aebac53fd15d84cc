"""Convert legacy ARC files to WARC, deduplicating payloads.

The files are streamed in two passes. The first indexes their captures so that Spark can select the original record for
each payload. The second writes one WARC file per ARC file. Only the index is shuffled; payloads stay local to the task.
"""

import re
import string
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from posixpath import basename
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, struct, substr

from pacelake import filesystem
from pacelake.llm.arc import ArcReader, ArcRecord
from pacelake.llm.files import create_file, list_files
from pacelake.llm.steps import saved
from pacelake.llm.tasks import map_groups, map_rows
from pacelake.llm.warc import compress_record, digest, open_archive, split_http
from pacelake.operators.groups import top_n_per_group, join_salted

MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 4
INDEX_SCHEMA = (
    "arc_file string, offset long, record_id string, target_uri string, captured_at string, http_headers string, "
    "payload_digest string, payload_bytes long"
)
REPORT_SCHEMA = "arc_file string, warc_file string, records long, revisits long, skipped_bytes long, is_cut_off boolean"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps ARC header fields to the WARC fields that store them.
_ARC_TO_WARC_FIELDS = {
    "ip_address": "WARC-IP-Address",
    "content_type": "ARC-Content-Type",
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}


def convert_arc_files(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Sequence[Column | str] = ("captured_at",),
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each `.arc` and `.arc.gz` under `source` to a `.warc.gz` in `target`, and return a per-file report.

    The file header becomes `warcinfo`, HTTP and DNS captures `response`, and everything else `resource`. Complete HTTP
    captures with identical payloads of at least `min_revisit_bytes` are deduplicated: the first by `precedence` (a sort
    order over the `index_captures` columns, with ties broken by file and offset) stays a response. The duplicates
    become `revisit` records that reference it and keep their own headers.

    Record ids and file names are deterministic, so task retries and job reruns write identical bytes. Corrupt input
    never fails the job: see `ArcReader`. Empty payloads are kept. The report is empty if there are no input files.
    """
    source = filesystem.qualify_path(spark, source)
    target = filesystem.make_folder(spark, target)
    captures_df = saved(
        index_captures(spark, source).filter(col("payload_bytes") >= min_revisit_bytes)
    )
    dedup_keys = ["payload_digest", "payload_bytes"]
    original = struct("record_id", "target_uri", "captured_at").alias("original")
    originals_df = top_n_per_group(
        captures_df, dedup_keys, [*precedence, "arc_file", "offset"]
    ).select(*dedup_keys, original)
    duplicate_groups_df = saved(
        captures_df.groupBy(*dedup_keys)
        .count()
        .filter("count > 1")
        .join(originals_df, dedup_keys)
    )
    duplicates_df = join_salted(
        captures_df, duplicate_groups_df, dedup_keys, "count", "record_id"
    )
    revisits_df = duplicates_df.filter(
        col("record_id") != col("original.record_id")
    ).select("arc_file", "offset", "original")

    # Add a sentinel row with a null offset for each file, so that files without revisits are also converted.
    files_df = _list_arc_files(spark, source)
    plan_df = revisits_df.unionByName(files_df, allowMissingColumns=True)
    convert = partial(_convert_file, source, target)
    return saved(
        map_groups(
            plan_df,
            ["arc_file"],
            [asc_nulls_last("offset")],
            convert,
            REPORT_SCHEMA,
            files_df.count(),
        )
    )


def index_captures(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per complete HTTP capture in the ARC files under `source`, with its WARC record metadata."""
    source = filesystem.qualify_path(spark, source)

    def index_files(rows: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (arc_file,) in rows:
            with open_archive(f"{source}/{arc_file}") as stream:
                for record in ArcReader(stream):
                    if _is_http(record) and not record.is_truncated:
                        headers, payload = split_http(record.content)
                        metadata = (
                            headers.decode("latin-1"),
                            digest(payload),
                            len(payload),
                        )
                        yield arc_file, record.offset, *_get_warc_identifiers(
                            arc_file, record
                        ), *metadata

    return map_rows(_list_arc_files(spark, source), index_files, INDEX_SCHEMA)


def _list_arc_files(spark: SparkSession, source: str) -> DataFrame:
    relative_path = substr("path", lit(len(source) + 2))
    return list_files(spark, source, "*.{arc,arc.gz}").select(
        relative_path.alias("arc_file")
    )


def _convert_file(
    source: str, target: str, key: tuple[str], revisits: Iterator[tuple]
) -> Iterator[tuple]:
    (arc_file,), counts = key, Counter()
    next_offset, original = next(revisits)
    with open_archive(f"{source}/{arc_file}") as stream, create_file(
        f"{target}/{_warc_name(arc_file)}"
    ) as output:
        reader = ArcReader(stream)
        for record in reader:
            is_revisit = record.offset == next_offset
            fields, block = _to_warc(arc_file, record, original if is_revisit else None)
            output.write(compress_record(fields, block, COMPRESSION_LEVEL))
            counts[fields["WARC-Type"]] += 1
            if is_revisit:
                next_offset, original = next(revisits)
    yield arc_file, _warc_name(arc_file), counts.total(), counts[
        "revisit"
    ], reader.skipped_bytes, reader.is_cut_off


def _to_warc(
    arc_file: str, record: ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to WARC header fields and a content block."""
    record_id, target_uri, captured_at = _get_warc_identifiers(arc_file, record)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": captured_at,
    }
    if record.url.startswith(b"filedesc:"):
        info = f"format: WARC File Format 1.1\r\nconverted-from: {quote(arc_file)}\r\n"
        info += f"arc-file-header: {_percent_encode(record.content)}\r\n"
        info_fields = {
            "WARC-Filename": _warc_name(arc_file),
            "Content-Type": "application/warc-fields",
        }
        return fields | info_fields | {"WARC-Type": "warcinfo"}, info.encode()

    fields |= {
        "WARC-Target-URI": target_uri,
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
    }
    fields |= {
        _ARC_TO_WARC_FIELDS[name]: _percent_encode(value)
        for name, value in record.fields.items()
    }
    if not _is_http(record):
        return (
            fields
            | {
                "WARC-Type": (
                    "response" if record.url.startswith(b"dns:") else "resource"
                ),
                "WARC-Payload-Digest": digest(record.content),
                "Content-Type": fields.get(
                    "ARC-Content-Type", "application/octet-stream"
                ),
            },
            record.content,
        )

    headers, payload = split_http(record.content)
    fields |= {
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None:
        return fields, record.content
    return (
        fields
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["target_uri"],
            "WARC-Refers-To-Date": original["captured_at"],
        },
        headers,
    )


def _get_warc_identifiers(arc_file: str, record: ArcRecord) -> tuple[str, str, str]:
    """Return a record's id, target URI and capture date in WARC format."""
    target_uri = quote(record.url, safe=string.punctuation)
    captured_at = record.captured_at.isoformat().replace("+00:00", "Z")
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{arc_file} {record.offset} {captured_at} {target_uri}"
    )
    return f"<{record_uuid.urn}>", target_uri, captured_at


def _warc_name(arc_file: str) -> str:
    """Build the WARC file name, appending a hash of the path to avoid name collisions across directories."""
    stem = re.sub(r"\.arc(\.gz)?$", "", basename(arc_file))
    return f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, arc_file).hex[:16]}.warc.gz"


def _is_http(record: ArcRecord) -> bool:
    return record.content.startswith(b"HTTP/") and not record.url.startswith(
        b"filedesc:"
    )


def _percent_encode(value: bytes) -> str:
    return quote(value, safe=string.punctuation + " ")
