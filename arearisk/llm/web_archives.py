"""Write web pages to WACZ packages (zipped WARC archives) and read them without extraction.

A package holds WARC files under ``archive/``, stored rather than deflated, and CDXJ indexes under
``indexes/``. Reading takes two steps. ``read_index`` parses each package's central directory and
loads its index as rows of record locations. Those rows can be filtered like any DataFrame, and
``read_records`` then fetches only their byte ranges, splitting a large package across many tasks.
Nearby ranges are coalesced into a single request.

A null html is written as an empty payload, and a null or empty URL as ``about:blank``. Every row
produces one record. If several rows share the largest page_id for a payload, all are written as
responses. A row with a null page_id can be a revisit but is never the target of one. Empty input
produces no packages and no records. A very long page is still a single record. A corrupt package
fails the job with an error that names it.
"""

import hashlib
import json
import math
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    nullif,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arearisk.llm import task_files, warc_records, zip_directory
from arearisk.llm.arrays import slice_by_bytes
from arearisk.llm.joins import join_table, with_lookup_column
from arearisk.runtime import materialise_with_metrics, compute_num_tasks
from arearisk.sources.storage import latest_version, next_version, qualify_path

MIN_REVISIT_BYTES = 1000
RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string, refers_to long,
    refers_to_record string, payload_bytes long, payload_digest string, payload binary"""

_WARC_NAME = "data.warc.gz"
_MAX_RECORDS_PER_PACKAGE = 200_000
_PACKAGES_PER_TASK = (1, 16)
_BYTES_PER_TASK = (1 << 20, 128 << 20)
_BATCH_BYTES = 4 << 20


def _format_cdxj_line(uri: str, timestamp: str, offset: int, length: int) -> str:
    """Format a CDXJ line: the URL with reversed host labels, the timestamp and record location."""
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    location = {"url": uri, "filename": _WARC_NAME, "offset": offset, "length": length}
    return f"{','.join(reversed(host.split('.')))})/{path} {timestamp} {json.dumps(location)}\n"


def _build_resource_entry(member: zipfile.ZipInfo, sha256: str) -> dict:
    path, size = member.filename, member.file_size
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _write_package(
    uri: str, pages: Iterator[dict], capture_time: datetime, package_bytes: int
) -> int:
    """Write pages until the package is full or the input ends, and return the record count."""
    index_lines = []
    offset = 0
    warc_hash = hashlib.sha256()
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    with task_files.create(uri) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                target_uri = warc_records.escape_target_uri(page["url"])
                record = warc_records.serialize_record(
                    page["page_id"],
                    target_uri,
                    warc_date,
                    page["payload"],
                    page["refers_to"],
                )
                index_lines.append(
                    _format_cdxj_line(target_uri, timestamp, offset, len(record))
                )
                offset += warc.write(record)
                warc_hash.update(record)
                if (
                    offset >= package_bytes
                    or len(index_lines) >= _MAX_RECORDS_PER_PACKAGE
                ):
                    break
        index_bytes = "".join(sorted(index_lines)).encode()
        package.writestr("indexes/index.cdxj", index_bytes)
        digests = (warc_hash.hexdigest(), hashlib.sha256(index_bytes).hexdigest())
        resources = [*map(_build_resource_entry, package.infolist(), digests)]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with their ``payload`` and, for duplicates, the canonical id in ``refers_to``."""
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    content_hash = when(F.length("payload") >= min_bytes, unhex(sha2("payload", 256)))
    canonical_pages = (
        pages.groupBy(content_hash.alias("content"))
        .agg(
            F.max("page_id").alias("keeper"), count_if(F.length("payload") >= min_bytes)
        )
        .toDF("content", "keeper", "copies")
        .where("copies > 1")
    )
    joined_df, canonical_col = with_lookup_column(
        pages, content_hash, canonical_pages.drop("copies")
    )
    return joined_df.withColumn("refers_to", nullif(canonical_col, "page_id")).drop(
        canonical_col
    )


def write_packages(
    pages: DataFrame,
    path: str,
    capture_time: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = 1 << 30,
) -> str:
    """Archive rows of ``page_id``, ``url`` and ``html`` as the next version at ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id stores
    the payload and the others get revisit records. ``capture_time`` defaults to the current time.
    Returns the output folder.
    """
    spark, capture_time = pages.sparkSession, (
        capture_time or datetime.now(UTC)
    ).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            b[row_slice]
            for b in batches
            for row_slice in slice_by_bytes(b["payload"], _BATCH_BYTES)
        )
        rows = (row for batch in slices for row in batch.to_pylist())
        prefix = task_files.make_attempt_name()
        for package_index, first_row in zip(count(), rows):
            name = f"{prefix}-{package_index:06d}.wacz"
            num_records = _write_package(
                f"{root}/{name}", chain([first_row], rows), capture_time, package_bytes
            )
            yield pa.record_batch({"package": [name], "records": [num_records]})

    with next_version(spark, path) as folder:
        root = qualify_path(spark, folder)
        records = _with_revisits(pages, min_revisit_bytes)
        records.mapInArrow(
            write_partition, "package string, records long"
        ).write.parquet(f"{folder}/manifest")
    return folder


def list_written_packages(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``package`` URIs of the latest version ``write_packages`` wrote to ``path``."""
    folder = latest_version(spark, path)
    uri = concat(lit(f"{qualify_path(spark, folder)}/"), "package")
    return spark.read.parquet(f"{folder}/manifest").select(uri.alias("package"))


def discover_packages(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``package`` URI of each ``*.wacz`` file under ``path``, such as crawler output.

    Spark lists the files without reading their contents.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("package"))


@contextmanager
def _opened(uri: str) -> Iterator[pa.NativeFile]:
    with task_files.open_file(uri) as file:
        try:
            yield file
        except (ValueError, KeyError, struct.error, zlib.error) as error:
            raise ValueError(f"Cannot read {uri}: {error!r}") from error


def _decompress_chunks(chunks: Iterator[bytes], wbits: int) -> Iterator[bytes]:
    """Yield the decompressed content of one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _read_line_batches(
    file: pa.NativeFile, name: str, member: zip_directory.ZipMember
) -> Iterator[list]:
    stream = file.get_stream(member.offset, member.size)
    chunks = (stream.read(1 << 18) for _ in range(math.ceil(member.size / (1 << 18))))
    if member.method != zip_directory.STORED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, warc_records.GZIP_WBITS)
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield [line for line in lines if line.strip() and not line.startswith(b"!")]


def _read_package_index(uri: str) -> Iterator[pa.RecordBatch]:
    with _opened(uri) as file:
        members = zip_directory.read_members(file)

        def parse_index_line(line: bytes) -> dict:
            entry = json.loads(line.split(b" ", 2)[-1])
            warc = members.get(f"archive/{entry['filename']}")
            offset = int(entry["offset"])
            length = int(entry["length"])
            if (
                not warc
                or warc.method != zip_directory.STORED
                or offset + length > warc.size
            ):
                raise ValueError(
                    f"{entry['filename']} is absent, deflated or too short"
                )
            absolute_offset = warc.offset + offset
            return {
                "package": uri,
                "url": entry["url"],
                "offset": absolute_offset,
                "length": length,
            }

        index_names = [
            name for name in members if name.startswith("indexes/") and ".cdx" in name
        ]
        if not index_names:
            raise ValueError("The package has no index")
        for name in index_names:
            for lines in filter(None, _read_line_batches(file, name, members[name])):
                yield pa.RecordBatch.from_pylist([*map(parse_index_line, lines)])


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per record with its ``package``, ``url``, byte ``offset`` and ``length``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["package"].to_pylist():
                yield from _read_package_index(uri)

    num_tasks = compute_num_tasks(
        packages.sparkSession, packages.count(), *_PACKAGES_PER_TASK
    )
    partitioned_df = packages.select("package").repartition(num_tasks)
    return partitioned_df.mapInArrow(
        read_partition, "package string, url string, offset long, length long"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``read_index`` rows, with the columns of ``RECORD_SCHEMA``."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (row for batch in batches for row in batch.to_pylist())
        records = []
        buffered_bytes = 0
        for uri, package_entries in groupby(entries, itemgetter("package")):
            with _opened(uri) as file:
                ranges = map(itemgetter("offset", "length"), package_entries)
                for data in task_files.read_ranges(file, ranges, _BATCH_BYTES):
                    records.append(warc_records.parse_record(data))
                    buffered_bytes += len(data) + len(records[-1]["payload"] or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    locations, metrics = materialise_with_metrics(
        index.select("package", "offset", "length"), bytes="sum(length)"
    )
    num_tasks = compute_num_tasks(
        index.sparkSession, metrics["bytes"] or 0, *_BYTES_PER_TASK
    )
    partitioned_df = locations.repartitionByRange(num_tasks, "package", "offset")
    return partitioned_df.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` from the original response, if it is in ``records``.

    Many crawlers omit the referenced record id; such revisits are matched by payload digest.
    """
    join_key = expr(
        "IF(record_type = 'revisit', nvl(refers_to_record, payload_digest), NULL)"
    )
    referenced_keys = records.select(join_key.alias("name")).dropna().distinct()
    candidates = records.where("payload IS NOT NULL").selectExpr(
        "explode(array(record_id, payload_digest)) AS name", "payload"
    )
    payloads = join_table(
        candidates, referenced_keys, "name", "left_semi"
    ).dropDuplicates(["name"])
    joined_df, payload_col = with_lookup_column(records, join_key, payloads)
    return joined_df.withColumn("payload", coalesce("payload", payload_col)).drop(
        payload_col
    )
