"""Read and write WARC 1.1 web archives as seekable Zstandard bundles, indexed by record id.

Executors write the bundles, using unique file names per task attempt. The index is a Parquet table that
Spark commits only for successful tasks, so orphaned files from a lost executor are never read.
"""

import hashlib
import itertools
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, sha2, when

from tablewright.llm.seekable import SeekableReader, SeekableWriter
from tablewright.llm.tasks import iter_tuples, map_to_tuples
from tablewright.operators.joins import semi_join, skew_join
from tablewright.runtime.files import Folder, resolve_arrow_path
from tablewright.runtime.scratch import materialize
from tablewright.runtime.sizes import repartition_for_parallelism

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_RECORD_SCHEMA = """
    record_id string, page_id long, url string, record_type string,
    refers_to_record string, refers_to long, payload_digest string, payload binary"""

# Approximate maximum number of decompressed bytes read per task.
_BYTES_PER_READER = 128 * 1024 * 1024
_FRAMES_PER_READ = 4


@dataclass(frozen=True)
class WarcArchive:
    """A directory containing ``bundles/*.warc.zst`` and their ``index``, on a file system shared by all executors."""

    spark: SparkSession
    path: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        frame_bytes: int = 256 * 1024,
        bundle_bytes: int = 1024**3,
    ) -> "WarcArchive":
        """Write one record per row of ``page_id``, ``url`` and ``html``. Fails if the archive already exists.

        Payloads of at least 100 bytes are deduplicated: the lowest page id is written as a response and
        the others as revisit records. Null html becomes an empty payload, and a missing URL falls back
        to the record id. A page with a null id is always a response. Duplicate rows produce identical
        records, and empty input produces an empty archive.
        """
        folder = Folder(self.spark, self.path)
        bundles_dir = folder.child("bundles")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            records = (_format_record(date, *page) for page in iter_tuples(batches))
            return _write_bundles(records, bundles_dir, frame_bytes, bundle_bytes)

        map_to_tuples(
            _with_revisit_targets(pages), write_partition, _INDEX_SCHEMA
        ).write.parquet(folder.child("index"))
        return self

    def index(self) -> DataFrame:
        """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame``, and in-frame ``offset`` and ``length``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            Folder(self.spark, self.path).child("index")
        )

    def records(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or those listed in ``record_ids.record_id``, decompressing only the frames needed.

        Each response is verified against its digest. A revisit has a null ``payload`` and references the
        original response in ``refers_to_record`` and its page in ``refers_to``.
        """
        index_df = (
            self.index()
            if record_ids is None
            else materialize(semi_join(self.index(), record_ids, "record_id"))
        )
        bundles_dir = Folder(self.spark, self.path).child("bundles")
        # Index rows are much smaller than their records, so AQE would coalesce too many into one partition.
        num_partitions = (
            index_df.agg(F.sum("length")).first()[0] or 0
        ) // _BYTES_PER_READER
        frame_group = floor(col("frame") / _FRAMES_PER_READ)
        partitioned_df = index_df.repartition(
            max(num_partitions, self.spark.sparkContext.defaultParallelism),
            "bundle",
            frame_group,
        )
        locations = partitioned_df.select(
            "bundle", "frame", "offset", "length"
        ).sortWithinPartitions("bundle", "frame", "offset")
        return map_to_tuples(
            locations,
            lambda batches: _read_records(iter_tuples(batches), bundles_dir),
            _RECORD_SCHEMA,
        )


def resolve_revisits(records: DataFrame, value_col: str) -> DataFrame:
    """Fill each revisit's ``value_col`` (the payload or a column derived from it) from the original response."""
    records = materialize(records)
    is_revisit = col("refers_to_record").isNotNull()
    revisits = records.where(is_revisit)
    responses = records.where(~is_revisit)
    lookup_df = responses.select(col("record_id").alias("refers_to_record"), value_col)
    lookup_df = semi_join(lookup_df, revisits, "refers_to_record").dropDuplicates(
        ["refers_to_record"]
    )
    return responses.unionByName(
        skew_join(
            revisits.drop(value_col),
            lookup_df,
            on="refers_to_record",
            how="left",
            unique=True,
        )
    )


def _with_revisit_targets(pages: DataFrame) -> DataFrame:
    """Return each page's id, URL, payload and digest, plus the original page's id if it is a revisit."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    df = repartition_for_parallelism(
        pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            payload.alias("payload"),
        )
    )
    df = df.withColumn("digest", sha2("payload", 256))
    digests = materialize(
        df.select("page_id", "digest", F.length("payload").alias("bytes"))
    )
    id_ranges = digests.where(col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
    id_ranges = id_ranges.agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    originals = materialize(id_ranges.where(col("first") != col("last")).drop("last"))
    joined_df = skew_join(
        df, originals, on="digest", how="left", unique=True, keys_like=digests
    )
    original_id = when(col("first") != col("page_id"), col("first"))
    return joined_df.select(
        "page_id", "url", "payload", "digest", original_id.alias("original")
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}/{digest}").urn


def _format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> tuple[str, int | None, bytes]:
    """Return the record id, page id and serialised record. Both ``Page-ID`` fields are extensions the spec allows."""
    record_id = _record_id(page_id, digest)
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (
        payload if original_id is None else b""
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) if url else record_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        refers_to = f"<{_record_id(original_id, digest)}>"
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
            "Refers-To-Page-ID": original_id,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return record_id, page_id, header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record_id = fields["WARC-Record-ID"].strip("<>")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {record_id} does not match its digest")
    page_id, original_id = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = fields["WARC-Target-URI"] if fields["WARC-Target-URI"] != record_id else None
    refers_to = fields.get("WARC-Refers-To", "").strip("<>") or None
    return (
        record_id,
        page_id,
        url,
        fields["WARC-Type"],
        refers_to,
        original_id,
        digest,
        payload,
    )


def _write_bundles(
    records: Iterator[tuple], bundles_dir: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[tuple]:
    """Stream records to bundle files, rolling over at ``bundle_bytes``, and yield their index rows."""
    fs, base_path = resolve_arrow_path(bundles_dir)
    for first_record in records:
        fs.create_dir(base_path)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{base_path}/{bundle}", compression=None) as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for record_id, page_id, record in itertools.chain([first_record], records):
                yield record_id, page_id, bundle, *writer.append(record), len(record)
                if writer.packed_bytes >= bundle_bytes:
                    break
            writer.finish()


def _read_records(locations: Iterable[tuple], bundles_dir: str) -> Iterator[tuple]:
    fs, base_path = resolve_arrow_path(bundles_dir)
    for bundle, bundle_locations in itertools.groupby(
        locations, key=lambda location: location[0]
    ):
        with fs.open_input_file(f"{base_path}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_locations in itertools.groupby(
                bundle_locations, key=lambda location: location[1]
            ):
                frame = reader.frame(frame_index)
                yield from (
                    _parse_record(frame[offset : offset + length])
                    for _, _, offset, length in frame_locations
                )
