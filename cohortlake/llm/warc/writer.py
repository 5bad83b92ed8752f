"""Write pages as WARC records with payload deduplication."""

import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, min_by, sha2

from cohortlake.llm.support.corpus import Batches, deduplicate_by_id
from cohortlake.llm.support.workspace import Workspace
from cohortlake.llm.warc.records import BLANK_LINE, format_record, payload_digest
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.sources import files
from cohortlake.sources.object_store import resolve_filesystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_ROW_BATCH_SIZE = 256


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to archives in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
    written as a response and the rest as revisits that refer to it. Returns the ``path``,
    ``n_records`` and ``n_bytes`` of each archive. Tasks write through PyArrow filesystems.

    Null html becomes an empty payload, and a missing url defaults to ``urn:page:<id>``. Rows with
    a null id are dropped, and the rest are deduplicated by id, keeping the maximum html value.
    Extra columns are ignored. Empty input creates an empty directory.
    """
    spark = pages.sparkSession
    workspace = Workspace(pages.sparkSession)
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    normalized = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(nullif(string(url), ''), 'urn:page:' || page_id) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    pages = deduplicate_by_id(normalized, "page_id", "payload")
    revisits = _find_revisits(
        pages.filter(length("payload") >= min_revisit_bytes), workspace
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(
        files.qualify_path(spark, output_dir), warc_date, compress, max_file_bytes
    )
    fs, dir_path = resolve_filesystem(writer.folder)
    fs.create_dir(dir_path)
    # Sort deterministically so that a retried task writes the same files.
    sorted_pages = pages.join(revisits, "page_id", "left").sortWithinPartitions(
        "page_id"
    )
    manifest = sorted_pages.mapInArrow(
        writer.write, "path string, n_records long, n_bytes long"
    )
    return workspace.store(manifest)


def _find_revisits(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each duplicate page to the first page with its payload, without shuffling payloads."""
    hashes = workspace.store(
        pages.select("page_id", "url", sha2("payload", 256).alias("key"))
    )
    originals = hashes.groupBy("key").agg(
        F.min("page_id").alias("first_id"),
        min_by("url", "page_id").alias("first_url"),
        count("*").alias("copies"),
    )
    duplicates = lookup_join(
        hashes.drop("url"), originals.filter("copies > 1"), ["key"], "inner"
    )
    revisits = workspace.store(
        duplicates.filter("page_id > first_id").drop("key", "copies")
    )
    workspace.discard(hashes)
    return revisits


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    compress: bool
    max_file_bytes: int

    def write(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Write a partition's pages to temporary files, renaming each once it is complete."""
        fs, dir_path = resolve_filesystem(self.folder)
        records = (
            self._record(**page)
            for batch in batches
            for offset in range(0, len(batch), _ROW_BATCH_SIZE)
            for page in batch.slice(offset, _ROW_BATCH_SIZE).to_pylist()
        )
        for file_index, first_record in enumerate(records):
            filename = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc"
            )
            filename += ".gz" if self.compress else ""
            temp_path = f"{dir_path}/.{uuid.uuid4().hex}.draft"
            n_records = n_bytes = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
                    if n_bytes >= self.max_file_bytes:
                        break
            fs.move(temp_path, f"{dir_path}/{filename}")
            row = {
                "path": f"{self.folder}/{filename}",
                "n_records": n_records,
                "n_bytes": n_bytes,
            }
            yield pa.RecordBatch.from_pylist([row])

    def _record(
        self,
        page_id: int,
        url: str,
        payload: bytes,
        first_id: int | None,
        first_url: str | None,
    ) -> bytes:
        fields = {
            "WARC-Type": "response" if first_id is None else "revisit",
            "WARC-Record-ID": self._record_id(page_id),
            "WARC-Date": self.date,
            "WARC-Target-URI": _escape_uri(url),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = _HTTP_HEADER.format(len(payload)).encode() + BLANK_LINE
        if first_id is None:
            return format_record(fields, http_header + payload, self.compress)
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(first_id),
            "WARC-Refers-To-Target-URI": _escape_uri(first_url),
            "WARC-Refers-To-Date": self.date,
        }
        return format_record(fields, http_header, self.compress)

    def _record_id(self, page_id: int) -> str:
        name = f"{self.folder}#{self.date}/{page_id}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters to prevent header injection."""
    return quote(url, safe=string.punctuation)
