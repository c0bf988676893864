"""Write pages to WARC files, read WARC records, and group them into one nested row per capture.

A capture is a response, revisit or resource record plus its companions: the request and metadata
records linked to it by ``WARC-Concurrent-To``. Records are matched with joins, so a capture can
span multiple files.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rulesift.functions.text import quoted
from rulesift.llm.corpus import id_column, slice_batch, text_column
from rulesift.llm.warc_format import Headers, decode_records, encode_record, sha1_base32
from rulesift.operators.skew import lookup_join
from rulesift.shipping import ship_package
from rulesift.sources import files
from rulesift.sources.scratch import materialize_as_parquet

CAPTURES_PER_FILE = 20_000

_CAPTURE_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URI = "about:blank"
_URL_PATTERN = re.compile(r"(?:[^/?#]*//([^/?#]*))?/?([^#]*)")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20
_BYTES_PER_RECORD = 1024

_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else _DEFAULT_URI


def _make_record_id(role: str, page: dict, content_hash: bytes) -> str:
    """Build a deterministic record ID so that a retried task writes identical records."""
    name = f"{role} {page['page_id']} {page['url']!a} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_capture(row: dict, date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    uri = _encode_target_uri(page["url"])
    main_id = _make_record_id("main", page, row["content"])
    common_headers = {"WARC-Date": date, "WARC-Target-URI": uri}

    def encode_companion(record_type: str, content_type: str, block: str) -> bytes:
        record_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(record_type, page, row["content"]),
        }
        companion_headers = {
            "WARC-Concurrent-To": main_id,
            "Content-Type": content_type,
        }
        return encode_record(
            record_headers | common_headers | companion_headers, block.encode()
        )

    main_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": main_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    if original not in (None, page):
        payload = b""
        main_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id("main", original, row["content"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    host, path = _URL_PATTERN.match(uri).groups("")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    return (
        encode_companion("request", "application/http;msgtype=request", request)
        + encode_record(main_headers, http_head.encode() + payload)
        + encode_companion("metadata", "application/json", json.dumps(page))
    )


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write each page as a request record, a response or revisit record, and a metadata record.

    Creates the directory ``path`` and writes ``.warc.gz`` files with one gzip member per record.
    The payload is the UTF-8 encoded HTML, or empty if the HTML is null.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID, then URL (nulls sort lowest), is written as the response and the rest as revisits. The
    metadata record stores the ID and the exact URL, including nulls. Duplicate rows produce
    identical records, which are read back as a single capture.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = text_column(html_col).cast("binary")
    url = F.col(quoted(url_col)).cast("string")
    hashed_pages = pages.select(
        F.struct(id_column(id_col).alias("page_id"), url.alias("url")).alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_batch(batch["payload"]):
                captures = [
                    _encode_capture(row, date)[:-1]
                    for row in batch[row_slice].to_pylist()
                ]
                yield pa.record_batch({"capture": pa.array(captures, pa.binary())})

    # The text writer passes bytes through and commits files atomically on any file system. It
    # always appends a line separator, so strip each capture's trailing NUL byte and let lineSep
    # restore it.
    hashed_pages = lookup_join(hashed_pages, originals, ["content"], "left")
    writer = (
        hashed_pages.mapInArrow(encode, "capture binary")
        .selectExpr("string(capture)")
        .write
    )
    writer.option("maxRecordsPerFile", CAPTURES_PER_FILE).text(
        path, "none", lineSep="\0"
    )
    for entry in files.children(spark, path):
        if entry.name.endswith(".txt"):
            files.move(spark, entry.path, f"{entry.path.removesuffix('.txt')}.warc.gz")


def _record_to_row(
    headers: Headers, block: bytes, fallback_id: str, keep_payloads: bool
) -> tuple:
    first_values = {name: values[0] for name, values in headers.items()}
    http_head = None
    if first_values.get("content-type", "").startswith("application/http"):
        head, *rest = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
        http_head = head.decode("latin-1")
        block = b"".join(rest)
    record_type = first_values.get("warc-type", "").lower()
    is_content = record_type in ("response", "resource")
    return (
        first_values.get("warc-record-id", fallback_id),
        record_type,
        first_values.get("warc-target-uri"),
        first_values.get("warc-date"),
        headers.get("warc-concurrent-to", []),
        first_values.get("warc-refers-to"),
        first_values.get("warc-payload-digest"),
        http_head,
        block if keep_payloads or not is_content else None,
        len(block),
        sha1_base32(block) if is_content else None,
    )


def _decode_archive(
    path: str, content: pa.Buffer, keep_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    try:
        for index, (headers, block) in enumerate(decode_records(content)):
            rows.append(
                _record_to_row(headers, block, f"<{path}#{index}>", keep_payloads)
            )
            n_bytes += len(block) + _BYTES_PER_RECORD
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=_RECORDS_SCHEMA
                )
                rows, n_bytes = [], 0
    except (ValueError, OSError) as error:
        raise ValueError(f"{path} is damaged: {error}") from error
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_RECORDS_SCHEMA)


def read_records(
    spark: SparkSession, path: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the uncompressed or gzipped WARC files at ``path`` into one row per record.

    ``payload`` is the content block without the HTTP start line and headers. Its size and digest
    are computed from the data rather than read from the headers. If ``keep_payloads`` is false,
    response and resource bodies are then dropped.

    Each task loads one raw file (up to 2 GB) into memory and decodes it one record at a time.
    Records without an ID get one built from the file path and record index. A corrupt file raises
    an error that includes its path.
    """
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                yield from _decode_archive(
                    file_path.as_py(), content.as_buffer(), keep_payloads
                )

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(decode, from_arrow_schema(_RECORDS_SCHEMA))


def _link_companion_records(
    records: DataFrame, main_records: DataFrame, companions: DataFrame
) -> DataFrame:
    """Return ``record_id, capture_id`` for each companion reachable from a main record.

    Runs a breadth-first search, treating ``concurrent_to`` links as undirected edges.
    """
    links = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = links.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, via)"
    )
    unvisited = companions.select("record_id")
    frontier = main_records.selectExpr("record_id", "record_id AS capture_id")
    n_unvisited, levels = unvisited.count(), []
    while True:
        neighbors = edges.join(frontier.withColumnRenamed("record_id", "via"), "via")
        candidates = neighbors.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        frontier = materialize_as_parquet(
            candidates.join(unvisited, "record_id", "left_semi"), "attached"
        )
        levels.append(frontier)
        frontier_size = frontier.count()
        n_unvisited -= frontier_size
        if not frontier_size or not n_unvisited:
            return reduce(DataFrame.unionByName, levels)
        unvisited = unvisited.join(frontier, "record_id", "left_anti")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one ``capture_id, response, requests, metadata`` row per capture.

    ``response`` is the response, revisit or resource record. ``requests`` and ``metadata`` are
    arrays sorted by record ID. Each companion is assigned to the capture the fewest links away,
    with ties broken by lowest capture ID. An unmatched companion becomes its own capture with a
    null response. Records are deduplicated, and other types, such as ``warcinfo``, are dropped.
    """
    record_type = F.col("record_type")
    capture_records = records.where(
        record_type.isin(*_CAPTURE_TYPES, "request", "metadata")
    )
    records = materialize_as_parquet(
        capture_records.select(*_RECORDS_SCHEMA.names), "records"
    )
    is_main = record_type.isin(*_CAPTURE_TYPES)
    assignments = _link_companion_records(
        records, records.where(is_main), records.where(~is_main)
    )
    record = F.struct(*_RECORDS_SCHEMA.names)
    joined = records.join(assignments, "record_id", "left")
    return joined.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        F.max(F.when(is_main, record)).alias("response"),
        F.sort_array(F.collect_set(F.when(record_type == "request", record))).alias(
            "requests"
        ),
        F.sort_array(F.collect_set(F.when(record_type == "metadata", record))).alias(
            "metadata"
        ),
    )


def archived_pages(captures: DataFrame) -> DataFrame:
    """Summarize each archived page, resolving revisits to their original responses.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, n_records``.
    For a revisit, the size, digest and ``refers_to`` (a page ID) come from the referenced response
    and are null if it is missing from ``captures``. Captures without a response are dropped.
    """
    page_expr = (
        "from_json(string(get(metadata, 0).payload), 'page_id long, url string')"
    )
    summaries = captures.where("response IS NOT NULL").selectExpr(
        "capture_id",
        f"{page_expr} AS page",
        "response.target_uri",
        "response.record_type",
        "response.refers_to AS original_id",
        "response.payload_bytes",
        "response.payload_digest",
        "1 + size(requests) + size(metadata) AS n_records",
    )
    pages = materialize_as_parquet(summaries, "archived-pages").withColumns(
        {
            "page_id": F.col("page.page_id"),
            "url": F.expr(f"coalesce(page.url, nullif(target_uri, '{_DEFAULT_URI}'))"),
        }
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = pages.where("record_type != 'revisit'")
    revisits = pages.where("record_type = 'revisit'").drop(*payload_cols)
    originals = responses.selectExpr(
        "capture_id AS original_id", "page_id AS refers_to", *payload_cols
    )
    referenced_originals = originals.join(
        revisits.select("original_id").distinct(), "original_id"
    )
    resolved_revisits = lookup_join(
        revisits, referenced_originals, ["original_id"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id", *payload_cols, "record_type", "refers_to", "url", "n_records"
    )
