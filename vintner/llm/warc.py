"""Write crawled pages as WARC archives and assemble captures from such archives.

Every page gives three records: the request, the response (or, for a payload
that another page already holds, a revisit) and metadata. The request and the
metadata name the response they belong to in ``WARC-Concurrent-To``. Reading
brings the records of each capture together through that name and returns one
nested row per capture.

Archives are gzip files with exact record lengths, about ``FILE_BYTES`` each
before compression, so a file always fits one row. Pages are shuffled once, by
their own id and digest, which no two groups of pages share; equal payloads are
found on digests alone.

Defined results: a null payload is empty, a null address an empty one. Rows
that repeat both id and payload are captures of their own and share one record
type. Archive records without a response are captures with a null response.
Other columns are neither read nor written.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintner.session import materialize

FILE_BYTES = 8 << 20
BREAK = "\r\n"
HTTP_HEADER = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}{BREAK}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HEX_32, BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 in base 32: four groups of 40 bits, eight digits each."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), HEX_32, BASE_32)


def record_name(key: Column) -> Column:
    h = F.md5(key)
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def record(headers: dict[str, Column], body: Column) -> Column:
    """One record: its header lines, an empty line and exactly ``Content-Length`` bytes."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines, length), F.lit(BREAK * 2), body)


def write_archives(
    pages: DataFrame,
    path: str,
    work: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
) -> None:
    """Write every page's records below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is the response and the others revisit it.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x1f\x7f]", "").alias("url"),
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
        F.col(id_col).alias("order"),
    ).withColumn("key", F.concat_ws("/", "id", "digest"))
    slim = materialize(
        rows.select("key", "digest", "order", F.octet_length("payload").alias("bytes")), "digests", work
    )
    first = slim.groupBy("digest").agg(F.min("order").alias("first"))
    roles = slim.distinct().join(first, "digest").select(
        "key",
        F.when(
            (F.col("bytes") >= min_revisit_bytes) & (F.col("order") != F.col("first")),
            F.concat_ws("/", F.col("first").cast("string"), "digest"),
        ).alias("revisits"),
    )
    n_files = (slim.agg(F.sum(F.col("bytes") + 1500)).first()[0] or 0) // FILE_BYTES + 1

    numbered = rows.repartition(n_files, "key").withColumn(
        "time", F.row_number().over(Window.partitionBy("key").orderBy("url")).cast("string")
    )
    r = numbered.join(roles, "key")
    name = record_name(F.concat_ws("/", "key", "time"))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}

    def own(part: str) -> Column:
        return record_name(F.concat_ws("/", "key", "time", F.lit(part)))

    request = record(
        {"WARC-Type": F.lit("request"), "WARC-Record-ID": own("request"), "WARC-Concurrent-To": name, **common},
        F.lit(f"GET / HTTP/1.1{BREAK}{BREAK}"),
    )
    metadata = record(
        {"WARC-Type": F.lit("metadata"), "WARC-Record-ID": own("metadata"), "WARC-Concurrent-To": name, **common},
        F.concat(F.lit("page: "), F.coalesce("id", F.lit("")), F.lit(BREAK)),
    )
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    response = record(
        {"WARC-Type": F.lit("response"), "WARC-Record-ID": name, "WARC-Payload-Digest": digest, **common},
        F.concat(F.lit(HTTP_HEADER), F.col("payload")),
    )
    revisit = record(
        {
            "WARC-Type": F.lit("revisit"), "WARC-Record-ID": name, "WARC-Payload-Digest": digest,
            "WARC-Profile": F.lit(REVISIT_PROFILE),
            "WARC-Refers-To": record_name(F.concat_ws("/", "revisits", F.lit("1"))), **common,
        },
        F.lit(HTTP_HEADER),
    )
    answer = F.when(F.col("revisits").isNull(), response).otherwise(revisit)
    value = F.concat_ws(BREAK * 2, request, answer, metadata).alias("value")
    r.select(value).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path)


def parse_records(archive: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (lower-case names) and body of every record, following the stated lengths."""
    at, end = 0, len(archive)
    while at < end:
        stop = at
        while True:  # Headers are short; look a little further each time.
            stop = min(stop + 4096, end)
            size = bytes(archive[at:stop]).find(b"\r\n\r\n")
            if size >= 0 or stop == end:
                break
        if size < 0:
            if bytes(archive[at:end]).strip():
                raise ValueError("the archive ends inside a record's headers")
            return
        lines = bytes(archive[at : at + size]).decode("utf-8", "replace").split(BREAK)
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        body = at + size + 4
        at = body + int(headers["content-length"])
        if at > end:
            raise ValueError("the archive ends inside a record")
        yield headers, archive[body:at]
        at += 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, with the payload of responses."""
    names = ["type", "name", "concurrent_to", "refers_to", "url", "digest", "payload", "payload_bytes", "fields"]
    headers = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri"]
    special = {"payload": (pa.binary(), "binary"), "payload_bytes": (pa.int64(), "long")}
    types = {n: special.get(n, (pa.string(), "string")) for n in names}
    schema = pa.schema([(n, t) for n, (t, _) in types.items()])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                archive = memoryview(content.as_buffer())
                if bytes(archive[:2]) == b"\x1f\x8b":
                    archive = memoryview(gzip.decompress(archive))
                for found, body in parse_records(archive):
                    row = dict(zip(names, (found.get(h) for h in headers)))
                    if row["type"] == "response":
                        row["payload"] = bytes(body).partition(b"\r\n\r\n")[2]
                        row["payload_bytes"] = len(row["payload"])
                        row["digest"] = b32encode(hashlib.sha1(row["payload"]).digest()).decode()
                    elif row["type"] == "revisit":
                        row["digest"] = (found.get("warc-payload-digest") or "").removeprefix("sha1:")
                    elif row["type"] == "metadata":
                        row["fields"] = bytes(body).decode("utf-8", "replace")
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{n} {t}" for n, (_, t) in types.items()))


def assemble_captures(records: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per capture: its ``name``, ``request``, ``response`` and ``metadata``.

    Each group holds the few records that name one response. Without payloads,
    only their digests and sizes are shuffled.
    """
    if not with_payload:
        records = records.withColumn("payload", F.lit(None).cast("binary"))
    answer = F.col("type").isin("response", "revisit")

    def one(condition: Column, column: str) -> Column:
        return F.first(F.when(condition, F.col(column)), ignorenulls=True)

    asked, told = F.col("type") == "request", F.col("type") == "metadata"
    flat = records.groupBy(F.coalesce("concurrent_to", "name").alias("capture")).agg(
        one(asked, "name").alias("request_name"),
        one(answer, "type").alias("type"),
        one(answer, "url").alias("url"),
        one(answer, "digest").alias("digest"),
        one(answer, "refers_to").alias("refers_to"),
        one(answer, "payload").alias("payload"),
        one(answer, "payload_bytes").alias("payload_bytes"),
        one(told, "fields").alias("fields"),
    )
    return flat.select(
        F.col("capture").alias("name"),
        F.struct(F.col("request_name").alias("name")).alias("request"),
        F.struct("type", "url", "digest", "refers_to", "payload_bytes", "payload").alias("response"),
        F.struct("fields").alias("metadata"),
    )
