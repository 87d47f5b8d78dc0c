"""Read and write web pages as WARC archives with deduplicated payloads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.llm.columns import sanitize_text
from railgauge.llm.runtime import prepare_session, store
from railgauge.llm.warc_source import WarcSource
from railgauge.sources.files import StoragePath

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register(spark: SparkSession) -> SparkSession:
    """Register the ``warc`` data source with the session."""
    prepare_session(spark).conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark


def read_warc(
    spark: SparkSession,
    location: str,
    where: Column | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read the WARC records matching ``where``, or only their headers if ``payloads`` is false.

    Predicates in ``where`` on header columns are pushed down and evaluated before a record's block
    is read. Filters applied to the result run in Spark: it reuses one reader for all queries on a
    loaded DataFrame, so a filter pushed down by one query would also drop rows from the others.
    """
    reader = register(spark).read.format("warc").options(payloads=payloads)
    records = reader.load(
        str(StoragePath.of(spark, location)), pushdown=where is not None
    )
    if where is None:
        return records
    # The nondeterministic filter stops the optimizer from pushing down any later filters.
    return records.filter(where).filter(F.spark_partition_id() >= 0)


def write_pages(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_shared_bytes: int = 0,
) -> None:
    """Append one record per row of ``page_id``, ``url`` and ``html`` to a directory of archives.

    Identical payloads of at least ``min_shared_bytes`` are deduplicated: the page with the largest
    id is written as a ``response``, and the others as ``revisit`` records that reference it and
    have no payload. All records are dated ``captured_at``, which defaults to now.

    Null html becomes an empty payload, and long html is never truncated. A null url becomes
    ``about:blank``, and line breaks in urls are percent-encoded. Null ids sort lowest. Rows that
    tie for the largest id are all responses. Other columns are ignored. Empty input produces an
    empty directory.
    """
    spark = register(pages.sparkSession)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        _escape_newlines(
            F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank"))
        ).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        captures.filter(F.length("payload") >= min_shared_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )

    original = F.col("original")
    is_revisit = original.isNotNull() & ~F.col("page_id").eqNullSafe(
        original["page_id"]
    )
    sha1 = F.concat(F.lit("sha1:"), _base32_sha1(F.col("payload")))
    fields = {
        "Page-ID": F.col("page_id").cast("string"),
        "Refers-To-Page-ID": F.when(is_revisit, original["page_id"].cast("string")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    }
    records = captures.join(store(originals), "content", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.struct("page_id", "url"), date).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        sha1.alias("payload_digest"),
        F.when(is_revisit, _record_id(original, date)).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values())).alias(
            "fields"
        ),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(
        str(StoragePath.of(spark, location))
    )


def read_page_catalogue(spark: SparkSession, location: str) -> DataFrame:
    """Read per-page metadata from archives written by `write_pages`.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (Base32 SHA-1),
    ``record_type``, ``refers_to`` (a revisit's original page id) and ``url``. For responses, size
    and digest are computed from the stored payload. Revisits have no payload, so only their headers
    are read.
    """
    record_type = F.col("record_type")
    payload = F.col("payload")

    def select_metadata(records: DataFrame, size: Column, digest: Column) -> DataFrame:
        return records.select(
            F.col("fields")["page-id"].cast("long").alias("page_id"),
            size.try_cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            record_type,
            F.col("fields")["refers-to-page-id"].cast("long").alias("refers_to"),
            F.col("target_uri").alias("url"),
        )

    responses = read_warc(spark, location, record_type == "response")
    revisits = read_warc(spark, location, record_type == "revisit", payloads=False)
    declared_size = F.regexp_extract("http_head", r"(?im)^Content-Length: *(\d+)", 1)
    declared_digest = F.substring_index("payload_digest", ":", -1)
    response_metadata = select_metadata(
        responses, F.length(payload), _base32_sha1(payload)
    )
    return response_metadata.union(
        select_metadata(revisits, declared_size, declared_digest)
    )


def _escape_newlines(url: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")


def _record_id(page: Column, date: str) -> Column:
    """Derive a deterministic UUID so a revisit can reference its response without a join."""
    digest = F.md5(F.concat_ws(" ", F.to_json(page), F.hex("content"), F.lit(date)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 in RFC 4648 Base32, converting every ten hex digits to eight characters."""
    groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
