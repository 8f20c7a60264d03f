"""Archive web pages as WARC with payload deduplication, and list an archive's contents."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    regexp_replace,
    sha1,
    split_part,
    substring,
    translate,
    trim,
    when,
)

from tripstar.llm.warc import read_warc, write_warc
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.sources.scratch import materialize

# The standard WARC profile for a revisit record identified by its payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# The base32 alphabets used by ``conv`` and RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``. Other columns are ignored.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response and the
    others become revisits that reference it. Duplicate rows produce identical records. A page with
    a null id becomes a response that is never referenced. Control characters are stripped from
    URLs, and a missing URL defaults to ``about:blank``.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"sha1": sha1("payload"), "bytes": length("payload")})
    candidates = materialize(
        pages.where(col("bytes") >= min_revisit_bytes).drop("payload")
    )

    groups = candidates.groupBy("sha1").agg(
        F.max("page_id").alias("keeper"), count("*").alias("n")
    )
    canonical_pages = Lookup(
        materialize(groups.where(col("n") > 1).drop("n")), ["sha1"]
    )
    revisits = join_lookups(candidates, canonical_pages, row_id="page_id")
    revisits = materialize(revisits.where(col("page_id") < col("keeper")))
    responses = pages.join(
        revisits.select("page_id", "sha1"), ["page_id", "sha1"], "left_anti"
    )

    is_revisit = col("keeper").isNotNull()
    url = nullif(trim(regexp_replace("url", r"\p{Cntrl}", "")), lit(""))
    timestamp = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    records = responses.unionByName(revisits, allowMissingColumns=True).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _build_record_id("page_id").alias("record_id"),
        lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        coalesce(make_valid_utf8(url), lit("about:blank")).alias("target_uri"),
        when(is_revisit, _build_record_id("keeper")).alias("refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        concat(lit("sha1:"), _hex_to_base32("sha1")).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEADER_PREFIX), "bytes").alias("http_head"),
        "payload",
    )
    write_warc(records, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``archive_pages`` record, with the stored payload's size and digest.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type``, ``refers_to`` (a page id) and ``url``. A revisit takes the size and digest of
    the response it references, or nulls if that response is missing from the archive.
    """
    record_type = col("record_type")
    header_cols = ["record_type", "record_id", "refers_to", "target_uri"]
    responses = read_warc(
        spark, path, [*header_cols, "payload"], where=record_type == "response"
    )
    payload_stats = length("payload").cast("long").alias("bytes"), sha1(
        "payload"
    ).alias("sha1")
    responses = materialize(responses.select(*header_cols, *payload_stats))

    originals = responses.select(col("record_id").alias("refers_to"), "bytes", "sha1")
    originals = Lookup(materialize(originals.distinct()), ["refers_to"])
    revisits = materialize(
        read_warc(spark, path, header_cols, where=record_type == "revisit")
    )
    return responses.unionByName(
        join_lookups(revisits, originals, row_id="record_id")
    ).select(
        _parse_page_id("record_id").alias("page_id"),
        col("bytes").alias("payload_bytes"),
        _hex_to_base32("sha1").alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        col("target_uri").alias("url"),
    )


def _build_record_id(page_id_col: str) -> Column:
    page_id = coalesce(col(page_id_col).cast("string"), lit("none"))
    return concat(lit("<urn:page:"), page_id, lit(":"), "sha1", lit(">"))


def _parse_page_id(record_id_col: str) -> Column:
    return split_part(record_id_col, lit(":"), lit(3)).try_cast("long")


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 digest to base32, ten hex digits (eight base32 digits) at a time."""
    parts = (conv(substring(sha1_col, start, 10), 16, 32) for start in range(1, 40, 10))
    digits = concat(*(lpad(part, 8, "0") for part in parts))
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)
