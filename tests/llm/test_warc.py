import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.compare import assert_matches_sql
from tests.llm.samples import to_row_multiset, with_conflicting_columns
from tripstar.llm import queries
from tripstar.llm.warc import WarcWriter, read_warc, write_warc
from tripstar.llm.warc_records import WarcError, encode_record, read_records
from tripstar.llm.web_archive import archive_pages, read_archived_pages

# Two synthetic records that mimic the output of another WARC tool.
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n\tline\r\nContent-Length: 2\r\n"
    b"\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 31\r\n"
    b"\r\nHTTP/1.1 200 OK\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n",
]


def make_records_table(payloads, **columns):
    ids = [f"<urn:test:{i}>" for i in range(len(payloads))]
    defaults = {
        "record_type": ["resource"] * len(ids),
        "date": ["2025-01-01T00:00:00Z"] * len(ids),
    }
    return pa.table({**defaults, "record_id": ids, "payload": payloads, **columns})


@pytest.mark.parametrize(
    "archive",
    [
        b"".join(EXTERNAL_RECORDS),
        gzip.compress(b"".join(EXTERNAL_RECORDS)),
        b"".join(map(gzip.compress, EXTERNAL_RECORDS)),
    ],
    ids=["plain", "one member", "a member each"],
)
def test_parses_external_archives_with_or_without_reading_content(archive):
    assert [
        record.fields.get("note") for record in read_records(io.BytesIO(archive))
    ] == [
        "folded line",
        None,
    ]
    contents = [record.content() for record in read_records(io.BytesIO(archive))]
    assert contents == [(None, b"hi"), ("HTTP/1.1 200 OK", b"\r\nWARC/1.0\r\n")]
    with pytest.raises(WarcError, match="cut short"):
        list(read_records(io.BytesIO(archive[:-12])))


def test_encoded_record_is_standard_gzip():
    member = encode_record([("WARC-Type", "resource")], b"abc")
    expected = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    assert gzip.decompress(member * 2) == expected * 2
    with pytest.raises(WarcError, match="line break"):
        encode_record([("WARC-Type", "resource\r\nForged: yes")], b"")


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    # Deliberately corrupt the first record's payload, well past its header.
    payload = bytes(random.Random(0).choices(b"abcdef", k=200_000))
    corrupt_record = bytearray(encode_record([("WARC-Type", "request")], payload))
    corrupt_record[40_000:-8] = b"\xff" * len(corrupt_record[40_000:-8])
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record([("WARC-Type", "response")], b"x")
    )

    responses_df = read_warc(
        spark, str(tmp_path), where=col("record_type") == "response"
    )
    assert to_row_multiset(responses_df, "payload") == {(b"x",): 1}
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 2
    with pytest.raises(PythonException, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_predicate_pushdown_matches_spark_semantics(spark, tmp_path):
    uris = ["http://a/x", "http://b/é", None, "ftp://c"]
    table = make_records_table([b"", b"a", b"bb", None], target_uri=uris)
    write_warc(spark.createDataFrame(table).coalesce(1), str(tmp_path))
    records_df = spark.createDataFrame(read_warc(spark, str(tmp_path)).toArrow())
    for predicate in (
        "target_uri LIKE 'http%' AND content_length >= 1",
        "NOT target_uri LIKE '%/x' AND refers_to IS NULL",
        "target_uri NOT IN ('ftp://c', 'other')",
        "NOT target_uri <=> 'ftp://c' AND length(payload) < 2",
    ):
        result_df = read_warc(spark, str(tmp_path), where=expr(predicate))
        assert to_row_multiset(result_df, "record_id") == to_row_multiset(
            records_df.where(predicate), "record_id"
        )


def test_predicates_do_not_leak_between_queries(spark, tmp_path):
    write_warc(
        spark.createDataFrame(make_records_table([b"a", b"bb", b"ccc"])).coalesce(1),
        str(tmp_path),
    )
    records_df = read_warc(spark, str(tmp_path))
    short_df = records_df.where("content_length = 1")
    long_df = records_df.where("content_length > 1")
    assert (short_df.count(), records_df.count(), short_df.union(long_df).count()) == (
        1,
        3,
        3,
    )


def test_large_files_are_split_and_every_record_is_read_once(
    spark, tmp_path, configure
):
    payloads = [random.Random(seed).randbytes(100_000) for seed in range(70)]
    write_warc(
        spark.createDataFrame(make_records_table(payloads)).coalesce(1),
        str(tmp_path),
        4_000_000,
    )
    configure("spark.sql.files.maxPartitionBytes", "700k")
    records_df = read_warc(spark, str(tmp_path), ["payload"])
    rows = records_df.select("payload", spark_partition_id()).collect()
    assert (
        len(list(tmp_path.glob("*.warc.gz"))) == 2
        and len({partition_id for _, partition_id in rows}) > 4
    )
    assert sorted(payload for payload, _ in rows) == sorted(payloads)


def test_keeps_only_files_from_committed_task_attempt(tmp_path):
    writer = WarcWriter({"path": str(tmp_path)})
    _, retry_commit_message = (
        writer.write(make_records_table([b"a"]).to_batches()) for _ in range(2)
    )
    assert not list(tmp_path.glob("*.warc.gz"))
    writer.commit([retry_commit_message])
    assert [
        path.name for path in tmp_path.rglob("*.warc.gz")
    ] == retry_commit_message.names


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    large_html = "<p>é\r\n\r\nWARC/1.1\r\n" * 200_000
    pages = [
        (1, "http://a/\r\nForged: yes", large_html, 3),
        (1, "http://a/\r\nForged: yes", large_html, 3),
        (3, None, large_html, None),
        (3, None, large_html, None),
        (None, "http://b/", large_html, None),
        (4, "", None, None),
        (5, "http://c/", "", None),
        (-7, "http://d/", "ab", -6),
        (-6, "http://d/", "ab", None),
    ]
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string, refers_to long"
    )
    archive_pages(
        with_conflicting_columns(pages_df), str(tmp_path), min_revisit_bytes=2
    )

    expected = Counter()
    for page_id, _, html, original_id in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected[page_id, len(payload), digest, record_type, original_id] += 1
    assert (
        to_row_multiset(read_archived_pages(spark, str(tmp_path)).drop("url"), "*")
        == expected
    )


def test_query_matches_sql(spark, medium_folder):
    result_df = queries.warc_round_trip(spark, medium_folder)
    assert_matches_sql(result_df, medium_folder, "$archived_pages")
