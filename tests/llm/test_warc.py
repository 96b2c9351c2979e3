"""Test reading and writing WARC archives. The corrupt archives used here are synthetic."""

import gzip
import hashlib
import io

import pytest

from lakeloom.llm.warc import build_page_index, read_records, read_warc, write_warc
from tests.llm.support import random_text
from tests.support import assert_rows, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def make_gzip_member(block=b"hello", length=5, digest=None):
    digest = digest or hashlib.sha256(block).hexdigest()
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest:\r\n sha256:{digest}\r\nContent-Length: {length}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = random_text("long", 300_000)
    folder = tmp_path / "my archives 100%"
    rows = [
        (1, None, None),
        (2, "http://a.test/x y\r\nZ: é", ""),
        (3, "u", long_text),
        (4, "u", EMBEDDED_WARC_HEADER),
    ]
    rows += [
        (5, "u", "same"),
        (6, "u", "same"),
        (6, "u", "same"),
        (None, "u", "same"),
        (None, "u", "alone"),
    ]
    pages = make_df(spark, PAGE_SCHEMA, *rows).selectExpr(
        "*", "1 AS payload", "2 AS record_id"
    )
    write_warc(pages, str(folder), archive_bytes=1)
    records = read_warc(spark, str(folder))
    payloads = {
        row.page_id: bytes(row.payload)
        for row in records.filter("record_type = 'response'").collect()
    }
    assert payloads == {
        2: b"",
        3: long_text.encode(),
        4: EMBEDDED_WARC_HEADER.encode(),
        6: b"same",
        None: b"alone",
    }
    assert (
        records.filter("page_id = 2").first().url
        == "http://a.test/x%20y%0D%0AZ:%20%C3%A9"
    )
    revisits = build_page_index(records).filter("record_type = 'revisit'")
    assert_rows(
        revisits.select("page_id", "payload_bytes", "refers_to"),
        (1, 0, 2),
        (5, 4, 6),
        (None, 4, 6),
    )
    archives = list(folder.glob("*.warc.gz"))
    assert len(archives) == len(rows)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1") for file in archives
    )


def test_small_payloads_are_not_deduplicated_and_orphan_files_are_ignored(
    spark, tmp_path
):
    write_warc(
        make_df(
            spark,
            PAGE_SCHEMA,
            (1, "u", "ab"),
            (2, "u", "ab"),
            (3, "u", "abc"),
            (4, "u", "abc"),
        ),
        str(tmp_path),
        3,
    )
    (tmp_path / "of a lost task.warc.gz").write_bytes(make_gzip_member()[:20])
    page_index = build_page_index(read_warc(spark, str(tmp_path)))
    assert_rows(
        page_index.select("page_id", "refers_to"),
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    )


def test_reader_continues_after_invalid_record_and_stops_at_corrupt_gzip_member():
    members = [
        make_gzip_member(),
        make_gzip_member(length=4),
        make_gzip_member(digest="00"),
        gzip.compress(b"junk"),
        make_gzip_member(),
        make_gzip_member()[:-9],
    ]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record["offset"] for record in records] == [
        sum(map(len, members[:i])) for i in range(6)
    ]
    error_prefixes = [record.get("error", "").split(" ")[0] for record in records]
    assert (
        error_prefixes == ["", "Content-Length", "Block", "Not", "", "Damaged"]
        and records[4]["payload"] == b"hello"
    )


def test_discovers_external_archives_without_manifest(spark, tmp_path):
    (tmp_path / "crawl 1").mkdir()
    (tmp_path / "crawl 1" / "a.warc.gz").write_bytes(
        make_gzip_member() + make_gzip_member(digest="00")
    )
    records = read_warc(spark, str(tmp_path))
    assert_rows(
        records.select("record_type", "error"),
        ("resource", None),
        (None, "Block digest does not match"),
    )
    with pytest.raises(Exception, match="Block digest does not match"):
        build_page_index(records)


def test_handles_empty_input(spark, tmp_path):
    write_warc(make_df(spark, PAGE_SCHEMA), str(tmp_path))
    assert build_page_index(read_warc(spark, str(tmp_path))).collect() == []
