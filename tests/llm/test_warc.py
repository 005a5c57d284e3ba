"""Tests for WARC processing. All pages and records, including the corrupted ones, are synthetic."""

import gzip
import json
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.warc import Message, digest, read_archives, write_archives
from tallyworks.llm.warc_derivatives import build_derivatives, build_record_derivatives
from tallyworks.llm.web_pages import parse_html
from tests.compare import collect_sorted_rows

RECORDS_SCHEMA = "record binary"
SAMPLE_HTML = (
    "<!DOCTYPE html><title> Caf&eacute;  menu</title><style>p{}</style><script>t='</p>'</script><!-- <p>no</p> -->"
    "<h1>Soups</h1><P>Hot <b>pea</b>\n soup &amp; <a title='a>b' href=\"/bread?a=1&amp;b=2\">bread</a><br>1 < 2"
    "<table><tr><td>süß<td>3</table><img src=bowl.png>"
)
EXPECTED_TEXT = "Soups\nHot pea soup & bread\n1 < 2\nsüß 3"


def response(
    body=SAMPLE_HTML.encode(),
    http="Content-Type: text/html",
    name="1",
    warc_type="response",
):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    return (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://example.org/{name}\r\nX-Note: folded\r\n over\r\n"
        f"WARC-Payload-Digest: {digest(body)}\r\nWARC-Block-Digest: {digest(block)}\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    ).encode() + block


def extract_text_and_metadata(record):
    """Return the conversion record's text (None if absent) and the metadata record's parsed JSON."""
    blocks = {
        row["warc_type"]: Message.parse(row["record"]).body
        for row in build_record_derivatives(record)
    }
    return (
        blocks["conversion"].decode() if "conversion" in blocks else None
    ), json.loads(blocks["metadata"])


def test_digest_is_base32_encoded_sha1():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_response_produces_two_linked_records_with_source_headers(cluttered):
    source = response(http="Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b")
    rows = (
        build_derivatives(cluttered([(source,)], RECORDS_SCHEMA))
        .orderBy("warc_type")
        .collect()
    )
    conversion_record, metadata_record = records = [
        Message.parse(bytes(row.record)) for row in rows
    ]
    for row, record in zip(rows, records):
        headers = record.by_name()
        assert headers["warc-refers-to"] == row.refers_to == "<urn:test:1>"
        assert (headers["warc-target-uri"], headers["warc-date"]) == (
            "http://example.org/1",
            "2024-05-06T07:08:09Z",
        )
        assert (headers["warc-block-digest"], int(headers["content-length"])) == (
            digest(record.body),
            len(record.body),
        )
        assert row.source_digest == digest(SAMPLE_HTML.encode())
    assert (
        metadata_record.by_name()["warc-concurrent-to"]
        == conversion_record.by_name()["warc-record-id"]
        != rows[1].record_id
    )
    assert conversion_record.body.decode() == EXPECTED_TEXT

    metadata = json.loads(metadata_record.body)
    assert (metadata["title"], metadata["links"]) == (
        "Café menu",
        ["/bread?a=1&b=2", "bowl.png"],
    )
    assert metadata["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    assert (
        len(metadata["warc_headers"]) == 8
        and ["X-Note", "folded over"] in metadata["warc_headers"]
    )
    assert metadata["payload_digest"] == {
        "value": digest(SAMPLE_HTML.encode()),
        "verified": True,
    }


def test_modified_payload_keeps_declared_digests_and_fails_verification():
    _, metadata = extract_text_and_metadata(response().replace(b"Soups", b"Stews"))
    assert metadata["payload_digest"] == {
        "value": digest(SAMPLE_HTML.encode()),
        "verified": False,
    }
    assert metadata["block_digest"]["verified"] is False


@pytest.mark.parametrize(
    ("body", "http", "text"),
    [
        (
            gzip.compress(SAMPLE_HTML.encode(), mtime=0),
            "Content-Encoding: gzip",
            EXPECTED_TEXT,
        ),
        (zlib.compress(b"<p>a")[2:-4], "Content-Encoding: deflate", "a"),
        (b"2;x=y\r\n<p\r\n3\r\n>ab\r\n0\r\n\r\n", "Transfer-Encoding: chunked", "ab"),
        ("щи".encode("cp1251"), "Content-Type: text/html; charset=windows-1251", "щи"),
        ("<meta charset='latin-1'>é".encode("latin-1"), "Content-Type: text/html", "é"),
        ("é".encode("utf-16"), "Content-Type: text/html; charset=ascii", "é"),
        (
            b"\xff<b>  kept",
            "Content-Type: text/plain; charset=nonsense",
            "\ufffd<b>  kept",
        ),
        (b"", "Content-Type: text/html", ""),
        (b"\x89PNG", "Content-Type: image/png", None),
    ],
    ids=[
        "gzip",
        "deflate",
        "chunks",
        "header charset",
        "page charset",
        "byte-order mark",
        "plain",
        "empty",
        "image",
    ],
)
def test_decodes_response_bodies(body, http, text):
    actual_text, metadata = extract_text_and_metadata(response(body, http))
    assert (actual_text, metadata["problem"]) == (text, None)


@pytest.mark.parametrize(
    ("problem", "record"),
    {
        "cut off": response()[:-5],
        "not a record": b"\xff\xfe junk",
        "corrupt compression": response(b"not packed", "Content-Encoding: gzip"),
        "unknown content encoding": response(b"x", "Content-Encoding: other"),
        "broken chunking": response(b"ff\r\nshort", "Transfer-Encoding: chunked"),
    }.items(),
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_malformed_record_is_reported_and_not_converted(problem, record):
    text, metadata = extract_text_and_metadata(record)
    assert (text, metadata["problem"]) == (None, problem)


@settings(deadline=None, max_examples=500, database=None)
@given(st.integers(0, len(response())), st.integers(0, 40), st.binary(max_size=40))
def test_randomly_corrupted_record_does_not_raise(start, length, replacement):
    for row in build_record_derivatives(
        response()[:start] + replacement + response()[start + length :]
    ):
        record = Message.parse(row["record"])
        assert record.by_name()["warc-block-digest"] == digest(record.body)
        assert all(
            value.encode() for value in row.values() if value and isinstance(value, str)
        )


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a href="', "<", "&#", "1"]
)
def test_unterminated_markup_is_parsed_in_one_pass(opening):
    assert parse_html("kept &#" + opening * 200_000).text.startswith("kept")


def test_derivatives_handle_nulls_non_responses_duplicates_and_large_pages(cluttered):
    large_page = response(b"<p>word" * 700_000, name="2")
    records = [
        None,
        b"",
        response(warc_type="request"),
        response(),
        response(),
        large_page,
    ]
    derivatives_df = build_derivatives(
        cluttered([(record,) for record in records], RECORDS_SCHEMA)
    )
    first_row, duplicate_row, large_page_row = collect_sorted_rows(
        derivatives_df.filter("warc_type = 'conversion'").select("refers_to", "record")
    )
    assert first_row == duplicate_row and large_page_row[1].count(b"word") == 700_000
    assert derivatives_df.count() == 6
    assert build_derivatives(cluttered([], RECORDS_SCHEMA)).count() == 0


@pytest.mark.parametrize("compress", [True, False])
def test_archives_round_trip_byte_for_byte(spark, table, tmp_path, compress):
    bodies = [
        b"",
        bytes(range(256)) * 500,
        b"\r\n\r\n" + response() + b"\r\n\r\n",
        *[SAMPLE_HTML.encode()] * 200,
    ]
    records = sorted((response(body, name=str(i)),) for i, body in enumerate(bodies))
    write_archives(
        table([*records, (None,)], RECORDS_SCHEMA).repartition(2),
        str(tmp_path / "out"),
        compress,
    )
    assert (
        collect_sorted_rows(
            read_archives(spark, str(tmp_path / "out")).select("record")
        )
        == records
    )


def test_writes_each_record_as_separate_gzip_member(table, tmp_path):
    records = [
        response(name="1"),
        response(b"x" * (1 << 24), name="2"),
        response(b"", name="3"),
    ]
    write_archives(
        table([(record,) for record in records], RECORDS_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
    )
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(map(digest, filter(None, members))) == [
        digest(record + b"\r\n\r\n") for record in records
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_empty_input_writes_empty_archive(spark, table, tmp_path, compress):
    write_archives(table([], RECORDS_SCHEMA), str(tmp_path / "out"), compress)
    assert read_archives(spark, str(tmp_path / "out")).count() == 0


def test_reads_multi_member_gzip_archive_with_trailing_garbage(spark, tmp_path):
    records = [response(name=str(i)) for i in range(100)]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records) + b"junk"
    )
    records_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(records_df.select("position", "record")) == [
        *enumerate([*records, b"junk"])
    ]
