"""Derive metadata and plain-text records from WARC response records.

The conversion is map-only, with no shuffle. IDs and dates are derived deterministically from the source
record, so a retried task writes identical bytes.
"""

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tallyworks.llm.batches import map_records
from tallyworks.llm.warc import (
    VERSION,
    Message,
    parse_content_length,
    digest,
    digest_matches,
)
from tallyworks.llm.web_pages import Page, decode_text, decode_body, parse_html

DERIVATIVES_SCHEMA = (
    "record_id string, warc_type string, refers_to string, concurrent_to string, target_uri string, "
    "source_digest string, block_digest string, problem string, record binary"
)

_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def build_derivatives(records_df: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for each response in ``record``, plus a ``conversion`` record for text content.

    Both reference the response in WARC-Refers-To and keep its target URI and date; the metadata record references
    the conversion in WARC-Concurrent-To. The metadata block is JSON with all source WARC and HTTP headers in
    order, the digests and their verification results, and the page title and links. The conversion block is the
    full plain text in UTF-8. The main headers are also returned as columns.

    Null values, empty values and other record types are skipped. A truncated, malformed or undecodable record
    produces only a metadata record with the error in ``problem``. An empty page produces an empty conversion.
    A source without a record ID gets one derived from its bytes. Records are not deduplicated, other columns
    are ignored, and empty input produces empty output.
    """

    def derive_records(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            derivative
            for row in rows
            if row["record"]
            for derivative in build_record_derivatives(row["record"])
        )

    return map_records(records_df.select("record"), derive_records, DERIVATIVES_SCHEMA)


def build_record_derivatives(record: bytes) -> Iterator[dict]:
    """Yield the ``build_derivatives`` output rows for a single record."""
    source = Message.parse(record)
    headers = source.by_name()
    is_warc_record = source.first_line.startswith("WARC/")
    if is_warc_record and headers.get("warc-type", "response").lower() != "response":
        return
    if "warc-record-id" not in headers:
        headers["warc-record-id"] = _make_record_id(digest(record))

    metadata = {"warc_headers": source.headers}
    page = None
    problem = None
    content_length = parse_content_length(headers)
    if not is_warc_record or content_length is None:
        problem = "not a record"
    elif content_length > len(source.body):
        problem = "cut off"
    else:
        block = source.body[:content_length]
        fallback_response = Message(
            "", [("Content-Type", headers.get("content-type", ""))], block
        )
        response = (
            Message.parse(block) if block.startswith(b"HTTP/") else fallback_response
        )
        metadata |= _extract_response_metadata(headers, block, response)
        try:
            page = _parse_page(response)
        except ValueError as error:
            problem = str(error)

    conversion_id = None
    if page is not None:
        metadata |= {"title": page.title, "links": page.links}
        conversion = _build_derivative(
            "conversion", headers, page.text.encode(errors="replace")
        )
        conversion_id = conversion["record_id"]
        yield conversion
    block = json.dumps({**metadata, "problem": problem}, separators=(",", ":")).encode()
    yield {
        **_build_derivative("metadata", headers, block, conversion_id),
        "problem": problem,
    }


def _extract_response_metadata(
    headers: dict[str, str], block: bytes, response: Message
) -> dict:
    meta = {
        "status_line": response.first_line,
        "http_headers": response.headers,
        "payload_bytes": len(response.body),
    }
    for name, content in (("block", block), ("payload", response.body)):
        declared = headers.get(f"warc-{name}-digest")
        meta[f"{name}_digest"] = {
            "value": declared or digest(content),
            "verified": digest_matches(declared, content),
        }
    return meta


def _parse_page(response: Message) -> Page | None:
    headers = response.by_name()
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        return None
    text = decode_text(decode_body(response.body, headers), content_type)
    return parse_html(text) if media_type in _HTML_TYPES else Page(None, [], text)


def _build_derivative(
    warc_type: str,
    source: dict[str, str],
    block: bytes,
    concurrent_to: str | None = None,
) -> dict:
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": _make_record_id(f"{source['warc-record-id']}#{warc_type}"),
        "WARC-Date": source.get("warc-date", _UNKNOWN_DATE),
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Refers-To": source["warc-record-id"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": digest(block),
        "Content-Type": _CONTENT_TYPES[warc_type],
        "Content-Length": str(len(block)),
    }
    return {
        "record_id": headers["WARC-Record-ID"],
        "warc_type": warc_type,
        "refers_to": _sanitize_header(headers["WARC-Refers-To"]),
        "concurrent_to": concurrent_to,
        "target_uri": _sanitize_header(headers["WARC-Target-URI"]),
        "source_digest": _sanitize_header(source.get("warc-payload-digest")),
        "block_digest": headers["WARC-Block-Digest"],
        "record": Message(
            VERSION, [header for header in headers.items() if header[1]], block
        ).to_bytes(),
    }


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, _sanitize_header(name))}>"


def _sanitize_header(value: str | None) -> str | None:
    """Convert a header value to valid Unicode. The record itself keeps the original bytes."""
    return value and value.encode(errors="surrogateescape").decode(errors="replace")
