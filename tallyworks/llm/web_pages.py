"""Decode HTTP response bodies and extract the page title, links and plain text."""

import codecs
import html
import re
import zlib
from typing import NamedTuple

# Maximum decompressed body size. Larger bodies would not fit in a row and are reported as errors.
MAX_BODY_BYTES = 1 << 28

_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r?\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Every alternative can also terminate at end of input, so malformed markup never causes a rescan.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|title)(?![\w-]){_ATTRIBUTES_PATTERN}>?(.*?)(?:</\1[^>]*>?|\Z)"
    rf"|/?([a-z][\w:-]*)({_ATTRIBUTES_PATTERN})>?|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_LINK_TARGET_PATTERN = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Block-level elements start a new line; table cells only insert a space.
_BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol option p pre section table tr ul"
)
_SEPARATORS = {**dict.fromkeys(_BLOCK_TAGS.split(), "\0"), "td": " ", "th": " "}


class Page(NamedTuple):
    """A page's title, unresolved link targets and visible text, with one line per block."""

    title: str | None
    links: list[str]
    text: str


def decode_body(body: bytes, headers: dict[str, str]) -> bytes:
    """Dechunk and decompress a body. Raise ValueError if the encoding is malformed or unsupported."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError("unknown content encoding")
    has_header = encoding != "deflate" or int.from_bytes(body[:2], "big") % 31 == 0
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
    )
    try:
        body = decompressor.decompress(body, MAX_BODY_BYTES)
    except zlib.error as error:
        raise ValueError("corrupt compression") from error
    if not decompressor.eof:
        raise ValueError(
            "body too large" if decompressor.unconsumed_tail else "corrupt compression"
        )
    return body


def decode_text(body: bytes, content_type: str) -> str:
    """Decode by byte-order mark, else by the charset of the header or the page, else as UTF-8."""
    encodings = [
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    if match := _CHARSET_PATTERN.search(
        content_type.encode(errors="ignore")
    ) or _CHARSET_PATTERN.search(body, 0, 1024):
        encodings.append(match[1].decode())
    for encoding in encodings:
        try:
            return body.decode(encoding, "replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def parse_html(source: str) -> Page:
    """Parse HTML in a single pass, skipping comments, scripts and styles. Tags need not be balanced."""
    leading_text, *tokens = _MARKUP_PATTERN.split(source.replace("\0", ""))
    title = None
    links = []
    text_parts = [leading_text]
    for raw_text_tag, content, tag, attributes, tail_text in zip(
        *[iter(tokens)] * (_MARKUP_PATTERN.groups + 1)
    ):
        if tag:
            text_parts.append(_SEPARATORS.get(tag.lower(), ""))
            if attributes and (link_match := _LINK_TARGET_PATTERN.search(attributes)):
                links.append(_unescape(link_match[link_match.lastindex]))
        elif raw_text_tag and title is None and raw_text_tag.lower() == "title":
            title = " ".join(_unescape(content).split())
        text_parts.append(tail_text)
    blocks = (
        block.split() for block in _unescape("".join(text_parts)).split("\0") if block
    )
    return Page(title, links, "\n".join(" ".join(words) for words in blocks if words))


def _unescape(text: str) -> str:
    """Unescape character references, truncating out-of-range numbers first to avoid Python's integer digit limit."""
    return (
        html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while header := _CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = min(header.end() + size, len(body))
        chunks.append(body[header.end() : offset])
    raise ValueError("broken chunking")
