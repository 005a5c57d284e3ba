"""Read and write web archives (WARC 1.1, ISO 28500).

The ``record`` column holds a record's raw bytes, from the version line to the end of the content block.
"""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.llm.batches import map_records
from tallyworks.sources.files import change_extension

VERSION = "WARC/1.1"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 6
_MEMBER_END = b"\0"
_READ_BYTES = 1 << 14


class Message(NamedTuple):
    """A WARC record or HTTP response, made up of a start line, ordered headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse a message, unfolding multiline headers and preserving any invalid UTF-8 bytes in them."""
        head, separator, body = data.partition(_BLANK_LINE)
        if not separator or b"\n\n" in head:
            head, _, body = data.partition(b"\n\n")
        text = head.decode(errors="surrogateescape").replace("\r\n", "\n")
        first_line, *lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")
        fields = (line.partition(":") for line in lines)
        return cls(
            first_line,
            [(name.strip(), value.strip()) for name, colon, value in fields if colon],
            body,
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}

    def to_bytes(self) -> bytes:
        head = "\r\n".join(
            [self.first_line, *(f"{name}: {value}" for name, value in self.headers)]
        )
        return head.encode(errors="surrogateescape") + _BLANK_LINE + self.body


def digest(content: bytes) -> str:
    """Return the digest of ``content`` in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(declared_digest: str | None, content: bytes) -> bool | None:
    """Verify ``content`` against a labelled base32 or hex digest. Return None if it is missing or unsupported."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with its source ``file`` and ``position``.

    Each task loads a whole file as stored (Spark limits this to 2 GB) and decompresses it incrementally.
    Malformed data, such as a truncated last record, is also returned as a row; ``build_derivatives`` reports it.
    """

    def extract_records(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            for position, record in enumerate(
                _split_records(_iter_decompressed_chunks(file["content"]))
            ):
                yield {"file": file["path"], "position": position, "record": record}

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_records(
        files_df, extract_records, "file string, position bigint, record binary"
    )


def write_archives(records_df: DataFrame, path: str, compress: bool = True) -> None:
    """Write the non-null ``record`` values to a new directory, one ``.warc.gz`` or ``.warc`` file per partition.

    Each record is compressed separately, as the standard recommends, so that other tools can index the files
    and seek to a record.
    """

    def compress_rows(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            {"record": _compress_record(row["record"]).removesuffix(_MEMBER_END)}
            for row in rows
        )

    df = records_df.select(col("record").cast("binary")).dropna()
    terminator = _BLANK_LINE
    extension = ".warc"
    if compress:
        df = map_records(df, compress_rows, "record binary")
        terminator = _MEMBER_END
        extension = ".warc.gz"
    # Spark's text writer commits files safely but requires a line separator, so use the record terminator.
    df.select(col("record").cast("string")).write.text(
        path, compression="none", lineSep=terminator.decode()
    )
    change_extension(records_df.sparkSession, path, ".txt", extension)


def _compress_record(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    A gzip member ends with the high byte of its uncompressed size, so append an empty member at 16 MB or more.
    """
    member = gzip.compress(record + _BLANK_LINE, _GZIP_LEVEL, mtime=0)
    return (
        member if member.endswith(_MEMBER_END) else member + gzip.compress(b"", mtime=0)
    )


def _iter_decompressed_chunks(content: bytes) -> Iterator[bytes]:
    """Yield a file in chunks, decompressing any gzip members. After corrupt data, yield the rest unchanged."""
    is_compressed = content.startswith(_GZIP_MAGIC)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    for start in range(0, len(content), _READ_BYTES):
        chunk = content[start : start + _READ_BYTES]
        while is_compressed and chunk:
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                is_compressed = False
            else:
                chunk = decompressor.unused_data
                if decompressor.eof:
                    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        yield chunk


def _split_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Split a stream into records by Content-Length, so a block can contain any bytes, even a nested archive."""
    buffer, record_size = bytearray(), None
    for chunk in chunks:
        search_start = max(len(buffer) - len(_BLANK_LINE), 0)
        buffer += chunk
        while True:
            if record_size is None:
                while buffer[:1] in (b"\r", b"\n"):
                    del buffer[0]
                if (header_end := buffer.find(_BLANK_LINE, search_start)) < 0:
                    break
                record_size = header_end + len(_BLANK_LINE)
                record_size += (
                    parse_content_length(
                        Message.parse(bytes(buffer[:record_size])).by_name()
                    )
                    or 0
                )
            if len(buffer) < record_size:
                break
            yield bytes(buffer[:record_size])
            del buffer[:record_size]
            record_size, search_start = None, 0
    if buffer:
        yield bytes(buffer)


def parse_content_length(headers: dict[str, str]) -> int | None:
    """Return Content-Length as an integer, or None if it is missing or invalid."""
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None
