"""Serialize WARC records and scan WARC files, recovering from corruption at any offset."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

# Magic bytes of a gzip member and an uncompressed record, and the terminator of both headers and records.
GZIP_MAGIC = b"\x1f\x8b\x08"
PLAIN_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31
FIRST_READ = 1 << 12
CHUNK = 1 << 20
MAX_HEADER = 1 << 20


class Span(NamedTuple):
    """A byte range of a file: a valid record with its `headers`, or corrupt bytes if `headers` is None."""

    offset: int
    end: int
    headers: dict[str, str] | None


def build_resource_record(name: str, url: str, body: bytes, date: str) -> bytes:
    """Build a WARC 1.1 resource record, with a deterministic ID derived from `name`, `url` and `body`."""
    digest = hashlib.sha256(body).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {digest} {url}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header_block = "\r\n".join(
        ["WARC/1.1", *(f"{field}: {value}" for field, value in headers.items())]
    )
    return header_block.encode() + BLANK_LINE + body + BLANK_LINE


def gzip_member(record: bytes) -> bytes:
    return zlib.compress(record, wbits=GZIP_WBITS)


def scan_records(
    file: BinaryIO, file_size: int, start: int, stop: int, gzipped: bool
) -> Iterator[Span]:
    """Yield a span for each record that starts in [`start`, `stop`) and for any corrupt bytes that follow it.

    Scanning adjacent splits of a file covers every byte exactly once. After corruption, the scan resumes at the next
    valid record. Records are streamed, so there is no limit on their size.
    """
    magic, read_record = (
        (GZIP_MAGIC, _read_gzipped_record)
        if gzipped
        else (PLAIN_MAGIC, _read_plain_record)
    )
    # Bytes before a split's first record belong to the previous split, if there is one.
    offset = start
    corrupt_start = None if start else 0
    while (
        offset := _find_magic(
            file, magic, offset, stop if corrupt_start is None else file_size
        )
    ) is not None:
        if not (record := read_record(file, offset)):
            offset += 1
            continue
        if corrupt_start is not None and corrupt_start < offset:
            yield Span(corrupt_start, offset, None)
        if offset >= stop:
            return
        yield record
        offset = corrupt_start = record.end
    if corrupt_start is not None and corrupt_start < file_size:
        yield Span(corrupt_start, file_size, None)


def read_chunks(
    file: BinaryIO, offset: int, end: float = float("inf")
) -> Iterator[bytes]:
    """Yield the bytes from `offset` to `end` in chunks that double in size, up to `CHUNK`."""
    file.seek(offset)
    chunk_size = FIRST_READ
    while offset < end and (chunk := file.read(int(min(chunk_size, end - offset)))):
        yield chunk
        offset = offset + len(chunk)
        chunk_size = min(2 * chunk_size, CHUNK)


def _find_magic(file: BinaryIO, magic: bytes, offset: int, stop: int) -> int | None:
    window = b""
    for chunk in read_chunks(file, offset, stop + len(magic) - 1):
        window = window[1 - len(magic) :] + chunk
        offset += len(chunk)
        if (index := window.find(magic)) >= 0:
            return offset - len(window) + index
    return None


def _read_plain_record(file: BinaryIO, offset: int) -> Span | None:
    parsed = _parse_record(read_chunks(file, offset))
    return parsed and Span(offset, offset + parsed[1], parsed[0])


def _read_gzipped_record(file: BinaryIO, offset: int) -> Span | None:
    decompressor = zlib.decompressobj(GZIP_WBITS)

    def decompress_chunks() -> Iterator[bytes]:
        for chunk in read_chunks(file, offset):
            while chunk and not decompressor.eof:
                yield decompressor.decompress(chunk, CHUNK)
                chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                return

    try:
        stream = decompress_chunks()
        if parsed := _parse_record(stream):
            # Drain the stream to verify the checksum in the gzip trailer.
            for _ in stream:
                pass
    except zlib.error:
        return None
    return (
        Span(offset, file.tell() - len(decompressor.unused_data), parsed[0])
        if parsed and decompressor.eof
        else None
    )


def _parse_record(stream: Iterable[bytes]) -> tuple[dict[str, str], int] | None:
    """Return the first record's headers and length, or None if it is malformed, truncated or fails its digest check."""
    stream, buffer = iter(stream), b""
    while BLANK_LINE not in buffer:
        if len(buffer) > MAX_HEADER or (chunk := next(stream, None)) is None:
            return None
        buffer += chunk
    header_block, _, buffer = buffer.partition(BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if not header_block.startswith(PLAIN_MAGIC) or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        return None

    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    can_verify = algorithm in ("md5", "sha1", "sha256", "sha512")
    digest = hashlib.new(algorithm if can_verify else "sha1")
    remaining = int(headers["content-length"])
    while True:
        digest.update(buffer[:remaining])
        buffer, remaining = buffer[remaining:], max(remaining - len(buffer), 0)
        if len(buffer) >= len(BLANK_LINE):
            break
        if (chunk := next(stream, None)) is None:
            return None
        buffer += chunk
    encoded_digests = digest.hexdigest(), base64.b32encode(
        digest.digest()
    ).decode().lower().rstrip("=")
    if (
        not buffer.startswith(BLANK_LINE)
        or can_verify
        and expected_digest.rstrip("=") not in encoded_digests
    ):
        return None
    return headers, len(header_block) + int(headers["content-length"]) + 2 * len(
        BLANK_LINE
    )
