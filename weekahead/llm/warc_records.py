"""Read and write WARC records (ISO 28500). Each record is a separate gzip member, so it can be read independently."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_SCAN_BYTES = 2**16


@dataclass(frozen=True)
class Capture:
    """A captured page's ID, URL and payload digest."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded as printable ASCII to prevent header injection, or a page URN if there is no URL."""
        return (
            quote(self.url, safe=punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )

    @property
    def record_id(self) -> str:
        """A deterministic record ID, so a revisit can reference a response written by another task."""
        return _record_id(f"{self.page_id} {self.uri} {self.digest}")


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of header ``fields`` and a content ``block``."""

    fields: Mapping[str, object]
    block: bytes

    @classmethod
    def file_info(cls, file_name: str, date: str) -> "Record":
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(file_name),
            "WARC-Date": date,
        }
        file_fields = {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return cls(
            fields | file_fields,
            b"software: weekahead\r\nformat: WARC File Format 1.1\r\n",
        )

    @classmethod
    def of_page(
        cls, page: Capture, payload: bytes, date: str, original: Capture | None
    ) -> "Record":
        """Build a response record or, if ``original`` is given, a revisit with the HTTP header but no payload."""
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": page.record_id,
            "WARC-Date": date,
            "WARC-Target-URI": page.uri,
            "WARC-Payload-Digest": f"sha1:{page.digest}",
            "Page-ID": page.page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = _encode_header(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            },
        )
        if not original:
            return cls(fields, http_header + payload)
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
        return cls(fields | revisit_fields, http_header)

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse one uncompressed record, lowercasing its header field names."""
        version, fields, body = _parse_header(data)
        length = int(fields.get("content-length", -1))
        if (
            not version.startswith("WARC/")
            or length < 0
            or body[length:] != _BLANK_LINE
        ):
            raise ValueError("the bytes are not one whole WARC record")
        return cls(fields, body[:length])

    @classmethod
    def unpack(cls, member: bytes) -> "Record":
        return cls.parse(zlib.decompress(member, _GZIP_WBITS))

    def pack(self, compression_level: int) -> bytes:
        header = _encode_header(
            VERSION, {**self.fields, "Content-Length": len(self.block)}
        )
        return zlib.compress(
            b"".join([header, self.block, _BLANK_LINE]), compression_level, _GZIP_WBITS
        )

    def describe(self) -> dict[str, object]:
        """Return a parsed record as a dict. Payload size and digest are computed, or read from a revisit's headers."""
        get_field = self.fields.get
        http_header = {}
        payload = self.block
        if get_field("content-type", "").startswith("application/http"):
            _, http_header, payload = _parse_header(self.block)
        if get_field("warc-type") == "revisit":
            declared_digest = (
                get_field("warc-payload-digest", "").rpartition(":")[2] or None
            )
            payload = None
            size = _parse_int(http_header.get("content-length"))
            digest = declared_digest
        else:
            size = len(payload)
            digest = payload_digest(payload)
        return {
            "page_id": _parse_int(get_field("page-id")),
            "url": get_field("warc-target-uri"),
            "record_type": get_field("warc-type"),
            "record_id": get_field("warc-record-id"),
            "response_id": get_field(
                "warc-refers-to" if payload is None else "warc-record-id"
            ),
            "refers_to": _parse_int(get_field("refers-to-page-id")),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload,
            "http_header": http_header,
        }


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def scan_records(source: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, compressed length, record)`` for each record in a file."""
    offset, data = 0, b""
    while data := data or source.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(data)
        chunks = [decompressor.decompress(data)]
        while not decompressor.eof:
            if not (data := source.read(_SCAN_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(data))
            length += len(data)
        data = decompressor.unused_data
        yield offset, length - len(data), Record.parse(b"".join(chunks))
        offset += length - len(data)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    first_line, *lines = header.decode(errors="replace").split("\r\n")
    return (
        first_line,
        {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        },
        body,
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
