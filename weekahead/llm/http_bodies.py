"""Decode raw HTTP response bodies stored by a crawler, handling chunking, compression and charsets."""

import codecs
import re
import zlib
from collections.abc import Mapping
from contextlib import suppress

import pyarrow as pa

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_META_CHARSET = re.compile(f"<meta[^>]*?{_CHARSET.pattern}", _CHARSET.flags)
# HTML requires a page to declare its charset within this many bytes.
_DECLARATION_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Charsets that browsers decode using a superset.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
_ZLIB_FORMATS = {
    "gzip": [16 + zlib.MAX_WBITS],
    "deflate": [zlib.MAX_WBITS, -zlib.MAX_WBITS],
}
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_READ_BYTES = 2**16


def decode_body(
    body: bytes, headers: Mapping[str, str], max_decompressed_bytes: int
) -> str | None:
    """Decode a body to text, or return None if it decompresses past the limit. Header names must be lowercase.

    Crawlers often store a decoded body with its original headers, so a declared encoding that does not match the body
    is skipped. Truncated chunked or gzip data yields partial content. Bytes invalid in the charset become U+FFFD.
    """
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for encoding in reversed(
        [name.strip().removeprefix("x-") for name in encodings.lower().split(",")]
    ):
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif (
            decompressed := _decompress(body, encoding, max_decompressed_bytes + 1)
        ) is not None:
            if len(decompressed) > max_decompressed_bytes:
                return None
            body = decompressed
    for charset in _get_declared_charsets(body, headers):
        with suppress(LookupError, UnicodeError):
            return body.decode(
                _CHARSET_SUPERSETS.get(codecs.lookup(charset).name, charset), "replace"
            )
    return body.decode(errors="replace")


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        chunks.append(
            body[size_match.end() : size_match.end() + int(size_match[1], 16)]
        )
        if not chunks[-1]:
            break
        offset = size_match.end() + len(chunks[-1]) + len(b"\r\n")
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes, encoding: str, read_limit: int) -> bytes | None:
    """Decompress the body, stopping once ``read_limit`` bytes are reached. Return None on an encoding mismatch."""
    for window_bits in _ZLIB_FORMATS.get(encoding, ()):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(window_bits)
            decompressed = decompressor.decompress(body, read_limit)
            # Raw deflate has no header, so plain text can be mistaken for the start of a stream.
            if (
                window_bits > 0
                or len(decompressed) == read_limit
                or (decompressor.eof and not decompressor.unused_data)
            ):
                return decompressed
    if encoding in _ARROW_CODECS:
        with suppress(OSError), pa.CompressedInputStream(
            pa.BufferReader(body), _ARROW_CODECS[encoding]
        ) as stream:
            decompressed = bytearray()
            while len(decompressed) < read_limit and (
                chunk := stream.read(_READ_BYTES)
            ):
                decompressed += chunk
            return bytes(decompressed)
    return None


def _get_declared_charsets(body: bytes, headers: Mapping[str, str]) -> list[str]:
    """Return the declared charsets in order of precedence: Content-Type header, byte order mark, meta tag."""
    return [
        *_CHARSET.findall(headers.get("content-type", "")),
        *(
            charset
            for bom, charset in _BYTE_ORDER_MARKS.items()
            if body.startswith(bom)
        ),
        *_META_CHARSET.findall(body[:_DECLARATION_BYTES].decode("latin-1")),
    ]
