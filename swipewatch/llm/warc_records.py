"""Encode and decode HTML pages as WARC 1.1 records (ISO 28500), one gzip member per record."""

import re
import uuid
import zlib
from urllib.parse import quote

GZIP = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
# Standard WARC profile for a revisit whose payload digest matches that of an earlier record.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def encode_record(page: dict, date: str, compression: int) -> bytes:
    """Encode a page as a response record, or as a headers-only revisit if `refers_to` is set."""
    digest = page["payload_digest"]
    original_id = page["refers_to"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b"")
    target_uri = re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        warc_headers["WARC-Profile"] = SAME_PAYLOAD_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(original_id, digest)
        warc_headers["Refers-To-Page-ID"] = original_id
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + BLANK_LINE,
        compression,
        GZIP,
    )


def decode_record(gzip_member: bytes) -> dict:
    warc_headers, body = _parse_headers(zlib.decompress(gzip_member, GZIP))
    content_length = int(warc_headers["Content-Length"])
    if body[content_length:] != BLANK_LINE:
        raise ValueError(
            f"record {warc_headers['WARC-Record-ID']} does not have its declared length"
        )
    http_headers, payload = _parse_headers(body[:content_length])
    page_id = warc_headers.get("Page-ID")
    original_id = warc_headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": warc_headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": original_id and int(original_id),
        "payload": None if original_id else payload,
    }
