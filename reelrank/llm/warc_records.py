"""Reading and writing single WARC records (ISO 28500), plain or gzipped one by one."""

from __future__ import annotations

import base64
import struct
import zlib
from typing import BinaryIO

BLANK = b"\r\n\r\n"
#: Bytes read or unpacked at once until a record's headers are complete.
STEP = 4096
GZIP = b"\x1f\x8b"


def written_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A record; headers without a value are left out, and control characters in a value are escaped."""
    lines = ["WARC/1.1"]
    for name, value in [*headers.items(), ("Content-Length", str(len(block)))]:
        if value is not None:
            lines.append(f"{name}: " + "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode()) for c in value))
    return "\r\n".join(lines).encode() + BLANK + block + BLANK


def zipped(record: bytes, level: int = 6) -> bytes:
    """The record as a gzip member that also states its packed and full length, so that readers can skip it."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = packer.compress(record) + packer.flush()
    size = len(packed) + 32
    ending = struct.pack("<II", zlib.crc32(record), len(record) % (1 << 32))
    if max(size, len(record)) >= 1 << 32:
        return GZIP + b"\x08\x00" + bytes(5) + b"\xff" + packed + ending
    lengths = struct.pack("<H2sHII", 12, b"sl", 8, size, len(record))
    return GZIP + b"\x08\x04" + bytes(5) + b"\xff" + lengths + packed + ending


def _stated_size(start: bytes) -> int | None:
    """The packed length in a gzip member's "sl" field, if it has one."""
    if start[3] & 4:
        fields = start[12 : 12 + struct.unpack_from("<H", start, 10)[0]]
        while len(fields) >= 4:
            length = struct.unpack_from("<H", fields, 2)[0]
            if fields[:2] == b"sl" and length == 8:
                return struct.unpack_from("<I", fields, 4)[0]
            fields = fields[4 + length :]
    return None


def _parsed(lines: list[str]) -> dict[str, str]:
    """Header values by lower-case name; a line that begins with white space continues the one before."""
    found, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t"):
            found[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


class Record:
    """The record at a place of a file, read from front to back and no further than asked for."""

    def __init__(self, file: BinaryIO, at: int):
        self.file, self.at, self.taken = file, at, 0
        file.seek(at)
        start = file.read(STEP)
        self.unzip = zlib.decompressobj(zlib.MAX_WBITS | 16) if start[:2] == GZIP else None
        self.skip = _stated_size(start) if self.unzip else None
        self.data = b""
        self._take(start)
        self.headers = _parsed(self._until_blank().decode("utf-8", "replace").split("\r\n")[1:])
        self.length = int(self.headers["content-length"])
        self.block_at = self.taken

    def _take(self, raw: bytes) -> None:
        self.data += self.unzip.decompress(raw, 4 * STEP) if self.unzip else raw

    def _more(self, size: int = STEP) -> None:
        raw = (self.unzip and self.unzip.unconsumed_tail) or self.file.read(size)
        if not raw or (self.unzip and self.unzip.eof):
            raise EOFError(f"the record at byte {self.at} is cut off")
        self._take(raw)

    def _until_blank(self) -> bytes:
        while BLANK not in self.data:
            self._more()
        found, self.data = self.data.split(BLANK, 1)
        self.taken += len(found) + len(BLANK)
        return found

    def http_headers(self) -> dict[str, str]:
        """The headers of the HTTP response with which the block begins."""
        return _parsed(self._until_blank().decode("utf-8", "replace").split("\r\n")[1:])

    def payload(self) -> bytes:
        """The rest of the block."""
        size = self.length - (self.taken - self.block_at)
        parts, have = [self.data], len(self.data)
        while have < size:
            self.data = b""
            self._more(max(STEP, size - have))
            parts.append(self.data)
            have += len(self.data)
        found = b"".join(parts)
        self.data = found[size:]
        self.taken += size
        return found[:size]

    def end(self) -> int:
        """Where the next record begins; the rest of this one is unpacked only if its packed length isn't stated."""
        if not self.unzip:
            return self.at + self.block_at + self.length + len(BLANK)
        if self.skip:
            return self.at + self.skip
        total = self.taken + len(self.data)
        while not self.unzip.eof:
            self.data = b""
            self._more(1 << 20)
            total += len(self.data)
        if total != self.block_at + self.length + len(BLANK):
            raise ValueError(f"the gzip member at byte {self.at} holds more than one record")
        return self.file.tell() - len(self.unzip.unused_data)


def digest_text(digest: str) -> str:
    """A hexadecimal SHA-1 as archives write it."""
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def digest_hex(text: str | None) -> str | None:
    """The hexadecimal form of an archived SHA-1, which is in base 32 or already hexadecimal; null for other kinds."""
    kind, _, value = (text or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()
