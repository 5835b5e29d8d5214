"""Locate the members of a ZIP or ZIP64 file with a few range reads, without extracting them."""

import struct
from dataclasses import dataclass

import pyarrow as pa

STORED = 0

# Signatures and struct formats of the ZIP records. Unused fields are skipped as pad bytes.
_END, _END_LAYOUT = b"PK\x05\x06", "<4s6xHIIH"
_LOCATOR = b"PK\x06\x07"
_LOCATOR_LAYOUT = "<4s4xQ4x"
_END64, _END64_LAYOUT = b"PK\x06\x06", "<4s28xQQQ"
_ENTRY = b"PK\x01\x02"
_ENTRY_LAYOUT = "<4s6xH8xIIHHH8xI"
_LOCAL, _LOCAL_LAYOUT = b"PK\x03\x04", "<4s22xHH"
_ZIP64_EXTRA = 1
_IN_ZIP64_EXTRA = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF


@dataclass(frozen=True)
class ZipMember:
    """Compression method, data offset and compressed size of an archive member."""

    method: int
    offset: int
    size: int


def _read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if offset + size > file.size():
        raise ValueError("The ZIP directory points beyond the end of the file")
    file.seek(offset)
    return file.read(size)


def _record(
    file: pa.NativeFile, offset: int, signature: bytes, layout: str
) -> list[int]:
    actual_signature, *fields = struct.unpack(
        layout, _read_range(file, offset, struct.calcsize(layout))
    )
    if actual_signature != signature:
        raise ValueError("The ZIP directory is damaged")
    return fields


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    eocd_bytes = struct.calcsize(_END_LAYOUT)
    locator_bytes = struct.calcsize(_LOCATOR_LAYOUT)
    tail_bytes = min(file.size(), locator_bytes + eocd_bytes + _LONGEST_COMMENT)
    tail = file.read_at(tail_bytes, file.size() - tail_bytes)
    pos = max(0, tail_bytes - eocd_bytes + len(_END))
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    while (pos := tail.rfind(_END, 0, pos)) >= 0:
        _, *directory_fields, comment_bytes = struct.unpack_from(_END_LAYOUT, tail, pos)
        if pos + eocd_bytes + comment_bytes != tail_bytes:
            continue
        if pos >= locator_bytes and tail.startswith(_LOCATOR, pos - locator_bytes):
            _, eocd64_offset = struct.unpack_from(
                _LOCATOR_LAYOUT, tail, pos - locator_bytes
            )
            return _record(file, eocd64_offset, _END64, _END64_LAYOUT)
        return directory_fields
    raise ValueError("The file is not a ZIP archive, or is cut off")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with values from the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            num_sentinels = values.count(_IN_ZIP64_EXTRA)
            if 8 * num_sentinels > min(size, len(extra) - 4):
                raise ValueError("A ZIP64 field is cut off")
            zip64_values = iter(struct.unpack_from(f"<{num_sentinels}Q", extra, 4))
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def read_members(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Return the archive's members, keyed by name."""
    num_entries, directory_bytes, directory_offset = _locate_central_directory(file)
    directory = pa.BufferReader(_read_range(file, directory_offset, directory_bytes))
    members = {}
    for _ in range(num_entries):
        method, compressed_size, file_size, *lengths, header_offset = _record(
            directory, directory.tell(), _ENTRY, _ENTRY_LAYOUT
        )
        name, extra, _ = map(directory.read, lengths)
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        header_bytes = struct.calcsize(_LOCAL_LAYOUT) + sum(
            _record(file, header_offset, _LOCAL, _LOCAL_LAYOUT)
        )
        members[name.decode(errors="replace")] = ZipMember(
            method, header_offset + header_bytes, compressed_size
        )
    return members
