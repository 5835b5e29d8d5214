"""Direct file I/O from Spark tasks, on any shared filesystem that Arrow supports.

Each task attempt writes to unique file names and returns them as rows. Spark commits those rows as
a manifest, and readers open only the files it lists. Output from failed or duplicate attempts is
therefore never read, and nothing has to be renamed or deleted.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

# On an object store, reading through a gap up to this size is cheaper than another request.
_MAX_COALESCE_GAP_BYTES = 256 << 10


def make_attempt_name() -> str:
    """Return a file name prefix that sorts by partition and is unique to this task attempt."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:12]}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def read_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]], max_bytes: int
) -> Iterator[bytes]:
    """Yield the bytes of each (offset, length) range. Ranges must be sorted by offset.

    Nearby ranges are coalesced into a single read of up to ``max_bytes``, and a range larger than
    that is read on its own. Ranges may overlap or repeat.
    """

    def read_batch(batch: list[tuple[int, int]], end: int) -> Iterator[bytes]:
        start = batch[0][0]
        data = file.read_at(end - start, start)
        return (
            data[offset - start : offset - start + length] for offset, length in batch
        )

    batch, size, end = [], 0, 0
    for offset, length in ranges:
        gap = max(0, offset - end) if batch else 0
        if batch and (gap > _MAX_COALESCE_GAP_BYTES or size + gap + length > max_bytes):
            yield from read_batch(batch, end)
            batch, size, end, gap = [], 0, 0, 0
        batch.append((offset, length))
        size, end = size + gap + length, max(end, offset + length)
    if batch:
        yield from read_batch(batch, end)


def read_fields(stream: BinaryIO, fmt: str) -> tuple:
    """Read and unpack the next fields of a stream using the ``struct`` format string ``fmt``."""
    return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))
