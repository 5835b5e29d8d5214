"""Store token ids in flat binary files, with Elias-Fano encoded document boundaries.

A corpus is a list of shards in ascending order of doc_id. Each shard consists of two files:

- ``.bin`` holds the concatenated token ids of its documents, each document terminated by the EOS
  token. Ids are little-endian integers of two bytes, or four if the vocabulary requires it.
- ``.idx`` holds a header and two Elias-Fano sequences: the documents' token offsets, and their
  doc_ids relative to the first one. This takes about two bytes per document, compared with sixteen
  for two 64-bit arrays.

A Parquet ``manifest`` lists the shards and the starting token offset of each.

A null or empty text is encoded as just the EOS token. Every row is a document, so duplicate rows
are all written. Rows with the same doc_id are ordered by text hash, and null doc_ids sort first.
A very long text is never truncated or split across shards. Other columns are ignored regardless of
their names, and empty input produces an empty manifest.
"""

import io
import os
import struct
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from arearisk.llm import task_files
from arearisk.llm.arrays import lengths_to_offsets, slice_by_bytes
from arearisk.llm.elias_fano import EliasFano
from arearisk.llm.encoding import CachingEncoder
from arearisk.runtime import materialise, compute_num_tasks, with_sql_conf
from arearisk.sources.storage import latest_version, next_version, qualify_path

# Header fields: magic number, bytes per token id, number of null doc_ids, first non-null doc_id.
_HEADER_FORMAT = "<4sBIq"
_MAGIC = b"EFT1"

_MAX_DOCUMENTS_PER_SHARD = 1 << 18
_TEXT_BYTES_PER_TASK = (2 << 20, 160 << 20)
_SLICE_BYTES = 4 << 20
_IDS_PER_READ = 1 << 21

# Keep batches small: each has several off-heap copies, on top of the tokenizer and sorted texts.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": _SLICE_BYTES * 15 // 16
}


class TokenShard:
    """Random-access reader for one shard, given its URI without the file extension."""

    def __init__(self, uri: str):
        with task_files.open_file(f"{uri}.idx") as file:
            index = io.BytesIO(file.read())
        magic, id_bytes, self._unnamed, self._first_id = task_files.read_fields(
            index, _HEADER_FORMAT
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri}.idx is not a token index")
        self._uri = uri
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._offsets = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._offsets.count - 1

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Return the start offsets of documents ``[start, end)``, then the last one's end offset."""
        return self._offsets[np.arange(start, end + 1)].astype(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the doc_ids of documents ``[start, end)``."""
        non_null_indices = np.arange(max(start, self._unnamed), end) - self._unnamed
        ids = pa.array(self._doc_ids[non_null_indices].view(np.int64) + self._first_id)
        return pa.concat_arrays([pa.nulls(end - start - len(ids), pa.int64()), ids])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids of documents ``[start, end)`` using a single range read."""
        start_byte, end_byte = (
            int(offset) * self._id_type.itemsize
            for offset in self._offsets[[start, end]]
        )
        with task_files.open_file(f"{self._uri}.bin") as file:
            data = file.read_at(end_byte - start_byte, start_byte)
        if len(data) < end_byte - start_byte:
            raise ValueError(f"{self._uri}.bin is cut off")
        return np.frombuffer(data, self._id_type)


def _write_shard(
    uri: str, encoded_slices: Iterator[tuple], id_bytes: int, shard_tokens: int
) -> dict:
    """Write (doc_ids, token ids, lengths) slices until the shard is full or the input ends."""
    doc_ids = []
    lengths = []
    num_documents = 0
    num_tokens = 0
    with task_files.create(f"{uri}.bin") as file:
        for slice_doc_ids, token_ids, slice_lengths in encoded_slices:
            file.write(token_ids.astype(f"<u{id_bytes}").tobytes())
            doc_ids.append(pa.concat_arrays([slice_doc_ids]))
            lengths.append(slice_lengths)
            num_documents, num_tokens = num_documents + len(
                slice_lengths
            ), num_tokens + len(token_ids)
            if num_tokens >= shard_tokens or num_documents >= _MAX_DOCUMENTS_PER_SHARD:
                break
    non_null_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()
    first_id = non_null_ids[0] if len(non_null_ids) else 0
    with task_files.create(f"{uri}.idx") as file:
        file.write(
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                id_bytes,
                num_documents - len(non_null_ids),
                first_id,
            )
        )
        file.write(EliasFano.of(lengths_to_offsets(np.concatenate(lengths))).to_bytes())
        file.write(EliasFano.of((non_null_ids - first_id).view(np.uint64)).to_bytes())
    return {"documents": num_documents, "tokens": num_tokens}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = 1 << 26,
) -> str:
    """Tokenize the documents, write them as the next version at ``path`` and return its folder.

    The tokenizer file is read once on the driver and broadcast to the executors.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 1 << 16 else 4
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = CachingEncoder(tokenizer_bc.value)
        for batch in batches:
            for row_slice in slice_by_bytes(
                batch["text"], min(_SLICE_BYTES, shard_tokens)
            ):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield batch["doc_id"][row_slice], ids_with_eos, np.diff(offsets) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = encode_batches(batches)
        prefix = task_files.make_attempt_name()
        for shard_index, first_slice in zip(count(), slices):
            name = f"{prefix}-{shard_index:06d}"
            counts = _write_shard(
                f"{root}/{name}", chain([first_slice], slices), id_bytes, shard_tokens
            )
            yield pa.RecordBatch.from_pylist([{"shard": name} | counts])

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    # The extra keys let a skewed doc_id, or a heavily duplicated row, span several range partitions.
    sort_keys = ("doc_id", "text_hash", "origin")
    sorted_texts = (
        with_sql_conf(texts, _SMALL_BATCH_CONF)
        .selectExpr(
            "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
        )
        .repartitionByRange(
            compute_num_tasks(spark, total_bytes, *_TEXT_BYTES_PER_TASK), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
    )
    with next_version(spark, path) as folder:
        root = qualify_path(spark, folder)
        shards = materialise(
            sorted_texts.mapInArrow(
                write_partition, "shard string, documents long, tokens long"
            )
        )
        start_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
        shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return folder


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, including the EOS token.
    """
    folder = latest_version(spark, path)
    root = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{root}/{entry['shard']}")
            offsets, start = shard.offsets(0, len(shard)), 0
            while start < len(shard):
                end = min(
                    len(shard),
                    int(np.searchsorted(offsets, offsets[start] + _IDS_PER_READ)),
                )
                doc_offsets = offsets[start : end + 1]
                ids = shard.tokens(start, end).astype("<u4")
                buffers = [
                    None,
                    pa.py_buffer((4 * (doc_offsets - doc_offsets[0])).astype("i4")),
                    pa.py_buffer(ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, end),
                        "start": entry["start"] + doc_offsets[:-1],
                        "n_tokens": np.diff(doc_offsets),
                        "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
                    }
                )
                start = end

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
