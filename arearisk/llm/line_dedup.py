"""Remove exact and near-duplicate lines across the corpus.

Each line is normalised to its plain words, lower-cased and joined by spaces. Exact duplicates are
found first by SHA-256 and collapsed into one distinct line. Each distinct line gets the SimHash
fingerprints from ``line_prints``, which ``block_search`` joins on bit blocks. Text is fetched from
the source document only for candidates with a close fingerprint match, and edit distance decides
whether they are linked. The first occurrence in each connected component is kept, ordered by doc_id
and then line number. Each step's shuffle files are released as soon as its result is materialised.

There are no false positives, but a similar pair can be missed: very rarely with 10% of its
characters edited, and about 5% of the time with 20%, at any length beyond a few words.

Lines are split on line feeds. Lines with no words are always kept, and null text stays null. Very
long texts and lines are read in full; see ``edit_distance`` for the cost of comparing such lines.
Rows with the same id and text are treated as one document and get the same result; other rows that
share an id are ordered by text hash, and null ids sort last. Other columns are preserved regardless
of name, and empty input gives empty output.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from arearisk.llm.arrays import (
    normalize_texts,
    run_start_mask,
    to_utf8_buffers,
    slice_by_bytes,
)
from arearisk.llm.block_search import (
    TILE_ROWS,
    BlockSearch,
    band_upper_bounds,
    min_match_lengths,
    iter_tile_batches,
)
from arearisk.llm.edit_distance import LineMatcher
from arearisk.llm.edits import with_edited_text
from arearisk.llm.joins import (
    document_key,
    assign_group_leaders,
    join_table,
    with_lookup_column,
)
from arearisk.llm.line_prints import LineFingerprinter
from arearisk.runtime import IterationCheckpoint, materialise, with_sql_conf
from arearisk.schema import unique_column_name

_SLICE_BYTES = 1 << 18
_FINGERPRINT_BATCH_SIZE = 128
# Candidate clusters are verified in batches of about this many characters.
_BATCH_CHARS = 1 << 22

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Similarity is ``1 - edit distance / longer length``.

    ``tile_rows`` sets how many lines a task searches at once. Tiling starts at twice that number.
    """

    least_similarity_percent: int = 80
    tile_rows: int = TILE_ROWS


def _materialize_and_clean_shuffle(
    df: DataFrame, checkpoint: IterationCheckpoint
) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its upstream shuffle files."""
    return checkpoint.replace(with_sql_conf(df, _SHUFFLE_CLEANUP_CONF))


def _texts(docs: DataFrame, lines_by_key: DataFrame | None = None) -> DataFrame:
    """Return each document's ``key`` and ``text``, with its ``lines_by_key`` entry as ``listed``."""
    docs = docs.select("doc_id", "text")
    listed_lines = lit(None).cast("array<int>")
    if lines_by_key is not None:
        docs, lookup_col = with_lookup_column(docs, document_key(), lines_by_key)
        listed_lines = col(lookup_col)
    text = make_valid_utf8("text")
    return docs.select(
        document_key().alias("key"), text.alias("text"), listed_lines.alias("listed")
    )


def _map_lines(
    texts_df: DataFrame, make_mapper: Callable[[], Callable], columns: str
) -> DataFrame:
    """Return one row per line with its document ``key``, ``line`` number and extra ``columns``.

    Lines in ``listed`` and lines with no words are skipped. Each task calls ``make_mapper`` once to
    get the function that computes the extra columns from normalised lines.
    """

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = make_mapper()
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                keys, texts, excluded = batch[row_slice].columns
                lines = pc.split_pattern(texts.fill_null(""), "\n")
                doc_indices = pc.list_parent_indices(lines).to_numpy()
                offsets = lines.offsets.to_numpy()
                normalized = normalize_texts(lines.flatten())
                counts = excluded.value_lengths().fill_null(0)
                keep_mask = pc.binary_length(normalized).to_numpy() > 0
                keep_mask[
                    offsets[:-1].repeat(counts.to_numpy())
                    + excluded.flatten().to_numpy()
                ] = False
                if len(line_indices := np.flatnonzero(keep_mask).astype(np.int32)):
                    doc_indices = doc_indices[line_indices]
                    key_columns = {
                        "key": keys.take(doc_indices),
                        "line": line_indices - offsets[doc_indices],
                    }
                    yield pa.record_batch(
                        key_columns | mapper(normalized.take(line_indices))
                    )

    return texts_df.mapInArrow(
        split_lines, f"key {dict(texts_df.dtypes)['key']}, line int, {columns}"
    )


def _find_exact_duplicate_lines(
    docs: DataFrame, checkpoint: IterationCheckpoint
) -> DataFrame:
    """Return the ``key`` and ``line`` of each exact duplicate of an earlier line."""

    def hash_lines(lines: pa.Array) -> dict:
        data, offsets = to_utf8_buffers(lines)
        digests = [
            sha256(data[start:end]).digest()
            for start, end in pairwise(offsets.tolist())
        ]
        return {"digest": pa.array(digests, pa.binary())}

    lines = _materialize_and_clean_shuffle(
        _map_lines(_texts(docs), lambda: hash_lines, "digest binary"), checkpoint
    )
    position = struct("key", "line")
    with IterationCheckpoint(docs.sparkSession) as temp_checkpoint:
        duplicate_digests = _materialize_and_clean_shuffle(
            lines.groupBy("digest").count().filter("count > 1").drop("count"),
            temp_checkpoint,
        )
        lines = _materialize_and_clean_shuffle(
            join_table(lines, duplicate_digests, "digest", "semi"), checkpoint
        )
        first_occurrences = _materialize_and_clean_shuffle(
            lines.groupBy("digest").agg(F.min(position).alias("first")), temp_checkpoint
        )
        duplicates = join_table(lines, first_occurrences, "digest").filter(
            position != col("first")
        )
        return _materialize_and_clean_shuffle(
            duplicates.select("key", "line"), checkpoint
        )


def _fingerprint_distinct_lines(
    docs: DataFrame, exact_duplicates: DataFrame, min_similarity_pct: int
) -> DataFrame:
    """Return the ``first`` occurrence of each distinct line, with its ``prints`` and ``length``.

    A line is searched in the length bands from ``lower``, that of its shortest possible match, to
    ``upper``, its own.
    """

    def make_mapper() -> Callable:
        fingerprinter = LineFingerprinter()
        band_bounds = band_upper_bounds(min_similarity_pct)

        def fingerprint_lines(lines: pa.Array) -> dict:
            starts = range(0, len(lines), _FINGERPRINT_BATCH_SIZE)
            chunks = [
                fingerprinter.fingerprints(lines[i : i + _FINGERPRINT_BATCH_SIZE])
                for i in starts
            ]
            fingerprints = np.concatenate(chunks)
            lengths = pc.utf8_length(lines).to_numpy().astype(int)
            offsets = np.arange(
                0, fingerprints.size + 1, fingerprints[0].size, np.int32
            )
            return {
                "prints": pa.ListArray.from_arrays(offsets, fingerprints.ravel()),
                "length": lengths,
                "lower": band_bounds.searchsorted(
                    min_match_lengths(lengths, min_similarity_pct)
                ),
                "upper": band_bounds.searchsorted(lengths),
            }

        return fingerprint_lines

    texts = _texts(docs, exact_duplicates.groupBy("key").agg(collect_set("line")))
    lines = _map_lines(
        texts, make_mapper, "prints array<long>, length long, lower long, upper long"
    )
    return lines.selectExpr(
        "monotonically_increasing_id() AS node",
        "(key, line) AS first",
        "* EXCEPT (key, line)",
    )


def _fetch_candidate_texts(
    docs: DataFrame, distinct_lines: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the normalised ``text`` of each candidate ``node``."""
    nodes = candidates.select("node").distinct()
    positions = join_table(
        distinct_lines.select("node", "first.*"), nodes, "node", "semi"
    )
    texts = _texts(
        docs, positions.groupBy("key").agg(expr("collect_list((line, node))"))
    )
    split_texts = texts.dropna(subset="listed").select(
        "listed", split("text", "\n").alias("lines")
    )
    normalized = arrow_udf(normalize_texts, "string")(expr("lines[line]"))
    return split_texts.select("lines", inline("listed")).select(
        "node", normalized.alias("text")
    )


def _apply_by_group(df: DataFrame, key: str, work: Callable, schema: str) -> DataFrame:
    """Apply ``work`` to each group of rows by ``key``. Adjacent keys go to different partitions."""

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            split_by_key(batches), lambda chunk: chunk[key][0].as_py()
        ):
            yield work(pa.concat_batches(group))

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.repartitionById(
        num_partitions, pmod(key, lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions(key).mapInArrow(process_partition, schema)


def _find_verified_edges(
    docs: DataFrame,
    distinct_lines: DataFrame,
    config: LineDedupConfig,
    checkpoint: IterationCheckpoint,
) -> DataFrame:
    """Return a spanning forest of each tile's verified edges, as ``node`` and ``other``."""
    spark = docs.sparkSession
    min_similarity_pct = config.least_similarity_percent
    lines = distinct_lines.withColumn("band", explode(sequence("lower", "upper")))
    band_sizes = dict(lines.groupBy("band").count().collect())
    band_bounds = band_upper_bounds(min_similarity_pct)
    searches = {
        band: BlockSearch.among(size, config.tile_rows, band_bounds[band])
        for band, size in band_sizes.items()
    }

    def find_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        roots = searches[tile["band"][0].as_py()].roots(tile, min_similarity_pct)
        candidates = tile.append_column("cluster", roots).filter(
            np.bincount(roots)[roots] > 1
        )
        fingerprints = candidates["fingerprint"]
        clusters = candidates["cluster"].to_numpy()
        lengths = fingerprints.values.to_numpy()[
            fingerprints.offsets.to_numpy()[1:] - 1
        ]
        cluster_hashes = np.bincount(
            clusters, pc.list_element(fingerprints, 0).to_numpy() % 65521
        ).astype(int)
        return candidates.append_column(
            "lot", cluster_hashes[clusters] % (lengths.sum() // _BATCH_CHARS + 1)
        )

    def verify_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        matcher = LineMatcher(batch["text"].to_pylist(), min_similarity_pct)
        roots = searches[batch["band"][0].as_py()].roots(
            batch, min_similarity_pct, matcher
        )
        edges = pa.record_batch(
            {"node": batch["node"], "other": batch["node"].take(roots)}
        )
        return edges.filter(roots != np.arange(len(batch)))

    edges = spark.range(0).selectExpr("id AS node", "id AS other")
    schema = "tile long, node long, fingerprint array<long>, band long, cluster long, lot long"
    for tiles in iter_tile_batches(lines, band_sizes, searches):
        with IterationCheckpoint(spark) as candidate_checkpoint, IterationCheckpoint(
            spark
        ) as text_checkpoint:
            candidates = _materialize_and_clean_shuffle(
                _apply_by_group(tiles, "tile", find_candidates, schema),
                candidate_checkpoint,
            )
            texts = _materialize_and_clean_shuffle(
                _fetch_candidate_texts(docs, distinct_lines, candidates),
                text_checkpoint,
            )
            batched_candidates = candidates.join(texts, "node").withColumn(
                "lot", xxhash64("tile", "lot")
            )
            new_edges = _apply_by_group(
                batched_candidates, "lot", verify_candidates, "node long, other long"
            )
            edges = _materialize_and_clean_shuffle(
                edges.union(new_edges).distinct(), checkpoint
            )
    return edges


def _find_lines_to_remove(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each affected document's ``key`` and its zero-based ``removed`` line numbers."""
    spark = docs.sparkSession
    with IterationCheckpoint(spark) as exact_checkpoint, IterationCheckpoint(
        spark
    ) as distinct_checkpoint, IterationCheckpoint(spark) as edge_checkpoint:
        exact_duplicates = _find_exact_duplicate_lines(docs, exact_checkpoint)
        distinct_lines = _materialize_and_clean_shuffle(
            _fingerprint_distinct_lines(
                docs, exact_duplicates, config.least_similarity_percent
            ),
            distinct_checkpoint,
        )
        edges = _find_verified_edges(docs, distinct_lines, config, edge_checkpoint)
        leaders = assign_group_leaders(
            distinct_lines.selectExpr("node", "first", "1 AS rows"), edges
        )
        duplicates = exact_duplicates.union(
            leaders.filter("first <> leader").select("first.*")
        )
        removed = sort_array(collect_set("line")).alias("removed")
        return materialise(duplicates.groupBy("key").agg(removed))


def _remove_lines(line_numbers_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers_col
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Pass the lines as a lambda argument so the text is split once rather than once per line.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]


def drop_duplicate_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    removed: str | None = None,
) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping all rows. ``n_chars`` is updated if present.

    If ``removed`` is given, a column of that name lists the removed line numbers.
    """
    annotated, line_numbers_col = with_lookup_column(
        docs, document_key(), _find_lines_to_remove(docs, config)
    )
    annotated = with_edited_text(
        annotated, isnotnull(line_numbers_col), _remove_lines(line_numbers_col)
    )
    if removed is None:
        return annotated.drop(line_numbers_col)
    temp_col = unique_column_name([*annotated.columns, removed], "listed")
    annotated = annotated.withColumn(
        temp_col, coalesce(line_numbers_col, array())
    ).drop(line_numbers_col, removed)
    return annotated.withColumnRenamed(temp_col, removed)
