"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, including extra columns with any name. The first
stage drops null and empty texts; very long texts are processed without truncation. When near
duplicates tie, including identical rows, exactly one is kept. Empty input produces empty output.
See each operator's module for details.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from arearisk.llm.decontamination import decontaminate
from arearisk.llm.mixing import mix_documents
from arearisk.llm.near_duplicates import drop_near_duplicates
from arearisk.llm.quality import filter_by_quality
from arearisk.llm.queries import (
    MAX_BITS,
    MIX_CONFIG,
    SHINGLE_WORDS,
    export_tokens,
    round_trip_tokens,
)
from arearisk.runtime import build_session, new_scratch_dir
from arearisk.sources.storage import latest_version, next_version
from arearisk.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove shorter benchmark matches from the rest."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their doc_id."""
    return mix_documents(docs, MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to the token files and return its offset, length and checksum."""
    return round_trip_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading any text."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    tables = [read_table(spark, sf_dir, name) for name in ("documents", "benchmark")]
    file_hashes = reduce(
        DataFrame.union, (table.selectExpr(f"{hash_expr} AS file") for table in tables)
    )
    return (
        file_hashes.distinct().selectExpr("hex(coalesce(bit_xor(file), 0))").first()[0]
    )


def prepare_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> str:
    """Convert ``documents`` to token files under ``output_dir`` and return their directory.

    An interrupted run resumes after its last completed stage, unless an input file has changed.
    Use a new output directory after changing the stages themselves.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = f"{output_dir}/progress"
    fingerprint = _fingerprint_inputs(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        try:
            stage_dir = latest_version(spark, f"{checkpoint_dir}/{fingerprint}/{name}")
        except FileNotFoundError:
            with next_version(
                spark, f"{checkpoint_dir}/{fingerprint}/{name}"
            ) as stage_dir:
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return export_tokens(docs, f"{output_dir}/tokens")


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py TABLES OUTPUT")
    print(prepare_corpus(build_session("corpus_pipeline"), *sys.argv[1:]))
