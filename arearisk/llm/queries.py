"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``benchmark`` and ``pages``. Most functions return one row per
document or page, with counts and digests for comparing runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr

from arearisk.llm.decontamination import find_contamination
from arearisk.llm.exact_dedup import ExactDedupConfig, exact_duplicate_groups
from arearisk.llm.licenses import scan_licenses
from arearisk.llm.line_dedup import drop_duplicate_lines
from arearisk.llm.mixing import MixConfig, cyclic_weights, plan_mix
from arearisk.llm.near_duplicates import near_duplicate_groups
from arearisk.llm.quality import evaluate_quality
from arearisk.llm.source_divergence import audit_sources
from arearisk.llm.token_files import read_tokens, write_tokens
from arearisk.llm.url_filter import apply_url_rules
from arearisk.llm.web_archives import (
    read_index,
    read_records,
    write_packages,
    list_written_packages,
)
from arearisk.runtime import new_scratch_dir
from arearisk.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS = 3, 2
MIX_CONFIG = MixConfig(cyclic_weights([3, 1, 2]), budget=1.5, most_repeats=2)
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 0

URL_RULES_SQL = """
    SELECT * FROM VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
    AS rules(verdict, host, path)
"""


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, whether it is kept, and its outlier signals."""
    verdicts = evaluate_quality(read_table(spark, sf_dir, "documents"))
    return verdicts.withColumn("outliers", array_join("outliers", ","))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, matched items and spans."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "array_join(transform(spans, s -> concat(s.start, ':', s.end)), ',') AS removal_spans",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id among its near duplicates."""
    groups = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BITS
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def export_tokens(docs: DataFrame, path: str) -> str:
    """Write token files with the tokenizer in ``TOKENIZER_DIR``, and return their directory."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return write_tokens(docs, path, tokenizer_file, END_ID)


def round_trip_tokens(docs: DataFrame) -> DataFrame:
    """Write token files to shared scratch storage, read them back and summarise each document."""
    spark = docs.sparkSession
    path = new_scratch_dir(spark, "tokens")
    export_tokens(docs, path)
    return read_tokens(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's offset in the binary token files and a checksum of its token ids."""
    return round_trip_tokens(read_table(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_duplicate_lines(docs, removed="removed").selectExpr(
        "doc_id",
        "bigint(size(removed)) AS n_removed",
        "array_join(CAST(removed AS array<string>), ',') AS removed_lines",
        "text",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.sql(URL_RULES_SQL)).drop("url")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to ZIP-packaged WARC files in shared scratch storage and read the records back."""
    path = new_scratch_dir(spark, "archives")
    write_packages(read_table(spark, sf_dir, "pages"), path)
    return read_records(read_index(list_written_packages(spark, path))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's declared licences, their strictest category, and the findings."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(findings)) AS n_findings",
        "array_join(licenses, ',') AS licenses",
        "category",
        "to_json(findings) AS findings",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return plan_mix(read_table(spark, sf_dir, "documents"), MIX_CONFIG)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest doc_id is kept."""
    docs = read_table(spark, sf_dir, "documents")
    return exact_duplicate_groups(docs, ExactDedupConfig(keep_largest=True))


def source_divergences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language, and its overrepresented terms."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
