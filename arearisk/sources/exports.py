"""CSV, Parquet and GeoJSON writers, and a reader for the exported GeoJSON.

Each writer supersedes earlier output at its path with a new version (see ``storage``). The CSV and
GeoJSON writers return the new version's directory, which external tools can read directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, lit, struct
from pyspark.sql.types import ArrayType, StructType

from arearisk.functions import shapes
from arearisk.runtime import materialise_with_metrics, compute_num_tasks
from arearisk.sources.storage import next_version

GEOJSON_FILE_BYTES = 32 << 20


def write_csv(rows: DataFrame, path: str) -> str:
    """Write the DataFrame as UTF-8 CSV with a header, dropping the ``shape`` column."""
    with next_version(rows.sparkSession, path) as version_dir:
        rows.drop("shape").write.csv(
            version_dir,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return version_dir


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet and return the stored table."""
    with next_version(rows.sparkSession, path) as version_dir:
        rows.write.parquet(version_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(version_dir)


def write_geojson(
    rows: DataFrame, path: str, file_bytes: int = GEOJSON_FILE_BYTES
) -> str:
    """Write one Feature per row, with ``shape`` as its geometry and other columns as properties.

    Each file contains one FeatureCollection. The output size is estimated first, and rows are
    partitioned into enough files to keep each near ``file_bytes``. Missing values are written as
    null.
    """
    properties_sql = (
        f"struct({', '.join(f'`{name}`' for name in rows.columns if name != 'shape')})"
    )
    vertex_count_sql = "coalesce(array_size(flatten(flatten(shape.polygons))), 0)"
    rows, metrics = materialise_with_metrics(
        rows,
        bytes=f"sum(octet_length(to_json({properties_sql})) + 40 * {vertex_count_sql})",
    )
    num_files = compute_num_tasks(
        rows.sparkSession, metrics["bytes"] or 0, least=1 << 20, most=file_bytes
    )
    feature = struct(
        lit("Feature").alias("type"),
        expr(properties_sql).alias("properties"),
        shapes.to_geojson("shape").alias("geometry"),
    )
    if num_files == 1:
        # A global aggregation produces a FeatureCollection even when the input is empty.
        grouped = rows.groupBy()
    else:
        # The input is materialised, so the generated IDs are deterministic across task retries.
        bucketed_df = rows.selectExpr(
            "*", f"pmod(hash(monotonically_increasing_id()), {num_files}) AS _file"
        )
        grouped = bucketed_df.repartitionById(num_files, "_file").groupBy("_file")
    collections_df = grouped.agg(collect_list(feature).alias("features"))
    writer = collections_df.selectExpr("'FeatureCollection' AS type", "features").write
    with next_version(rows.sparkSession, path) as version_dir:
        writer.option("maxRecordsPerFile", 1).json(version_dir, ignoreNullFields=False)
    return version_dir


def read_geojson(
    spark: SparkSession, version_dir: str, properties_schema: StructType
) -> DataFrame:
    """Read ``write_geojson`` output into the given property columns and a ``shape`` column."""
    geometry_schema = StructType().add("type", "string").add("coordinates", "string")
    feature_schema = (
        StructType()
        .add("properties", properties_schema)
        .add("geometry", geometry_schema)
    )
    schema = StructType().add("features", ArrayType(feature_schema))
    # Each FeatureCollection is a single line. In multi-line mode, Spark would re-read the raw
    # coordinates of every feature from the file system.
    collections_df = spark.read.json(version_dir, schema, mode="FAILFAST")
    return collections_df.selectExpr("inline(features)").select(
        "properties.*", shapes.from_geojson("geometry").alias("shape")
    )
