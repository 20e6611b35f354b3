"""File scans with fixed schemas, and the audit columns every landed row carries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_marts.sources.schemas import SourceSpec

_CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "true",
}


def scan_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Delimited text with a header row, read under a fixed schema.

    Columns bind by position, so header names are ignored. A field that does
    not parse as its type becomes NULL, and a short row keeps its row with the
    missing trailing fields NULL (PERMISSIVE mode). A doubled quote escapes a
    quote. ``path`` may be a file, a folder or a glob.
    """
    return spark.read.options(**_CSV_OPTIONS).option("sep", sep).schema(schema).csv(path)


def scan_csv_pipe(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Pipe-delimited variant of :func:`scan_csv`."""
    return scan_csv(spark, path, schema, sep="|")


def scan_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Tab-delimited variant of :func:`scan_csv`; short rows are padded with NULL."""
    return scan_csv(spark, path, schema, sep="\t")


def scan_csv_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every CSV file of a folder (or a glob) as one table."""
    return scan_csv(spark, folder, schema)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred column types, for exploration only.

    Inference reads the data an extra time and can change types between
    files, so landing jobs always use a fixed schema.
    """
    return spark.read.options(header="true", inferSchema="true").csv(path)


def scan_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per element of a multi-line JSON array, under a fixed schema.

    A multi-line JSON file cannot be split, so each file is one task; many
    smaller files parallelise, one huge file does not.
    """
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE").json(path)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Rows already landed in Parquet; with a schema, its columns come first, cast to it.

    A value that does not convert to its schema type becomes NULL, as in the
    text scans.
    """
    df = spark.read.parquet(path)
    if schema is None:
        return df
    rest = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], *rest
    )


def add_audit_columns(df: DataFrame, ingestion_time: str | None = None) -> DataFrame:
    """Append ``_source_file`` and ``_ingestion_timestamp`` to a file scan.

    Call it directly on the scan, while Spark's hidden ``_metadata`` column is
    still reachable. ``_source_file`` is the path of the file each row came
    from; ``_ingestion_timestamp`` is the run's time (one value per query) or
    the given timestamp text. Audit columns that rows already carry from an
    earlier landing are kept as they are.
    """
    cols = []
    if "_source_file" not in df.columns:
        cols.append(F.col("_metadata.file_path").alias("_source_file"))
    if "_ingestion_timestamp" not in df.columns:
        ts = F.current_timestamp() if ingestion_time is None else F.to_timestamp(F.lit(ingestion_time))
        cols.append(ts.alias("_ingestion_timestamp"))
    return df.select("*", *cols) if cols else df


def read_source(spark: SparkSession, spec: SourceSpec, path: str, fmt: str | None = None) -> DataFrame:
    """Scan one raw source with its fixed schema and add the audit columns."""
    fmt = fmt or spec.format
    if fmt in ("csv", "csv_folder"):
        df = scan_csv(spark, path, spec.schema)
    elif fmt == "csv_pipe":
        df = scan_csv_pipe(spark, path, spec.schema)
    elif fmt == "tsv":
        df = scan_tsv(spark, path, spec.schema)
    elif fmt == "json_array":
        df = scan_json_array(spark, path, spec.schema)
    elif fmt == "parquet":
        df = scan_parquet(spark, path, spec.schema)
    else:
        raise ValueError(f"unknown source format {fmt!r}")
    return add_audit_columns(df)


def source_columns(spark: SparkSession, spec: SourceSpec, path: str, fmt: str | None = None) -> list[str]:
    """The column names that a delimited or Parquet source itself carries, in order."""
    fmt = fmt or spec.format
    if fmt == "parquet":
        return spark.read.parquet(path).columns
    separators = {"csv": ",", "csv_folder": ",", "csv_pipe": "|", "tsv": "\t"}
    return spark.read.options(header="true", sep=separators[fmt]).csv(path).columns


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Stack extracts with the same columns, by name, keeping duplicates."""
    if not dfs:
        raise ValueError("union_batches needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), dfs)
