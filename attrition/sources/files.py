"""File sources and sinks: CSV extracts, JSON run metadata, table writers."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions import columns as C
from attrition.sources.tables import EXTRACT_SCHEMA, RUN_SCHEMA

# Fields read as missing in CSV extracts, quoted or not; a lone space is kept.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
             "NULL", "NaN", "None", "n/a", "nan", "null"]
# Fields as delivered: quotes are doubled inside quotes, where line breaks may stand too, and white space counts.
FILE = "_file_name"
CSV_OPTIONS = {"escape": '"', "multiLine": True, "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
PREDICTION_FORMATS = ("parquet", "csv", "json")


def scan_csv(spark: SparkSession, path: str | list[str], schema=EXTRACT_SCHEMA, na_tokens: list[str] | None = None,
             file_column: str | None = None) -> DataFrame:
    """Read UTF-8 CSV files with a header and a declared schema, whose order the files share.

    A field equal to a missing-value token becomes NULL in any column; other texts come back as
    they were. ``file_column`` names a column for each row's file name. A path without a file, an
    empty file and a number that can't be read are errors.
    """
    listed = spark.read.format("binaryFile").load(path).select("length")
    if len(listed.inputFiles()) > listed.count():  # Spark's scans skip empty files
        raise ValueError(f"a file without a header in {path}")
    fields = typed(read_fields(spark, path, [f.name for f in schema.fields]), schema, na_tokens)
    return fields.withColumnRenamed(FILE, file_column) if file_column else fields.drop(FILE)


def read_fields(spark: SparkSession, path: str | list[str], names: list[str]) -> DataFrame:
    """The fields of CSV files as text, named by position, and each row's file name."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return spark.read.options(header=True, **CSV_OPTIONS).schema(schema).csv(path).select("*", F.col("_metadata.file_name").alias(FILE))


def read_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The column names that each CSV file states in its first line, by the file's path."""
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"))
    first = lines.groupBy("path").agg(F.min_by("value", "at").alias("header")).collect()
    return {row.path: next(csv.reader([row.header.removesuffix("\r").removeprefix("\ufeff")]), []) for row in first}


def present(field: str | Column, na_tokens: list[str] | None = None) -> Column:
    """The field, or NULL if it is a missing-value token."""
    column = F.col(field) if isinstance(field, str) else field
    return F.when(~column.isin(NA_TOKENS if na_tokens is None else na_tokens), column)


def typed(fields: DataFrame, schema: T.StructType, na_tokens: list[str] | None = None) -> DataFrame:
    """Text fields with the types of ``schema``; other columns stay as they are."""
    return fields.withColumns({f.name: present(f.name, na_tokens).cast(f.dataType) for f in schema.fields})


def scan_run_metadata(spark: SparkSession, path: str, schema=RUN_SCHEMA) -> DataFrame:
    """Read JSON run-metadata files (one document per file) with a declared schema,
    recording each row's source file."""
    return spark.read.schema(schema).option("multiLine", True).json(path) \
        .withColumn("source_file", F.col("_metadata.file_path"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
                fmt: str = "parquet") -> str:
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    return write_table(df, path, partition_by, mode="append")


def write_predictions(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write scores as parquet, csv (with header) or JSON lines; any other format fails."""
    if fmt not in PREDICTION_FORMATS:
        raise ValueError(f"unsupported prediction format {fmt!r}; use one of {PREDICTION_FORMATS}")
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def read_predictions(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def with_month(df: DataFrame, ts: str, name: str = "snapshot_month") -> DataFrame:
    return df.withColumn(name, F.date_format(C.col(ts), "yyyy-MM"))


def read_split(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One split of a table written partitioned by ``split`` (the filter prunes partitions)."""
    return spark.read.parquet(path).where(F.col("split") == name)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
