"""Trip sources: monthly parquet files, CSV text exports, and their schema check.

Raw rows keep their raw column names here; renaming to stored names happens
after cleaning, because duplicates are judged on the columns as they arrive.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.constants import (
    OPTIONAL_RAW_COLUMNS,
    RAW_TYPES,
    REQUIRED_RAW_COLUMNS,
    TEXT_NA_TOKENS,
)


#: Files whose schemas are read at the same time.
SCHEMAS_AT_ONCE = 16


class MissingRawColumns(ValueError):
    """A trip source lacks a column the cleaning rules need."""


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read trip parquet files (a file, folder or glob) with their raw schema."""
    return spark.read.parquet(path)


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files that a path pattern matches, in name order (answered by the file system, not by reading)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(found.getPath().toString() for found in fs.globStatus(jvm_path) or [])


def with_file_name(raw: DataFrame) -> DataFrame:
    """Rows with the name of the file they come from as `source_file`, unless the file says it itself."""
    return raw if "source_file" in raw.columns else raw.select("*", F.col("_metadata.file_name").alias("source_file"))


def stacked(reader: DataFrameReader, paths: list[str], to_raw_types: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Files whose columns or types differ, stacked by column name; columns that a file lacks are null.

    Files with the same schema are read by one scan. Spark learns a schema in a short job for each file; many of these
    run at once.
    """
    alike: dict[str, list[str]] = {}
    with ThreadPool(SCHEMAS_AT_ONCE) as pool:
        schemas = pool.map(lambda path: reader.load(path).schema.json(), paths, chunksize=1)
    for path, schema in zip(paths, schemas):
        alike.setdefault(schema, []).append(path)
    frames = [to_raw_types(with_file_name(reader.load(group))) for group in alike.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Reader of CSV files with a header line, every field as text just as written."""
    return spark.read.format("csv").options(
        header=True, inferSchema=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"'
    )


def read_trip_source(spark: SparkSession, folder: str, parquet_glob: str = "*.parquet", csv_glob: str = "*.csv") -> DataFrame:
    """The monthly trip files of a folder: the parquet files, or the CSV files only when there is no parquet.

    A file that lacks a column the cleaning rules need refuses the whole folder.
    """
    parquet = matching_files(spark, os.path.join(folder, parquet_glob))
    if parquet:
        return stacked(spark.read.format("parquet"), parquet, lambda raw: conform_raw_types(checked(raw)))
    text = matching_files(spark, os.path.join(folder, csv_glob))
    if not text:
        raise FileNotFoundError(f"no trip files in {folder}")
    return stacked(csv_reader(spark), text, lambda raw: parse_trip_text(checked(raw)))


def read_trip_files_by_month(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Monthly parquet files whose column types drift (int one month, double the next), cast to the raw types."""
    return stacked(spark.read.format("parquet"), paths, conform_raw_types)


def conform_raw_types(raw: DataFrame) -> DataFrame:
    """Cast the known raw columns to the types the rules expect; others stay as read."""
    out = []
    for field in raw.schema.fields:
        want = RAW_TYPES.get(field.name)
        if want is not None and field.dataType != want:
            out.append(F.col(field.name).try_cast(want).alias(field.name))
        else:
            out.append(F.col(field.name))
    return raw.select(*out)


def check_required_columns(raw: DataFrame) -> None:
    """Refuse an ingest whose source lacks a required raw column."""
    missing = [c for c in REQUIRED_RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise MissingRawColumns(f"trip source lacks required columns: {', '.join(missing)}")


def checked(raw: DataFrame) -> DataFrame:
    check_required_columns(raw)
    return raw


def schema_report(raw: DataFrame, source: str, spark: SparkSession) -> DataFrame:
    """One row per expected or present column: present, missing or extra, and the type as read."""
    present = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    rows = []
    for name in REQUIRED_RAW_COLUMNS + OPTIONAL_RAW_COLUMNS:
        needed = "required" if name in REQUIRED_RAW_COLUMNS else "optional"
        rows.append(
            (source, name, "present" if name in present else "missing", needed, present.get(name))
        )
    expected = set(REQUIRED_RAW_COLUMNS + OPTIONAL_RAW_COLUMNS)
    for name, type_name in present.items():
        if name not in expected:
            rows.append((source, name, "extra", None, type_name))
    schema = "source string, column_name string, status string, needed string, spark_type string"
    return spark.createDataFrame(rows, schema)


# Timestamp text accepted from CSV exports: date, space or T, time, optional fraction.
TEXT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def text_value(c: Column) -> Column:
    """Trimmed text with the export's missing-value tokens as null."""
    t = F.trim(c)
    return F.when(~t.isin(*TEXT_NA_TOKENS), t)


def parse_text_timestamp(c: Column) -> Column:
    """A timestamp parses only as YYYY-MM-DD[ T]HH:MM:SS[.f] on a real calendar date."""
    t = text_value(c)
    return F.when(t.rlike(TEXT_TIMESTAMP_PATTERN), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def parse_text_double(c: Column) -> Column:
    return text_value(c).try_cast("double")


def parse_text_code(c: Column, data_type: T.DataType) -> Column:
    """Integer code from text, so that '2' and '2.0' both read as 2; fractions are unparseable."""
    d = parse_text_double(c)
    return F.when(d == F.floor(d), d.try_cast(data_type))


def parse_trip_text(text: DataFrame) -> DataFrame:
    """Turn an all-string CSV export into raw trip rows with raw types.

    Numbers and timestamps are trimmed before parsing; other text is kept as is
    (only the missing-value tokens become null). Columns the export lacks stay absent.
    """
    out = []
    for name in text.columns:
        c = F.col(name)
        want = RAW_TYPES.get(name)
        if want is None or isinstance(want, T.StringType):
            if name == "source_file":
                out.append(c.alias(name))
            else:
                out.append(F.when(~F.trim(c).isin(*TEXT_NA_TOKENS), c).alias(name))
        elif isinstance(want, T.TimestampNTZType):
            out.append(parse_text_timestamp(c).alias(name))
        elif isinstance(want, (T.IntegerType, T.LongType)):
            out.append(parse_text_code(c, want).alias(name))
        else:
            out.append(parse_text_double(c).alias(name))
    return text.select(*out)


def timestamp_text_quality(text: DataFrame) -> DataFrame:
    """Per file and timestamp column: values that are null/empty, that parse, and the rest."""
    cols = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
    stacked = text.select(
        "source_file",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        ).alias("v"),
    ).select("source_file", "v.column_name", "v.value")
    blank = F.col("value").isNull() | (F.trim(F.col("value")) == "")
    parsed = parse_text_timestamp(F.col("value")).isNotNull()
    return stacked.groupBy("source_file", "column_name").agg(
        F.sum(F.when(blank, 1).otherwise(0)).cast("long").alias("null_values"),
        F.sum(F.when(~blank & parsed, 1).otherwise(0)).cast("long").alias("parsed"),
        F.sum(F.when(~blank & ~parsed, 1).otherwise(0)).cast("long").alias("unparseable"),
    )
