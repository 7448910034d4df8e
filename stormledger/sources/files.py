"""CSV and JSON Lines sinks and sources for the pipeline's layers.

CSV keeps text exactly: white space is not trimmed on write, quotes are
escaped by doubling, timestamps carry microseconds, and on read columns are
bound by header name, not by position.  CSV layers are compressed, since their
text is many times larger than the tables it comes from.  A layer's writer
replaces what an earlier run left in its folder, so a stage can run every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormledger.schemas import BRONZE, RAW_RESPONSE, SILVER

CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# A compressed file is read by one task, so files are cut after so many rows.
CSV_FILE_ROWS = 2_000_000
# A null marker that no text contains, so that only unquoted empty fields
# (which the parser itself reports as missing) read as null.
NEVER_TEXT = "\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes gzip-compressed CSV files with a header each."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS, compression="gzip", maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def csv_header(spark: SparkSession, path: str, encoding: str = "UTF-8") -> list[str]:
    """Column names from the header line (reads only the first line)."""
    return spark.read.option("header", "true").option("encoding", encoding).csv(path).columns


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    encoding: str = "UTF-8",
    multiline: bool = False,
    required: list[str] | None = None,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Reads a headed CSV binding columns by header name.

    Known columns get their type from ``schema``; extra columns are kept as
    text after the known ones.  Fails when a ``required`` column is missing.
    An unquoted empty field is null; a quoted empty field (``""``) is null
    too unless ``keep_empty_text``, which keeps it as empty text.
    """
    header = csv_header(spark, path, encoding)
    if required and not set(required).issubset(header):
        missing = [c for c in required if c not in header]
        raise ValueError(f"the CSV must contain the columns {', '.join(required)}; missing: {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema.fields}
    file_schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    df = (
        spark.read.schema(file_schema)
        .options(**CSV_READ_OPTIONS)
        .option("encoding", encoding)
        .option("multiLine", str(multiline).lower())
        .option("nullValue", NEVER_TEXT if keep_empty_text else "")
        .csv(path)
    )
    known = [f.name for f in schema.fields if f.name in header]
    extra = [c for c in header if c not in types]
    return df.select(*known, *extra)


def write_silver_csv(silver: DataFrame, path: str) -> None:
    write_csv(silver.select(*[f.name for f in SILVER.fields]), path)


def read_silver_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_by_name(spark, path, SILVER, keep_empty_text=True)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# ------------------------------------------------------------------ Bronze

BRONZE_LINE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("admin_name", T.StringType()),
        T.StructField("extracted_at", T.StringType()),
        T.StructField("n_days", T.IntegerType()),
        T.StructField("raw_response", T.StringType()),
    ]
)


def bronze_lines(records: DataFrame) -> DataFrame:
    """Bronze records in their stored shape: fetch time as ISO text with
    microseconds and the payload text untouched."""
    return records.select(
        "response_id",
        "city",
        "lat",
        "lng",
        "admin_name",
        F.date_format("extracted_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("extracted_at"),
        "n_days",
        "raw_response",
    )


def write_bronze(records: DataFrame, path: str) -> None:
    """Bronze as UTF-8 JSON Lines (splittable), accents written as is."""
    bronze_lines(records).write.mode("overwrite").option("encoding", "UTF-8").json(path)


def read_bronze(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Bronze with ``raw_response`` parsed into the daily arrays (as text).

    Accepts JSON Lines with the payload as text or as a nested object, and
    (``multiline=True``) one JSON array of records.  A missing path fails.
    """
    raw = spark.read.schema(BRONZE_LINE).option("multiLine", str(multiline).lower()).json(path)
    return raw.select(
        "city",
        "lat",
        "lng",
        "admin_name",
        F.from_json("raw_response", RAW_RESPONSE).alias("raw_response"),
        "extracted_at",
    ).select(*[f.name for f in BRONZE.fields])
