"""Reading city lists in CSV.

A list must contain the columns ``city``, ``lat`` and ``lng`` in any order;
other columns are kept.  A file that is not valid UTF-8 is read as Latin-1 as a
whole.  Files are read as bytes, each by one task, because both the encoding
and the line ends within quoted text can only be told from the whole file.  So
one scan serves any number of files; one file may hold up to 2 GB.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.schemas import LOCATIONS, REQUIRED_LOCATION_COLUMNS

LATIN_1 = "ISO-8859-1"
#: Records that a task hands on at once.
RECORDS = 10_000


def decoded(content: bytes) -> tuple[str, str]:
    """The text of a file and its encoding, 'utf-8' or 'latin-1'."""
    try:
        return content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "latin-1"


def _records(files: DataFrame) -> DataFrame:
    """(file, encoding, header, fields) for each record of CSV files, and one row without fields for each file."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text, encoding = decoded(content.as_py())
                lines = csv.reader(io.StringIO(text, newline=""))
                header = next(lines, [])
                fields: list[list[str | None] | None] = [None]
                for line in lines:
                    if line:
                        fields.append([x or None for x in line])
                    if len(fields) == RECORDS:
                        yield rows(file, encoding, header, fields)
                        fields = []
                yield rows(file, encoding, header, fields)

    def rows(file: str, encoding: str, header: list[str], fields: list[list[str | None] | None]) -> pa.RecordBatch:
        n = len(fields)
        columns = [pa.array([file] * n), pa.array([encoding] * n), pa.array([header] * n, pa.list_(pa.string())), pa.array(fields, pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["file", "encoding", "header", "fields"])

    return files.select("path", "content").mapInArrow(parse, "file string, encoding string, header array<string>, fields array<string>")


def import_city_lists(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records of all city lists under ``path``, and the files set aside.

    Records have the columns of the city list, then any others that some file
    has, as text, then ``encoding``.  Text is kept exactly, empty fields are
    null, and so are columns that a file lacks.  Files without ``city``,
    ``lat`` or ``lng`` are set aside with the columns ``missing``; a folder
    that does not exist is an error.  Files of no bytes are passed over.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    records = _records(files)
    headers = records.where("fields is null").select("file", "header", F.array_except(F.array(*map(F.lit, REQUIRED_LOCATION_COLUMNS)), "header").alias("missing"))
    # There are as many rows as different headers, not as files.
    found = {name for r in headers.where("size(missing) = 0").select("header").distinct().collect() for name in r.header}
    known = LOCATIONS.fieldNames()
    usable = records.where(F.col("fields").isNotNull() & F.forall(F.array(*map(F.lit, REQUIRED_LOCATION_COLUMNS)), lambda c: F.array_contains("header", c)))

    def value(name: str) -> Column:
        return F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)

    columns = [value(f.name).cast(f.dataType).alias(f.name) for f in LOCATIONS.fields if f.name in found or f.name in REQUIRED_LOCATION_COLUMNS]
    extra = [value(name).alias(name) for name in sorted(found - set(known))]
    return usable.select(*columns, *extra, "encoding"), headers.where("size(missing) > 0").select("file", "missing")


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """The city list at ``path``, a file or a folder; fails if a file lacks a required column."""
    records, aside = import_city_lists(spark, path)
    if broken := aside.first():
        raise ValueError(f"the CSV must contain the columns {', '.join(REQUIRED_LOCATION_COLUMNS)}; missing: {', '.join(broken.missing)}")
    return records.drop("encoding")
