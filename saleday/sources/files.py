"""CSV and JSON file exchange with users and other systems, and streaming from landing folders."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from saleday.sources.schemas import SCHEMAS

# RFC 4180 quoting for spreadsheet compatibility. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}

# Corrupt record column: holds the raw text of a line that does not match the schema.
UNPARSED_COLUMN = "unparsed_line"


def write_csv(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write CSV files to a new folder, with nulls as empty fields and empty strings as ""."""
    writer = rows.write.options(**_CSV_OPTIONS)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def read_csv(
    spark: SparkSession, paths: list[str], schema: str, base_path: str | None = None
) -> DataFrame:
    """Read files written by `write_csv`; `base_path` is the root of partitioned `paths`."""
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    options = {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **options)
    return (reader.option("basePath", base_path) if base_path else reader).csv(paths)


def write_json(rows: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Write JSON Lines to a new folder, preserving the microseconds that Spark would truncate.

    Every line repeats the column names, so `compressed` (gzip) files are several times smaller.
    Gzip is not splittable, so compressed output caps the number of records per file.
    """
    writer = rows.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    (writer.options(**_GZIP_OPTIONS) if compressed else writer).json(path)


def read_landing_stream(
    spark: SparkSession,
    table_name: str,
    landing_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream an input table from a landing folder using its declared schema.

    JSON Lines input, plain or gzipped, gets the extra column `UNPARSED_COLUMN`.
    """
    reader = spark.readStream.format(file_format).option(
        "maxFilesPerTrigger", files_per_batch
    )
    schema = SCHEMAS[table_name]
    if file_format == "json":
        schema += f", {UNPARSED_COLUMN} string"
        reader = reader.option("columnNameOfCorruptRecord", UNPARSED_COLUMN)
    # Keep late files: by default Spark skips those more than a week older than the newest file.
    return reader.schema(schema).option("maxFileAge", "36500d").load(str(landing_dir))
