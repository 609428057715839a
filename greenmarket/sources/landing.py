"""Comma-separated landing files of the raw inputs.

Files have one header line whose names differ from the columns, so fields
are bound by position.  Double quotes enclose fields that hold a comma, a
quote (doubled inside), a line break or significant edge spaces; spaces
outside quotes are removed.  ``NULL``, ``null``, ``N/A`` and the empty field mean NULL.

Every field is read as text first and then cast; a number that does not
parse fails the scan with an error naming the column, whatever the
session's ANSI setting.  ``FAILFAST`` fails it on a line with the wrong
number of fields.

A quoted field can span lines.  Files are therefore looked through first: those
in which every line is a whole record are split between tasks, however large
they are, and only a file with a record over several lines is read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from greenmarket.functions.flags import NULL_TOKENS, null_tokens
from greenmarket.sources.schemas import RAW_SALES


# A line that, read from its start as a record, ends inside a quoted field.
_OPEN_QUOTE = r'^(?:\s*+(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+),)*+\s*+"[^"]*+(?:""[^"]*+)*+\z'
# A carriage return that ends no line, or a line of spaces only: readers of single lines see these differently.
_UNEVEN = r"\r(?!\z)|^[^\S\r]+\r?\z"


def csv_options(whole_files: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "mode": "FAILFAST",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
        "enforceSchema": "true",
        "multiLine": str(whole_files).lower(),
    }


def files_to_read_whole(spark: SparkSession, path: str) -> list[str]:
    """Landing files that cannot be cut at their line breaks, found in one pass over their lines."""
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"))
    text = F.col("value")
    return [r.file for r in lines.where((text.contains('"') & text.rlike(_OPEN_QUOTE)) | text.rlike(_UNEVEN)).select("file").distinct().collect()]


def scan_csv(spark: SparkSession, path: str, schema: StructType = RAW_SALES,
             tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read landing files at ``path`` into ``schema`` (bound by position).

    Runs one job at once, to see which files can be split.
    """
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    whole, file = files_to_read_whole(spark, path), F.col("_metadata.file_path")
    text = spark.read.schema(as_text).options(**csv_options(whole_files=False)).csv(path)
    if whole:
        in_one = spark.read.schema(as_text).options(**csv_options()).csv(path)
        text = text.where(~file.isin(whole)).unionByName(in_one.where(file.isin(whole)))
    return text.select(*[_typed(f, tokens).alias(f.name) for f in schema.fields])


def _typed(field: StructField, tokens: tuple[str, ...]):
    value = null_tokens(field.name, tokens)
    if isinstance(field.dataType, StringType):
        return value
    parsed = value.try_cast(field.dataType)
    bad = value.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"malformed {field.name} in landing file: "), value)
    return F.when(bad, F.raise_error(message)).otherwise(parsed)


def scan_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sales lines from landing files, with the raw sales schema."""
    return scan_csv(spark, path, RAW_SALES)
