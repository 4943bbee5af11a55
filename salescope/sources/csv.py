"""The CSV report sink.

Reports are written as UTF-8 CSV with one header line, comma separators and CR LF line ends.
A field holding a comma, quote or line break is quoted with inner quotes doubled, null is an
empty field, and leading or trailing spaces are kept. Reading back with the report's schema
gives the same rows (decimals may print trailing zeros).

An empty string is written quoted (``""``) and a null as an empty field, so the two stay distinct
when read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options shared by the writer and the reader for the dialect above.
_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = _COMMON | {"nullValue": "", "emptyValue": '""', "lineSep": "\r\n"}
# The reader maps an unquoted empty field to this marker text, which then reads as null, while a
# quoted empty field stays the empty string.
READ_OPTIONS = _COMMON | {"nullValue": "\\u0000", "emptyValue": "", "multiLine": "true"}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as a CSV report to ``folder``, replacing what is there.

    A sorted report is range-partitioned by its sort, so its part files, read in name order, keep
    the report's row order without funnelling the rows through one task.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The CSV report in ``folder`` read back with ``schema``."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(folder)
