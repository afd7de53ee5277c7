"""CSV files: lenient raw scans and a lossless sink for cleaned tables.

Raw files come from spreadsheets: every field is read as text, the usual missing-value
tokens become NULL, and the columns are then cast by name to a declared schema. The sink
writes RFC 4180 CSV (quotes doubled, fields with separators, quotes or line breaks quoted,
white space kept) so that a cleaned table survives a round trip row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from furrow.schemas import conform
from furrow.sources.versions import current_version, new_version, publish_version

# Text that pandas' CSV reader treats as missing by default; raw survey files use them.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_SINK_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# The parser hands an unquoted empty field over as this marker, which the reader turns into
# NULL; a quoted empty field stays the empty string.
_NULL_MARK = "\u0000"
_READ_OPTIONS = {**_SINK_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "nullValue": _NULL_MARK, "emptyValue": ""}


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, na_tokens=NA_TOKENS) -> DataFrame:
    """Read a headed CSV file, or a folder of them, as text, turn NA tokens into NULL, quoted or
    not, then cast by header name.

    Quoted fields may hold line breaks, so a file can't be split: large data should come as
    several files, which are read side by side.
    """
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    cleaned = raw.select(*[F.when(~F.col(f"`{c}`").isin(*na_tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns])
    return conform(cleaned, schema) if schema is not None else cleaned


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as one headed CSV data set replacing the folder's current one.

    The data goes to a new version sub-folder that is then made current; returns its path.
    """
    spark = df.sparkSession
    version = new_version()
    target = f"{folder.rstrip('/')}/{version}"
    df.write.options(**_SINK_OPTIONS).mode("append").csv(target)
    publish_version(spark, folder.rstrip("/"), version)
    return target


def read_csv_back(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The folder's current CSV data set, read by header name with the given types.

    An empty unquoted field is NULL; a quoted empty field is the empty string.
    """
    version = current_version(spark, folder.rstrip("/"))
    if version is None:
        raise FileNotFoundError(f"no CSV data set in {folder}")
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header = spark.read.options(**_READ_OPTIONS).csv(f"{folder.rstrip('/')}/{version}").columns
    typed = StructType([StructField(n, StringType(), True) for n in header])
    raw = spark.read.options(**_READ_OPTIONS).schema(typed).csv(f"{folder.rstrip('/')}/{version}")
    return conform(raw, target)
