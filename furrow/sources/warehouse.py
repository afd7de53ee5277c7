"""The Parquet warehouse: typed tables with append, versioned overwrite and day retention.

Layout of a table ``<root>/<name>``:

- ``_versions/``: append-only JSON rows naming the data folders; the newest is current.
- ``<version>/``: Parquet data, day-partitioned for the sensor and weather facts.
- ``_retention/``: append-only JSON rows ``keep_from``; days before the latest are expired.

Nothing is ever deleted in place. An overwrite writes a new version and switches to it;
retention expires whole days by a marker that readers turn into a partition filter, so an
expired day is never read again and a vacuum may remove its files later. Appends rely on
Spark's job commit: a failed write leaves no visible files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from furrow.schemas import NOT_NULL, PARTITIONS, PRIMARY_KEYS, READING_CLUSTER, conform, table_schema
from furrow.sources.versions import current_version, new_version, publish_version

# Rows per data file of a load, so big loads are written as many moderate files.
MAX_RECORDS_PER_FILE = 5_000_000


class NotNullViolation(ValueError):
    """Rows with NULL in a NOT NULL column were offered to a table."""


class Warehouse:
    """The star-schema tables below one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _current_version(self, name: str) -> str | None:
        return current_version(self.spark, self.location(name))

    def exists(self, name: str) -> bool:
        return self._current_version(name) is not None

    def _new_version(self, name: str) -> str:
        return new_version()

    def _publish(self, name: str, version: str) -> None:
        publish_version(self.spark, self.location(name), version)

    def create_if_absent(self, name: str) -> None:
        """Create the table with its declared schema when it does not exist yet."""
        if self.exists(name):
            return
        version = self._new_version(name)
        empty = self.spark.createDataFrame([], table_schema(name))
        target = f"{self.location(name)}/{version}"
        if name in PARTITIONS:
            # A file without rows, so that SQL users can read the table's schema before its first load.
            day = PARTITIONS[name][0]
            empty.drop(day).write.parquet(f"{target}/{day}=__HIVE_DEFAULT_PARTITION__")
        else:
            empty.write.parquet(target)
        self._publish(name, version)

    def live_sql(self, name: str) -> str:
        """A SELECT over the table that finds its current version, files and kept days whenever
        it runs. A view defined with it shows rows that any session appended in the meantime."""
        root = self.location(name)
        self.create_if_absent(name)
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table_schema(name))
        current = f"_metadata.file_path LIKE concat('%/{name}/', (SELECT max(version) FROM json.`{root}/_versions`), '/%')"
        if name not in PARTITIONS:
            return f"SELECT {columns} FROM parquet.`{root}/data-*` WHERE {current}"
        if not self._has_retention_marks(name):
            mark = self.spark.createDataFrame([(None,)], "keep_from date")
            mark.coalesce(1).write.option("ignoreNullFields", "false").mode("append").json(f"{root}/_retention")
        keep_from = f"(SELECT CAST(max(keep_from) AS DATE) FROM json.`{root}/_retention`)"
        kept = f"({keep_from} IS NULL OR CAST({PARTITIONS[name][0]} AS DATE) >= {keep_from})"
        return f"SELECT {columns} FROM parquet.`{root}/data-*` WHERE {current} AND {kept}"

    def _has_retention_marks(self, name: str) -> bool:
        try:
            return not self.spark.read.schema("keep_from date").json(f"{self.location(name)}/_retention").isEmpty()
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """The current rows; expired days are pruned by partition filter, not by a scan."""
        version = self._current_version(name)
        schema = table_schema(name)
        if version is None:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(f"{self.location(name)}/{version}")
        keep_from = self.keep_from(name)
        if keep_from is not None and name in PARTITIONS:
            df = df.where(F.col(PARTITIONS[name][0]) >= F.lit(keep_from).cast("date"))
        return df

    def read_days(self, name: str, first: str, last: str) -> DataFrame:
        """Rows of a day-partitioned table from ``first`` to ``last`` (dates, both included)."""
        day = PARTITIONS[name][0]
        return self.read(name).where(F.col(day).between(F.lit(first).cast("date"), F.lit(last).cast("date")))

    def check_not_null(self, name: str, df: DataFrame) -> None:
        cols = NOT_NULL.get(name, ())
        if not cols:
            return
        bad = df.where(F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull())
        if bad.limit(1).count():
            raise NotNullViolation(f"{name}: NULL in a NOT NULL column among {cols}")

    def _shape(self, name: str, df: DataFrame) -> DataFrame:
        if name in PARTITIONS:
            day, ts = PARTITIONS[name]
            df = df.withColumn(day, F.to_date(ts))
        return conform(df, table_schema(name))

    def _writer(self, name: str, df: DataFrame):
        if name in PARTITIONS:
            day = PARTITIONS[name][0]
            order = [day, *READING_CLUSTER] if name == "fact_sensor_readings" else [day]
            # One shuffle lays rows out by day and keeps each day's rows sorted by the
            # cluster keys, so Parquet row-group statistics can skip whole groups. The id
            # lets several tasks share a busy day, region and crop.
            df = df.repartitionByRange(*order, PRIMARY_KEYS[name]).sortWithinPartitions(*order)
            return df.write.partitionBy(day).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        return df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows conformed to the table schema; NOT NULL columns are checked first."""
        self.create_if_absent(name)
        shaped = self._shape(name, df)
        self.check_not_null(name, shaped)
        version = self._current_version(name)
        self._writer(name, shaped).mode("append").parquet(f"{self.location(name)}/{version}")

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the table's rows: write a new version, then make it current."""
        shaped = self._shape(name, df)
        self.check_not_null(name, shaped)
        version = self._new_version(name)
        self._writer(name, shaped).mode("append").parquet(f"{self.location(name)}/{version}")
        self._publish(name, version)

    def write_report(self, name: str, rows: DataFrame) -> None:
        """Keep what a load has to say beside the tables; a newer report replaces it for readers."""
        folder = f"{self.root}/reports/{name}"
        version = new_version()
        rows.write.parquet(f"{folder}/{version}")
        publish_version(self.spark, folder, version)

    def read_report(self, name: str) -> DataFrame:
        folder = f"{self.root}/reports/{name}"
        return self.spark.read.parquet(f"{folder}/{current_version(self.spark, folder)}")

    def next_id(self, name: str, id_col: str) -> int:
        """Greatest id plus one; 1 for an absent or empty table. Read errors propagate."""
        if not self.exists(name):
            return 1
        top = self.read(name).agg(F.max(id_col)).first()[0]
        return 1 if top is None else int(top) + 1

    def row_count(self, name: str) -> int:
        return self.read(name).count()

    def keep_from(self, name: str) -> dt.date | None:
        try:
            marks = self.spark.read.schema("keep_from date").json(f"{self.location(name)}/_retention")
        except AnalysisException:
            return None
        return marks.agg(F.max("keep_from")).first()[0]

    def expire_days_before(self, name: str, keep_from: dt.date) -> None:
        """Expire every day before ``keep_from``; days are never brought back."""
        current = self.keep_from(name)
        if current is not None and current >= keep_from:
            return
        mark = self.spark.createDataFrame([(keep_from,)], "keep_from date")
        mark.coalesce(1).write.mode("append").json(f"{self.location(name)}/_retention")
