"""The warehouse: typed Parquet tables, read as a given snapshot plus rows appended since.

A warehouse has an optional read-only snapshot folder (tables named ``wh_*``) and a writable root
where each logical table keeps the rows this library appends, one folder per table. Reading a
table returns both, so loads never rewrite existing rows and never copy the snapshot. A job that changes
rows writes a new version of the whole table, which then stands for both. The daily
aggregate is replaced a day at a time; it is adopted into the root (it is small and of fixed
size per day) the first time a day is replaced, and from then on lives there only.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLES
from ..session import path_exists

AGGREGATE = "agg_daily_sales"


def conform_to(df: DataFrame, name: str) -> DataFrame:
    """Cast and order columns to a warehouse table's schema (missing columns become null)."""
    schema = TABLES[name][0]
    cols = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


class Warehouse:
    """Read and append warehouse tables over a snapshot folder and a writable root."""

    def __init__(self, spark: SparkSession, snapshot_dir: str | None = None, root: str | None = None):
        self.spark = spark
        self.snapshot_dir = snapshot_dir.rstrip("/") if snapshot_dir else None
        self.root = root.rstrip("/") if root else None
        self._own: dict[str, str] = {}

    # -- reading ---------------------------------------------------------------------------
    def _read(self, path: str, name: str) -> DataFrame | None:
        schema = TABLES[name][0]
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def snapshot(self, name: str) -> DataFrame | None:
        """The part of a table that the snapshot folder holds: None if it has none or the table was replaced."""
        return None if self.replaced(name) else self.given(name)

    def given(self, name: str) -> DataFrame | None:
        """The table as given in the snapshot folder, or None."""
        file_name = TABLES[name][2]
        if not self.snapshot_dir or not file_name:
            return None
        return self._read(f"{self.snapshot_dir}/{file_name}.parquet", name)

    def appended(self, name: str) -> DataFrame | None:
        """Rows written under the root for this table, or None when nothing was written."""
        if not self.root:
            return None
        return self._read(self.path(name), name)

    def _versions(self, name: str) -> dict[int, bool]:
        """Versions of a table that ``replace`` began to write, and whether each is whole."""
        if not self.root:
            return {}
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        numbers = [int(n.rpartition(".v")[2]) for n in names if re.fullmatch(re.escape(name) + r"\.v\d+", n)]
        return {k: fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}.v{k}/_SUCCESS")) for k in numbers}

    def replaced(self, name: str) -> bool:
        """Whether the root holds all rows of a table, instead of rows added to the snapshot."""
        return any(self._versions(name).values())

    def _adopted(self, name: str) -> bool:
        """Whether the root holds the aggregate: its folder counts once a whole write has ended there."""
        return name == AGGREGATE and bool(self.root) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")

    def table(self, name: str) -> DataFrame:
        """The current rows of a logical table (snapshot plus appended rows)."""
        parts = []
        if not self._adopted(name):
            base = self.snapshot(name)
            if base is not None:
                parts.append(base)
        extra = self.appended(name) if name != AGGREGATE or self._adopted(name) else None
        if extra is not None:
            parts.append(extra)
        if not parts:
            # The filter tells the planner that there are no rows, so it drops the joins with them.
            return self.spark.createDataFrame([], TABLES[name][0]).where("false")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writing ---------------------------------------------------------------------------
    def path(self, name: str) -> str:
        """Where a table's rows are written: its own folder, or that of its latest whole version."""
        if not self.root:
            raise ValueError("this warehouse has no writable root")
        whole = [k for k, done in self._versions(name).items() if done]
        return f"{self.root}/{name}.v{max(whole)}" if whole else f"{self.root}/{name}"

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table.

        Partitioned tables are rebalanced on the partition column first, so each partition value
        gets few files and a hot value is split across tasks rather than written by one.
        """
        self._write(name, df, self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Write all rows of a table anew; readers change over to them once the last one is written.

        ``df`` may read the table itself. A version that this object wrote is deleted when the next one is whole; others stay.
        """
        versions = self._versions(name)
        path = f"{self.root}/{name}.v{max(versions, default=0) + 1}"
        self._write(name, df, path)
        if (old := self._own.get(name)) is not None:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._own[name] = path

    def _write(self, name: str, df: DataFrame, path: str) -> None:
        part = TABLES[name][1]
        rows = conform_to(df, name)
        writer_df = rows.hint("rebalance", part) if part else rows
        writer = writer_df.write.mode("append")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(path)

    def ensure_aggregate(self) -> str:
        """Register the daily aggregate as a partitioned table at the root, adopting the snapshot.

        Returns the catalog name of the table, so that a day can be replaced with a static
        ``INSERT OVERWRITE ... PARTITION`` that removes the day's old rows even when the new
        computation is empty.
        """
        location = self.path(AGGREGATE)
        adopted = self._adopted(AGGREGATE)
        table_name = f"orderlake_agg_{zlib.crc32(location.encode('utf-8'))}"
        schema = TABLES[AGGREGATE][0]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({cols}) USING parquet "
                       f"PARTITIONED BY (sale_date) LOCATION '{location}'")
        if not adopted:
            # Overwriting makes up for a copy that was broken off.
            base = self.snapshot(AGGREGATE)
            base = self.spark.createDataFrame([], schema) if base is None else conform_to(base, AGGREGATE)
            base.select(*[c for c in schema.fieldNames() if c != "sale_date"], "sale_date").write.insertInto(
                table_name, overwrite=True)
        if path_exists(self.spark, location):
            self.spark.sql(f"ALTER TABLE {table_name} RECOVER PARTITIONS")
        return table_name


def create_tables(spark: SparkSession, root: str, prefix: str = "") -> dict[str, str]:
    """Register every warehouse table as a Parquet catalog table over ``root/<name>`` if absent.

    The fact is partitioned by ``order_date`` and the aggregate by ``sale_date``; existing files
    are kept. Returns the catalog name of each table.
    """
    names = {}
    for name, (schema, part, _) in TABLES.items():
        table = f"{prefix}{name}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f" PARTITIONED BY ({part})" if part else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{partitioned} "
                  f"LOCATION '{root.rstrip('/')}/{name}'")
        if part and path_exists(spark, f"{root.rstrip('/')}/{name}"):
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        names[name] = table
    return names


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int = 64) -> DataFrame:
    """Read a warehouse table kept in a relational database, split into parallel range reads on a
    numeric column (for example the surrogate key). Needs the database's JDBC driver."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()
