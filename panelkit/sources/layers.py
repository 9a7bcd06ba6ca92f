"""The layers of one deployment, kept as ordinary catalog tables of one database.

Any program can open ``<database>.landed``, ``.silver``, ``.gold_metrics`` and ``.gold_latest`` by
name, and insert rows into ``landed`` with a plain ``INSERT INTO``.

* ``landed`` is partitioned by load time, so one load is written, read or taken back by its partition.
* ``silver`` is partitioned by a group of series, so a merge rewrites only the groups a load touches.
  That column comes last, after the twelve columns of an observation.
* ``gold_metrics`` and ``gold_latest`` have one row per economy and year at most and are replaced whole.

Small tables keep what jobs need to resume: ``landed_runs`` (the fetch runs of each load),
``silver_loads`` (the loads that silver holds, with their rows), ``history`` and ``refreshes``.

Spark swaps the files of a Parquet table partition by partition, not all at once. A job stopped while
it does so is simply run again; for readers that must never see a half-written table, keep the
database in a table format with transactions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from panelkit.model import GOLD_SCHEMA, LANDED_COLUMNS, LANDED_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from panelkit.session import new_work_dir

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

# How many groups silver's series are dealt over. A lasting table keeps the number it began with.
SERIES_GROUPS = 64

LOADS_SCHEMA = StructType().add("ingestion_ts", TimestampType()).add("row_count", LongType())
REFRESH_COUNTS = ("landed_rows", "bronze_rows", "silver_rows", "gold_metrics_rows", "gold_latest_rows")

# Schema and partition column of each table.
TABLES: dict[str, tuple[StructType, str | None]] = {
    "landed": (LANDED_SCHEMA, "ingestion_ts"),
    "silver": (StructType([*SILVER_SCHEMA.fields]).add("series_group", IntegerType()), "series_group"),
    "gold_metrics": (GOLD_SCHEMA, None),
    "gold_latest": (GOLD_SCHEMA, None),
    "landed_runs": (StructType().add("run_id", LongType()).add("ingestion_ts", TimestampType()), "ingestion_ts"),
    "silver_loads": (LOADS_SCHEMA, None),
    "history": (StructType().add("row_count", LongType()), None),
    "refreshes": (StructType([StructField("refresh_ts", TimestampType()), *(StructField(c, LongType()) for c in REFRESH_COUNTS)]), None),
}


class RefreshRunning(RuntimeError):
    """Another session is refreshing the same tables."""


def series_group() -> Column:
    """The group of silver that a row's series belongs to."""
    return F.pmod(F.xxhash64("indicator_id"), F.lit(SERIES_GROUPS)).cast("int")


def at_load(load_ts: dt.datetime) -> Column:
    """Rows of the load at ``load_ts``."""
    return F.col("ingestion_ts").eqNullSafe(F.lit(load_ts))


class Layers:
    """The tables of ``database``, created where absent.

    ``root`` is the folder for their files; without it they lie where the catalog keeps the database.
    A session whose catalog forgets tables when it ends opens them again with the same ``root``.
    Without a ``database``, a new one is made for this object alone.
    """

    def __init__(self, spark: SparkSession, database: str | None = None, root: str | None = None):
        self.spark = spark
        if database is None:
            database = f"panelkit_{uuid.uuid4().hex[:12]}"
            root = root or new_work_dir(spark, database)
        self.database, self.root = database, root
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for layer, (schema, part) in TABLES.items():
            self.create(layer, schema, part)

    def name(self, layer: str) -> str:
        return f"{self.database}.{layer}"

    def create(self, layer: str, schema: StructType, part: str | None = None) -> None:
        """Create a table if it is absent, partitioned by its last column or columns ``part``."""
        if self.spark.catalog.tableExists(self.name(layer)):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parted = f"PARTITIONED BY ({part})" if part else ""
        location = f"LOCATION '{self.root}/{layer}'" if self.root else ""
        # Load times in folder names are UTC, whatever the session's time zone.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(layer)} ({columns}) "
            f"USING parquet OPTIONS (timeZone 'UTC') {parted} {location}"
        )
        if part and self.root:  # the folder, made here if absent, may hold partitions that the catalog has forgotten
            nothing = self.spark.createDataFrame([], schema)
            nothing.write.partitionBy(*part.split(", ")).mode("append").parquet(f"{self.root}/{layer}")
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(layer)}")

    def read(self, layer: str) -> DataFrame:
        return self.spark.table(self.name(layer))

    def silver(self) -> DataFrame:
        """Silver without its partition column."""
        return self.read("silver").select(*SILVER_COLUMNS)

    # -- writing ----------------------------------------------------------------------
    def _insert(self, layer: str, df: DataFrame, mode: str) -> None:
        """Overwrite the whole table (``static``) or only the partitions that ``df`` has rows for
        (``dynamic``). The write follows the settings of ``df``'s own session, which for a stream's batch
        is not that of these tables."""
        conf = df.sparkSession.conf
        before = conf.get(OVERWRITE_MODE)
        conf.set(OVERWRITE_MODE, mode)
        try:
            df.write.insertInto(self.name(layer), overwrite=True)
        finally:
            conf.set(OVERWRITE_MODE, before)

    def _grouped(self, layer: str, df: DataFrame) -> DataFrame:
        """``df`` with the table's columns. Silver's rows are gathered by group and landed rows by load,
        large ones split: else every task would write a small file for each partition."""
        if layer == "silver":
            df = df.select(*SILVER_COLUMNS, series_group().alias("series_group")).hint("rebalance", "series_group")
        elif layer == "landed":
            df = df.hint("rebalance", "ingestion_ts")
        return df.select(*TABLES[layer][0].names) if layer in TABLES else df

    def replace(self, layer: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the whole content of ``layer`` and return it read back."""
        if layer not in TABLES:
            self.create(layer, df.schema)
        self._insert(layer, self._grouped(layer, df), "static")
        return self.silver() if layer == "silver" else self.read(layer)

    def replace_partitions(self, layer: str, df: DataFrame) -> None:
        """Replace only the partitions of ``layer`` that ``df`` has rows for."""
        self._insert(layer, self._grouped(layer, df), "dynamic")

    def append(self, layer: str, df: DataFrame) -> None:
        self._grouped(layer, df).write.insertInto(self.name(layer))

    # -- the landed table -------------------------------------------------------------
    def begin_with(self, history: DataFrame) -> None:
        """Fill the landed table with ``history``, once in the life of the tables."""
        if self.read("history").isEmpty():
            rows = self.replace("landed", history).count()
            self.replace("history", self.spark.createDataFrame([(rows,)], "row_count bigint"))

    def load(self, load_ts: dt.datetime) -> DataFrame:
        """The landed rows of the load at ``load_ts``."""
        return self.read("landed").where(at_load(load_ts)).select(*LANDED_COLUMNS)

    def has_load(self, load_ts: dt.datetime) -> bool:
        """Whether fetch runs have landed at ``load_ts``."""
        noted = self.read("landed_runs").where(at_load(load_ts))
        return not noted.isEmpty() and not self.load(load_ts).isEmpty()

    def land(self, rows: DataFrame, load_ts: dt.datetime, runs: DataFrame) -> None:
        """Append one load of the fetch runs ``runs``, once per load time.

        The runs are noted first. A landing that was stopped finds them there and writes the load's
        partition anew, so nothing lands twice. A time that other rows have is refused."""
        if self.has_load(load_ts):
            return
        if not self.load(load_ts).isEmpty():
            raise ValueError(f"the landed table already has rows of {load_ts} from elsewhere")
        self.replace_partitions("landed_runs", runs.select("run_id", F.lit(load_ts).alias("ingestion_ts")))
        self.replace_partitions("landed", rows)

    def take_out(self, load_ts: dt.datetime) -> None:
        """Move the load at ``load_ts`` from the landed table to ``undone``, and forget its runs."""
        self.create("undone", LANDED_SCHEMA, "ingestion_ts")
        self.replace_partitions("undone", self.load(load_ts))
        utc = load_ts.astimezone(dt.timezone.utc) if load_ts.tzinfo else load_ts
        text = f"{utc:%Y-%m-%d %H:%M:%S}" + f".{utc.microsecond:06d}".rstrip("0").rstrip(".")
        before = self.spark.conf.get(OVERWRITE_MODE)
        self.spark.conf.set(OVERWRITE_MODE, "static")
        try:
            for layer in ("landed", "landed_runs"):
                kept = ", ".join(f"NULL AS {c}" for c in TABLES[layer][0].names[:-1])
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name(layer)} PARTITION (ingestion_ts = '{text}') SELECT {kept} WHERE false"
                )
        finally:
            self.spark.conf.set(OVERWRITE_MODE, before)

    # -- one refresh at a time --------------------------------------------------------
    @contextmanager
    def exclusive(self, take_over: bool = False) -> Iterator[None]:
        """Hold the tables for one refresh; RefreshRunning if another one holds them.

        The mark is a view, which the catalog creates only once. A session that was killed leaves it
        behind: ``take_over`` passes it by, once that session is known to be gone. Sessions exclude
        each other as far as they share a catalog."""
        mark = self.name("refresh_running")
        create = "CREATE OR REPLACE VIEW" if take_over else "CREATE VIEW"
        try:
            self.spark.sql(f"{create} {mark} AS SELECT '{uuid.uuid4().hex}' AS refresh")
        except AnalysisException as exc:
            if exc.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
            raise RefreshRunning(f"another refresh holds {self.database}") from exc
        try:
            yield
        finally:
            self.spark.sql(f"DROP VIEW IF EXISTS {mark}")
