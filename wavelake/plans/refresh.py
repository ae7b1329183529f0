"""The master table kept current by importing only what the source loaded since the last run.

A full copy of a busy source is slow for everyone who uses it.  A :class:`MasterRefresh`
remembers the last load time it has seen, asks the source for later rows only, and merges
them by measurement id into the versions it keeps.  The master table follows from these: a
measurement whose newest version has an unknown detector, galaxy or astrophysicist leaves it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.operators import keyed, waves
from wavelake.plans.ingest import DATABASE, measurement_source
from wavelake.plans.measurements import MEASUREMENT_LATEST_SQL
from wavelake.plans.tables import load
from wavelake.schemas import MASTER_COLUMNS, MEASUREMENTS
from wavelake.session import work_dir
from wavelake.sources import landing
from wavelake.sources.imports import SourceTable
from wavelake.streaming.sinks import BATCH, BatchLog

LOADED = "mt_time"
#: What makes one version of a measurement newer than another; the other columns break ties.
NEWEST = [LOADED, "amplitude_2"]


@dataclass
class MasterRefresh:
    """A master table and the state of its imports, kept in the folder ``store``.

    A run first writes the merged versions to a new folder, then the master table, and last a
    row that names both the folder and the load time reached.  A run that fails before that
    row leaves the state as it was and is simply repeated.
    """

    source: SourceTable
    dimensions: dict[str, DataFrame]
    store: str
    table: str

    def __post_init__(self):
        self.spark = self.source.spark
        self.runs = BatchLog(f"{self.store}/runs")

    def last_run(self) -> dict | None:
        """Number, load time reached and versions folder of the last finished run."""
        runs = self.runs.read(self.spark)
        last = None if runs is None else runs.orderBy(F.desc(BATCH)).first()
        return last and last.asDict()

    def loaded_since(self, mark: int | None, until: int | None = None) -> DataFrame:
        """Source rows loaded at ``mark`` or later, up to ``until``; both bounds reach the source's scan.

        The millisecond of the mark is read again, as the source may have loaded more in it
        since; merging a row twice changes nothing.  Rows without a load time count as the
        earliest, so only a first run (no mark) takes them.  Rows without an id are left out.
        """
        rows = self.source.read().select(*MEASUREMENTS.fieldNames()).where(F.col("measurement_id").isNotNull())
        if until is not None:
            rows = rows.where((F.col(LOADED) <= until) | F.col(LOADED).isNull() if mark is None else F.col(LOADED) <= until)
        return rows if mark is None else rows.where(F.col(LOADED) >= mark)

    def run(self, until: int | None = None) -> DataFrame:
        """Import what was loaded since the last run (up to ``until``, if given) and return the master table."""
        last = self.last_run()
        number, mark, versions = (last[BATCH] + 1, last["mark"], self.spark.read.schema(MEASUREMENTS).parquet(last["versions"])) if last else (0, None, None)
        if until is not None and mark is not None and until < mark:
            return self.spark.table(self.table)
        new = self.loaded_since(mark, until).persist()  # the source is asked once
        try:
            reached = new.agg(F.max(LOADED)).first()[0]
            folder = f"{self.store}/versions/{uuid.uuid4().hex}"
            keyed.merge_touched(versions, new, ["measurement_id"], self._newest).write.parquet(folder)
        finally:
            new.unpersist()
        versions = self.spark.read.schema(MEASUREMENTS).parquet(folder)
        joined = waves.wave_flag(waves.star_join(versions, self.dimensions)).select(*MASTER_COLUMNS, LOADED)
        master = landing.replace_parquet_table(joined, self.table)
        reached = mark if reached is None else reached
        self.runs.write(self.spark.createDataFrame([(reached, folder)], "mark long, versions string").coalesce(1), number)
        return master

    @staticmethod
    def _newest(current: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if current is None else current.unionByName(new)
        return keyed.last_per_key(rows, ["measurement_id"], NEWEST)


def master_refresh(spark: SparkSession, root: str, store: str, table: str = f"{DATABASE}.current_master") -> MasterRefresh:
    """The refresh of the master table from the measurements and dimensions under ``root``."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    keys = {"detector_id": "detectors", "galaxy_id": "galaxies", "astrophysicist_id": "astrophysicists"}
    return MasterRefresh(measurement_source(spark, root), {key: load(spark, root, name) for key, name in keys.items()}, store, table)


def incremental_master_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The master table after an import of the older half of the load times and one of the rest."""
    refresh = master_refresh(spark, root, store or work_dir(spark, "incremental_master_refresh"))
    first, last = load(spark, root, "measurements").agg(F.min(LOADED), F.max(LOADED)).first()
    if first is not None:
        refresh.run(until=(first + last) // 2)
    return refresh.run()


INCREMENTAL_MASTER_REFRESH_SQL = f"""
SELECT galaxy_name, galaxy_type, detector_name, country, astrophysicist_name, measurement_id, amplitude_1, amplitude_2, amplitude_3,
       CASE WHEN amplitude_1 > 0.995 AND amplitude_2 < 0.005 AND amplitude_3 > 0.995 THEN 'Y' ELSE 'N' END AS flag, mt_time
FROM ({MEASUREMENT_LATEST_SQL}) JOIN detectors USING (detector_id) JOIN galaxies USING (galaxy_id) JOIN astrophysicists USING (astrophysicist_id)
"""
