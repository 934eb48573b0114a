"""Names and locations of the input tables.

Each table is a Parquet dataset named ``<table>.parquet`` inside one folder.
Fact tables keep the export's column order and hold every value as text;
typing and screening are the jobs' work, never the loader's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCTION = "production_record"
SALE = "sale_record"
REPAIR = "repair_record"
RETIREMENT = "battery_retirement"
REGISTRY = "vehicle_registry"
MODEL = "vehicle_model"
CALENDAR = "work_calendar"
HOLIDAY_FEED = "holiday_feed"
PLATE_PROVINCE = "plate_province"
ID_AREA = "id_area_code"
REMINDER = "reminder_config"
EXPORT_LINES = "export_lines"

FACT_TABLES = (PRODUCTION, SALE, REPAIR, RETIREMENT)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filter pushdown reach the Parquet
    scan because callers only ever select what they use."""
    return spark.read.parquet(table_path(folder, name))


def file_versions(df: DataFrame) -> tuple[tuple[str, int, int], ...]:
    """Name, change time and size of the files behind ``df``, to tell whether
    what was learned from them still holds. Reads no data."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        found.append((name, status.getModificationTime(), status.getLen()))
    return tuple(found)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).sale``.

    ``overrides`` replaces named tables with other frames (for example a
    fact table together with the rows appended from the latest export)."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.overrides = dict(overrides or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        # Open each table once: a read lists the files and reads the Parquet
        # footers, which on a large table is worth doing only once per job.
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]

    @property
    def production(self) -> DataFrame:
        return self[PRODUCTION]

    @property
    def sale(self) -> DataFrame:
        return self[SALE]

    @property
    def repair(self) -> DataFrame:
        return self[REPAIR]

    @property
    def retirement(self) -> DataFrame:
        return self[RETIREMENT]

    @property
    def registry(self) -> DataFrame:
        return self[REGISTRY]

    @property
    def model(self) -> DataFrame:
        return self[MODEL]

    @property
    def calendar(self) -> DataFrame:
        return self[CALENDAR]

    @property
    def holiday_feed(self) -> DataFrame:
        return self[HOLIDAY_FEED]

    @property
    def plate_province(self) -> DataFrame:
        return self[PLATE_PROVINCE]

    @property
    def id_area(self) -> DataFrame:
        return self[ID_AREA]

    @property
    def reminder(self) -> DataFrame:
        return self[REMINDER]

    @property
    def export_lines(self) -> DataFrame:
        return self[EXPORT_LINES]
