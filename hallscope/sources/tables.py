"""Explicit schemas and readers for the stored and landed tables.

Every table is read with a declared schema (never inferred), one Parquet
dataset per table below a base folder: ``<base>/<name>.parquet``.  Column
pruning and filter pushdown reach the Parquet scan because callers select
and filter on the returned DataFrame before any action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()
_TS, _DT, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # stored hall-data tables
    "halls": _schema(("hall_id", _L), ("name", _S), ("pref", _S), ("list_url", _S),
                     ("registered_at", _TS)),
    "hall_roster": _schema(("entry_no", _L), ("name", _S), ("pref", _S), ("list_url", _S)),
    "daily_summaries": _schema(
        ("summary_id", _L), ("hall_id", _L), ("date", _DT), ("day_of_week", _S),
        ("total_difference", _L), ("avg_difference", _L), ("avg_games", _L),
        ("win_rate", _D), ("win_units", _L), ("total_units", _L)),
    "unit_details": _schema(
        ("unit_id", _L), ("summary_id", _L), ("machine_name", _S), ("unit_number", _S),
        ("unit_number_tail", _I), ("games", _L), ("difference", _L), ("bb_count", _L),
        ("rb_count", _L), ("composite_probability", _S), ("bb_probability", _S),
        ("rb_probability", _S)),
    # landed pages
    "list_pages": _schema(("list_page_id", _L), ("hall_id", _L), ("page_no", _I), ("url", _S),
                          ("fetched_at", _TS), ("html", _S)),
    "detail_pages": _schema(("page_id", _L), ("hall_id", _L), ("listed_date", _S), ("url", _S),
                            ("fetched_at", _TS), ("html", _S)),
    "backup_files": _schema(("backup_id", _L), ("dataset", _S), ("file_name", _S),
                            ("taken_at", _TS), ("size_bytes", _L)),
    # installer tables
    "manifest_files": _schema(("manifest_id", _L), ("file_name", _S), ("body", _S)),
    "template_files": _schema(("file_id", _L), ("rel_path", _S), ("content", _S)),
    "install_targets": _schema(
        ("target_id", _L), ("agent", _S), ("os", _S), ("lang", _S), ("kiro_dir", _S),
        ("arg_overwrite", _S), ("config_overwrite", _S), ("yes", _B),
        ("policy_commands", _S), ("policy_settings", _S), ("policy_doc", _S),
        ("requested_at", _TS)),
    "workspace_files": _schema(("target_id", _L), ("rel_path", _S), ("content", _S),
                               ("decision", _S)),
}

#: The two text columns added to unit rows after the first schema version.
ADDED_UNIT_COLUMNS = ("bb_probability", "rb_probability")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables below one base folder.

    Each property returns a new lazy DataFrame; nothing is read until an
    action runs, and only the columns the query uses are scanned.  Tables given
    by name stand in for those of the folder, such as the pages landed so far.
    """

    def __init__(self, spark: SparkSession, base_dir: str, **given: DataFrame):
        self.spark = spark
        self.base_dir = base_dir
        self.__dict__.update(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
