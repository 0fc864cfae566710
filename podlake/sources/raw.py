"""The five landing (bronze) tables: declared all-text schemas and readers.

Every business column is nullable text exactly as exported; the loader adds
``_loaded_at`` (timestamp without zone) and ``_filename``.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podlake.session import shared_folder

LOAD_COLUMNS = ("_loaded_at", "_filename")

# Business columns of each landing table, in table order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_users": ("raw_id", "email", "display_name", "plan_type", "plan_status",
                  "country_code", "created_at", "updated_at"),
    "raw_studios": ("raw_id", "user_id", "studio_name", "plan_type", "created_at", "updated_at"),
    "raw_recordings": ("raw_id", "studio_id", "host_user_id", "session_title", "started_at",
                       "ended_at", "duration_seconds", "participant_count", "recording_type",
                       "status", "storage_mb"),
    "raw_participants": ("raw_id", "recording_id", "user_id", "guest_email", "role",
                         "joined_at", "left_at"),
    "raw_subscriptions": ("raw_id", "user_id", "plan_type", "billing_cycle", "mrr_usd",
                          "start_date", "end_date", "cancellation_reason"),
}

RAW_TABLES = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """Declared schema: all business columns text, then the two loader stamps."""
    fields = [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]]
    fields.append(T.StructField("_loaded_at", T.TimestampNTZType(), True))
    fields.append(T.StructField("_filename", T.StringType(), True))
    return T.StructType(fields)


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Scan one landing table with its declared schema (no inference)."""
    return spark.read.schema(raw_schema(table)).parquet(path)


@dataclass(frozen=True)
class Landing:
    """The five landing tables as DataFrames."""

    users: DataFrame
    studios: DataFrame
    recordings: DataFrame
    participants: DataFrame
    subscriptions: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"raw_users": self.users, "raw_studios": self.studios,
                "raw_recordings": self.recordings, "raw_participants": self.participants,
                "raw_subscriptions": self.subscriptions}

    def where(self, condition) -> "Landing":
        """The same tables restricted by one condition on the loader columns."""
        return Landing(*(df.where(condition) for df in self.by_name().values()))


def read_landing(spark: SparkSession, source_dir: str) -> Landing:
    """Read all five landing tables from ``<source_dir>/<table>.parquet``."""
    return Landing(*(read_raw(spark, raw_path(source_dir, t), t) for t in RAW_TABLES))


def lasting_folder(spark: SparkSession, label: str, source_dir: str) -> str:
    """The folder under the shared folder where a job keeps its tables for one landing folder, from run to run.

    New landed files leave it as it is. Where the oldest file of a landing table
    was replaced, the landing history is another one, and so is the folder.
    """
    table = F.regexp_extract("path", "(" + "|".join(RAW_TABLES) + r")\.parquet", 1)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load([raw_path(source_dir, t) for t in RAW_TABLES])
             .groupBy(table.alias("table")).agg(F.min(F.struct("modificationTime", "path", "length")).alias("oldest")))
    oldest = sorted((r.table, str(r.oldest)) for r in files.collect())
    history = hashlib.sha1(f"{source_dir.rstrip('/')} {oldest}".encode()).hexdigest()[:12]
    return f"{shared_folder(spark).rstrip('/')}/podlake/{label}-{history}"
