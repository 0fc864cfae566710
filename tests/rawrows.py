"""Build small landing tables from hand-written rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from podlake.sources.raw import RAW_COLUMNS, raw_schema

BASE_LOAD = dt.datetime(2024, 1, 1, 0, 0)


def raw(spark, table: str, rows: list[dict]):
    """A landing table; unspecified columns are NULL, loads default to one file."""
    cols = RAW_COLUMNS[table]
    data = []
    for r in rows:
        data.append(tuple(r.get(c) for c in cols)
                    + (r.get("_loaded_at", BASE_LOAD), r.get("_filename", "landing/f_l001_1.csv")))
    return spark.createDataFrame(data, raw_schema(table))


def at(hours: float) -> dt.datetime:
    return BASE_LOAD + dt.timedelta(hours=hours)
