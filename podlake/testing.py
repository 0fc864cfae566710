"""Helpers for checking jobs against reference SQL run by DuckDB.

DuckDB is only needed by tests; it is imported lazily.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

from podlake.sources.raw import RAW_TABLES


def run_reference_sql(sql: str, source_dir: str, tables: tuple[str, ...] = RAW_TABLES):
    """Run ``sql`` in DuckDB with each landing table registered as a view.

    Returns ``(column_names, rows)``.
    """
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("set TimeZone = 'UTC'")
        for t in tables:
            con.execute(f"create view {t} as select * from read_parquet('{source_dir}/{t}.parquet')")
        rel = con.sql(sql)
        cols = list(rel.columns)
        rows = rel.fetchall()
    finally:
        con.close()
    return cols, rows


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def collect_rows(df: DataFrame, float_digits: int = 9) -> tuple[list[str], Counter]:
    """Columns and the multiset of normalised rows of a Spark DataFrame."""
    rows = df.collect()
    return df.columns, Counter(tuple(_norm(v, float_digits) for v in r) for r in rows)


def compare_with_reference(df: DataFrame, sql: str, source_dir: str,
                           float_digits: int = 9) -> list[str]:
    """Differences between a job's rows and the reference SQL's rows (empty when equal)."""
    cols, got = collect_rows(df, float_digits)
    ref_cols, ref_rows = run_reference_sql(sql, source_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in ref_cols]:
        problems.append(f"columns differ: {cols} vs {ref_cols}")
        return problems
    want = Counter(tuple(_norm(v, float_digits) for v in r) for r in ref_rows)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        problems.append(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                        f"only in job {extra}; only in reference {missing}")
    return problems
