"""Data tests as Spark jobs: each returns its failing rows, so no rows is a pass.

``run_rules`` evaluates a whole rule set with as few scans as possible: all
row-level rules of a table (not-NULL, accepted values, ranges) become
conditional counts of one aggregation, while uniqueness and relationship
rules are one grouped count each. Only the report, one row per rule, reaches
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def unaccepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows."""
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return (child.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .join(parents.distinct(), column, "left_anti"))


def out_of_range(column: str, low, high, condition: Column | None = None) -> Column:
    """True for non-NULL values outside the inclusive bounds (under ``condition``)."""
    c = F.col(column)
    bad = c.isNotNull() & ~c.between(low, high)
    return bad if condition is None else (condition & bad)


@dataclass(frozen=True)
class Rule:
    """One data test on one table column."""

    table: str
    column: str
    kind: str  # not_null, unique, accepted_values, relationships, between
    values: tuple = ()
    parent: tuple[str, str] | None = None
    low: object = None
    high: object = None
    condition: str | None = None
    name: str = field(default="")

    @property
    def rule_id(self) -> str:
        if self.name:
            return self.name
        return f"{self.kind}:{self.table}.{self.column}"


REPORT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_kind", T.StringType()),
    T.StructField("failing_rows", T.LongType()),
])


#: Kinds of rules that look at one row alone.
ROW_KINDS = ("not_null", "accepted_values", "between")


def _row_condition(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(rule.values))
    if rule.kind == "between":
        cond = F.expr(rule.condition) if rule.condition else None
        return out_of_range(rule.column, rule.low, rule.high, cond)
    raise ValueError(rule.kind)


def row_conditions(rules: Sequence[Rule]) -> dict[str, dict[str, Column]]:
    """Per table, the condition of a bad row for each rule that looks at one row alone."""
    found: dict[str, dict[str, Column]] = {}
    for r in rules:
        if r.kind in ROW_KINDS:
            found.setdefault(r.table, {})[r.rule_id] = _row_condition(r)
    return found


def run_rules(tables: dict[str, DataFrame], rules: Sequence[Rule],
              counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """One row per rule: failing row count and pass/fail status.

    ``counted`` holds, per table, failing rows that were counted while the table
    was written; those rules need no scan.
    """
    frames: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind in ROW_KINDS:
            by_table.setdefault(r.table, []).append(r)
    for table, table_rules in by_table.items():
        known = (counted or {}).get(table, {})
        if all(r.rule_id in known for r in table_rules):
            frames.append(tables[table].sparkSession.createDataFrame(
                [(r.rule_id, r.table, r.column, r.kind, known[r.rule_id]) for r in table_rules], REPORT_SCHEMA))
            continue
        aggs = [F.count_if(_row_condition(r)).alias(f"r{i}") for i, r in enumerate(table_rules)]
        counts = tables[table].agg(*aggs)
        stack = ", ".join(f"'{r.rule_id}', '{r.table}', '{r.column}', '{r.kind}', r{i}"
                          for i, r in enumerate(table_rules))
        frames.append(counts.selectExpr(
            f"stack({len(table_rules)}, {stack}) as "
            "(rule_id, table_name, column_name, check_kind, failing_rows)"))
    for r in rules:
        if r.kind == "unique":
            failing = duplicate_values(tables[r.table], r.column).agg(
                F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failing_rows"))
        elif r.kind == "relationships":
            p_table, p_col = r.parent
            failing = orphan_values(tables[r.table], r.column, tables[p_table], p_col).agg(
                F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failing_rows"))
        else:
            continue
        frames.append(failing.select(F.lit(r.rule_id).alias("rule_id"), F.lit(r.table).alias("table_name"),
                                     F.lit(r.column).alias("column_name"),
                                     F.lit(r.kind).alias("check_kind"), "failing_rows"))
    report = reduce(lambda a, b: a.unionByName(b), frames)
    return report.select(
        "rule_id", "table_name", "column_name", "check_kind",
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        F.when(F.col("failing_rows") == 0, "pass").otherwise("fail").alias("status"))


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)
