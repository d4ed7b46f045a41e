"""Table checks that return the offending rows or counts.

Parquet tables enforce no keys, so uniqueness, references, required values and text widths
are checked with DataFrame operations before publishing.  Each check is an aggregate or an
anti join, so it scales with the table and never collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterstar.functions.text import missing_to_null


def unique_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Key values that are null (any part) or held by more than one row, with n_rows."""
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
    return counts.where(any_null | (F.col("n_rows") > 1))


# Most unknown keys that are sent to every task; more are joined by a shuffle.
MAX_LISTED_KEYS = 1_000_000


def _key_values(df: DataFrame, keys: dict[str, str], *kept: str) -> DataFrame:
    """One row per key that is not null: column_name (as keys names it) and its value as text."""
    values = [F.struct(F.lit(name).alias("column_name"), F.col(c).cast("string").alias("value")) for name, c in keys.items()]
    return df.select(*kept, F.inline(F.array(*values))).where("value IS NOT NULL")


def unknown_keys(fact: DataFrame, references: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Distinct non-null values of fact columns that their dimension lacks: column_name and value.

    references maps a fact column to its dimension and the key column there.  Only distinct
    values meet in the join, so a key that very many rows share is combined before the shuffle.
    """
    known = [_key_values(dim, {column: key}) for column, (dim, key) in references.items()]
    used = _key_values(fact, {c: c for c in references}).distinct()
    return used.join(reduce(DataFrame.unionByName, known).distinct(), ["column_name", "value"], "left_anti")


def rows_with_keys(fact: DataFrame, id_col: str, keys: DataFrame) -> DataFrame:
    """Fact rows that hold the given keys (a stored table of column_name and value), one per row and column."""
    n, columns = keys.count(), [r[0] for r in keys.select("column_name").distinct().collect()]
    if n == 0:
        return fact.select(id_col, F.lit("").alias("column_name"), F.lit("").alias("value")).where("false")
    listed = F.broadcast(keys) if n <= MAX_LISTED_KEYS else keys
    rows = _key_values(fact, {c: c for c in columns}, id_col)
    return rows.join(listed, ["column_name", "value"], "left_semi").select(id_col, "column_name", "value")


def null_counts(tables: dict[str, DataFrame], required: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per (table_name, column_name) with null_rows, also when it is 0.

    Each table is scanned once with one count_if per required column.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in required:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stack = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
        )
        parts.append(agg.select(F.lit(table).alias("table_name"), stack.alias("s")).select("table_name", "s.*"))
    return reduce(DataFrame.unionByName, parts)


def over_width(df: DataFrame, table: str, column: str, width: int) -> DataFrame:
    """Distinct values longer than width characters, with their length and row count."""
    long_values = df.where(F.length(column) > width)
    return long_values.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        "value",
        F.length("value").alias("length"),
        "n_rows",
    )


def dependency_violations(df: DataFrame, lhs: str, rhs: str, rhs_count: str = "n_types") -> DataFrame:
    """Non-null lhs values seen with more than one distinct rhs value (a broken lhs -> rhs)."""
    rows = df.where(F.col(lhs).isNotNull())
    agg = rows.groupBy(lhs).agg(F.count_distinct(rhs).alias(rhs_count), F.count(F.lit(1)).alias("n_rows"))
    return agg.where(F.col(rhs_count) > 1)


def outside_code_list(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Present values of column that are not exactly in the code list, with n_rows."""
    value = missing_to_null(F.col(column))
    bad = df.select(value.alias("value")).where(F.col("value").isNotNull() & ~F.col("value").isin(*allowed))
    return bad.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(column).alias("column_name"), "value", "n_rows"
    )


def rule_violations(df: DataFrame, id_col: str, rules: dict[str, Column]) -> DataFrame:
    """One row per (id, reason) for every rule whose condition is true on the row."""
    flagged = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda x: x.isNotNull()
    )
    return df.select(F.col(id_col), F.explode(flagged).alias("reason"))
