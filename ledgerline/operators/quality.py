"""Table contracts and data-quality operators.

A table contract is enforced with ordinary DataFrame operations: row rules become
boolean Columns evaluated in one projection, the key rule is a grouped count joined
back on the key, and foreign keys are joins against the accepted parent keys. Nothing
is collected to the driver; both the accepted rows and the quarantine are DataFrames.

Key checks aggregate before they shuffle (partial counts per map task), so a key that
holds a large share of all rows never lands whole in a single task's memory, and the
join back on the key is left to adaptive execution, which splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.skew import dealt_anew

RULES_COL = "rules"


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of the child must appear in ``parent`` (a DataFrame with those columns)."""

    columns: tuple[str, ...]
    parent: DataFrame
    rule: str


@dataclass
class Validation:
    """Result of a contract check: accepted rows and rejected rows with their rule names."""

    accepted: DataFrame
    rejected: DataFrame


def quote(col: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + col.replace("`", "``") + "`"


def not_null_rules(cols: Sequence[str]) -> list[tuple[str, str]]:
    """One rule per required column, broken when the value is NULL (SQL text)."""
    return [(f"{c}_not_null", f"{quote(c)} IS NULL") for c in cols]


def max_length_rules(limits: dict[str, int]) -> list[tuple[str, str]]:
    """Text longer than its limit, counted in characters; NULL passes (SQL text)."""
    return [(f"{c}_length", f"length({quote(c)}) > {n}") for c, n in limits.items()]


def all_not_null_sql(cols: Sequence[str]) -> str:
    return " AND ".join(f"{quote(c)} IS NOT NULL" for c in cols)


def broken_rules(rules: Sequence[tuple[str, str | Column]]) -> Column:
    """Array of the names of the rules a row breaks. A rule whose test is NULL passes.

    Rules given as SQL text are combined into one expression, so a contract of any size
    costs a single call to build, however many columns it checks.
    """
    if not rules:
        return F.expr("CAST(array() AS ARRAY<STRING>)")
    if all(isinstance(cond, str) for _, cond in rules):
        parts = ", ".join(
            f"CASE WHEN coalesce(({cond}), false) THEN '{name}' END" for name, cond in rules
        )
        return F.expr(f"array_compact(array({parts}))")
    return F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(F.expr(c) if isinstance(c, str) else c, F.lit(False)), F.lit(n))
                for n, c in rules
            ]
        )
    )


def validate(
    df: DataFrame,
    rules: Sequence[tuple[str, str | Column]],
    key: Sequence[str] = (),
    foreign_keys: Sequence[ForeignKey] = (),
    dedupe: bool = True,
    key_rule: str | None = None,
) -> Validation:
    """Split ``df`` into accepted rows and a quarantine.

    ``rules`` pairs a rule name with a condition (SQL text or a Column) that is true when
    a row breaks it. Exact
    repeats count once when ``dedupe``. With a ``key``, a key value carried by rows that
    differ in any column breaks the key rule on all of them. Foreign keys are checked
    against the parent's keys; a NULL foreign key is left to the not-null rules.

    The key check is one aggregation per key: the smallest and largest whole row. They
    are equal (NULL-safe) exactly when every row with the key is the same, and then
    either is the accepted row. Both are partial aggregates, so copies merge map-side
    and the accepted side costs a single exchange on the key, however many rows a key
    holds. Only the quarantine goes back to the raw rows, for NULL and conflicting keys.
    """
    cols = df.columns
    checks = list(rules)
    if not key:
        rows = df.dropDuplicates() if dedupe else df
        tagged = _tag(rows, checks, foreign_keys)
        return Validation(
            tagged.where(F.size(RULES_COL) == 0).select(*cols),
            tagged.where(F.size(RULES_COL) > 0).select(*cols, RULES_COL),
        )
    has_key = all_not_null_sql(key)
    row = F.expr("struct(" + ", ".join(quote(c) for c in cols) + ")")
    grouped = df.where(has_key).groupBy(*key).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    one_version = F.col("_lo").eqNullSafe(F.col("_hi"))
    singles = grouped.where(one_version).select("_lo.*")
    conflicts = grouped.where(~one_version).select(*key)
    others = df.where(f"NOT ({has_key})").unionByName(df.join(conflicts, list(key), "left_semi"))
    if dedupe:
        others = others.dropDuplicates()
    rule_name = key_rule or f"{'_'.join(key)}_unique"
    tagged_single = _tag(singles, checks, foreign_keys)
    tagged_other = _tag(others, checks + [(rule_name, has_key)], foreign_keys)
    accepted = tagged_single.where(F.size(RULES_COL) == 0).select(*cols)
    rejected = (
        tagged_single.where(F.size(RULES_COL) > 0)
        .select(*cols, RULES_COL)
        .unionByName(tagged_other.select(*cols, RULES_COL))
    )
    return Validation(accepted, rejected)


def _tag(rows: DataFrame, checks: list, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    checks = list(checks)
    for i, fk in enumerate(foreign_keys):
        marker = f"_fk{i}"
        parent = dealt_anew(fk.parent.select(*fk.columns).distinct()).withColumn(marker, F.lit(True))
        rows = rows.join(parent, list(fk.columns), "left")
        checks.append((fk.rule, f"{all_not_null_sql(fk.columns)} AND {marker} IS NULL"))
    return rows.withColumn(RULES_COL, broken_rules(checks))


# --- audits -----------------------------------------------------------------------


def keys_with_spaces(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` contains a space (U+0020) at any position."""
    return df.where(" OR ".join(f"coalesce(contains({quote(c)}, ' '), false)" for c in cols))


def null_key_count(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row counting rows whose ``col`` is NULL (blank strings are not NULL)."""
    return df.agg(F.count_if(F.col(col).isNull()).cast("long").alias(name))


def duplicate_keys(df: DataFrame, col: str, limit: int = 50, count_col: str = "c") -> DataFrame:
    """Values of ``col`` seen more than once, most repeated first (NULLs form one group).

    Ties are broken by the value itself, NULL first, so the limit is deterministic.
    """
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
        .orderBy(F.col(count_col).desc(), F.col(col).asc_nulls_first())
        .limit(limit)
    )


def column_violations(
    df: DataFrame,
    table_name: str,
    row_key: str,
    rules: Sequence[tuple[str, Column]],
    rule_col: str,
) -> DataFrame:
    """One row per distinct (table, row key, broken rule) of ``df``."""
    return (
        df.select(
            F.lit(table_name).alias("table_name"),
            F.col(row_key).cast("long").alias("row_key"),
            F.explode(broken_rules(rules)).alias(rule_col),
        )
        .distinct()
    )


def key_violations(df: DataFrame, *key: str) -> DataFrame:
    """Keys that occur in more than one row or have a NULL part.

    ``row_count`` counts raw rows; ``distinct_rows`` counts distinct row versions, with
    NULL equal to NULL. Copies are merged before the versions of a key meet.
    """
    incomplete = [F.col(k).isNull() for k in key]
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where((F.col("row_count") > 1) | reduce(Column.__or__, incomplete))
    )


def orphans(
    child: DataFrame, fk: str, parent_keys: DataFrame, label: str, keep: Sequence[str]
) -> DataFrame:
    """Distinct child rows whose non-NULL ``fk`` has no parent, tagged ``missing = label``."""
    parents = dealt_anew(parent_keys.select(F.col(fk)).distinct())
    return (
        child.where(F.col(fk).isNotNull())
        .join(parents, fk, "left_anti")
        .select(*keep, F.lit(label).alias("missing"))
    )
