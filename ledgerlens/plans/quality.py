"""Data-quality checks over the five ledger tables.

Each check is one aggregate pass per table (conditional counts inside a
single ``agg``), so the catalogue costs a handful of scans whatever the
number of checks; only the findings, a few rows, reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.utils import AnalysisException

from ledgerlens.functions.exprs import count_if
from ledgerlens.schema import (DOMAINS, FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS, RANGES,
                               UNIQUE)
from ledgerlens.session import stored_once
from ledgerlens.sources.tables import Ledger, read_table

# Columns whose NULLs the validator reports, per table.
WATCHED_NULL_COLUMNS = [
    ("customers", ["customer_id", "email", "registration_date"]),
    ("accounts", ["account_id", "customer_id", "branch_id", "opened_at"]),
    ("bank_transactions", ["transaction_id", "account_id", "transaction_timestamp", "amount"]),
    ("branches", ["branch_id", "branch_name"]),
]


def _tables(ledger: Ledger) -> dict[str, DataFrame]:
    return {"branches": ledger.branches, "customers": ledger.customers,
            "accounts": ledger.accounts_raw, "bank_transactions": ledger.transactions_raw,
            "compliance_flags": ledger.flags_raw}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot(agg_row: DataFrame, table: str, names: list[str], name_col: str) -> DataFrame:
    """One-row aggregate with one column per check -> one row per check."""
    return agg_row.select(F.lit(table).alias("table_name"),
                          F.explode(F.array(*[F.struct(F.lit(n).alias(name_col),
                                                       F.col(f"`{n}`").cast("long").alias("violations"))
                                              for n in names])).alias("x")) \
                  .select("table_name", f"x.{name_col}", "x.violations")


def null_counts(ledger: Ledger) -> DataFrame:
    """NULL count of each watched required column (error findings)."""
    tables = _tables(ledger)
    frames = []
    for table, cols in WATCHED_NULL_COLUMNS:
        agg = tables[table].agg(*[count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(_unpivot(agg, table, cols, "column_name"))
    return _union(frames).withColumn("severity", F.lit("error"))


def duplicate_key_counts(ledger: Ledger) -> DataFrame:
    """Surplus rows per primary key: rows minus distinct keys, NULL being one key."""
    frames = []
    for table, df in _tables(ledger).items():
        key = PRIMARY_KEYS[table]
        per_key = df.groupBy(key).agg(F.count("*").alias("n"))
        frames.append(per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                                  .alias("violations"))
                      .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                              "violations"))
    return _union(frames)


def _orphans(child: DataFrame, ccol: str, parent: DataFrame, pcol: str) -> DataFrame:
    """Child rows whose key equals no parent key (NULL matches a NULL parent key)."""
    keys = parent.select(F.col(pcol).alias("_pk")).distinct()
    return child.join(keys, child[ccol].eqNullSafe(keys["_pk"]), "left_anti")


def orphan_counts(ledger: Ledger) -> DataFrame:
    """Orphan rows for accounts -> customers and bank_transactions -> accounts."""
    t = _tables(ledger)
    pairs = [("accounts", "customer_id", "customers", "customer_id"),
             ("bank_transactions", "account_id", "accounts", "account_id")]
    return _union([_orphans(t[c], cc, t[p], pc)
                   .agg(F.count("*").alias("orphans"))
                   .select(F.lit(c).alias("child_table"), F.lit(cc).alias("child_column"),
                           F.lit(p).alias("parent_table"), "orphans")
                   for c, cc, p, pc in pairs])


def business_rule_warnings(ledger: Ledger, outlier_limit: int = 1000000) -> DataFrame:
    """Non-positive amounts, amounts above the outlier limit and activity on
    closed accounts, over every stored ledger row; one scan."""
    tx = ledger.transactions_raw
    checks = [("nonpositive_amount", "warning", F.col("amount") <= 0),
              ("amount_outlier", "info", F.col("amount") > outlier_limit)]
    if "account_status_at_tx" in tx.columns:
        checks.append(("closed_account_activity", "warning", F.col("account_status_at_tx") == "Closed"))
    agg = tx.agg(*[count_if(c).alias(n) for n, _, c in checks])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.lit(s).alias("severity"),
                 F.col(n).alias("violations")) for n, s, _ in checks])).alias("x")).select("x.*")


def constraint_violations(ledger: Ledger) -> DataFrame:
    """Rows the warehouse schema would reject, per (table, check, column):
    not-null, value domains, ranges, declared lengths, unique email and the
    five foreign keys.  NULL passes domain, range and foreign-key checks."""
    tables = _tables(ledger)
    frames = []
    for table, df in tables.items():
        checks = []
        for c in NOT_NULL.get(table, []):
            checks.append(("not_null", c, F.col(c).isNull()))
        for (t, c), values in DOMAINS.items():
            if t == table:
                checks.append(("domain", c, ~F.col(c).isin(values)))
        for (t, c), (lo, hi) in RANGES.items():
            if t == table:
                checks.append(("range", c, ~F.col(c).between(lo, hi)))
        for c, n in MAX_LENGTHS.get(table, {}).items():
            checks.append(("max_length", c, F.length(c) > n))
        agg = df.agg(*[count_if(cond).alias(f"{kind}:{col}") for kind, col, cond in checks])
        names = [f"{kind}:{col}" for kind, col, _ in checks]
        rows = _unpivot(agg, table, names, "_check")
        frames.append(rows.select("table_name",
                                  F.split("_check", ":").getItem(0).alias("check_name"),
                                  F.split("_check", ":").getItem(1).alias("column_name"),
                                  "violations"))
    for table, col in sorted(UNIQUE):
        dup = (tables[table].filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations")))
        frames.append(dup.select(F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"),
                                 F.lit(col).alias("column_name"), "violations"))
    for child, ccol, parent, pcol, _ in FOREIGN_KEYS:
        c = tables[child].filter(F.col(ccol).isNotNull())
        keys = tables[parent].select(F.col(pcol).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
        bad = c.join(keys, c[ccol] == keys["_pk"], "left_anti").agg(F.count("*").cast("long").alias("violations"))
        frames.append(bad.select(F.lit(child).alias("table_name"), F.lit("foreign_key").alias("check_name"),
                                 F.lit(ccol).alias("column_name"), "violations"))
    return _union(frames).withColumn("severity", F.lit("error"))


def _table_findings(df: DataFrame, table: str, outlier_limit: int = 1000000) -> DataFrame:
    """NULL, surplus-key and business checks of one table in a single pass:
    keys are counted per key value first (a partial aggregate), and every
    other check rides along as a conditional count of that aggregate's input."""
    key = PRIMARY_KEYS[table]
    watched = dict(WATCHED_NULL_COLUMNS).get(table, [])
    checks = [(f"null|{c}|error", F.col(c).isNull()) for c in watched]
    if table == "bank_transactions":
        checks += [("nonpositive_amount||warning", F.col("amount") <= 0),
                   ("amount_outlier||info", F.col("amount") > outlier_limit)]
        if "account_status_at_tx" in df.columns:
            checks.append(("closed_account_activity||warning", F.col("account_status_at_tx") == "Closed"))
    per_key = df.groupBy(key).agg(F.count("*").alias("_n"),
                                  *[count_if(c).alias(name) for name, c in checks])
    totals = per_key.agg(F.sum(F.col("_n") - 1).alias(f"duplicate_key|{key}|error"),
                         *[F.sum(name).alias(name) for name, _ in checks])
    names = [f"duplicate_key|{key}|error"] + [name for name, _ in checks]
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("_c"), F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("long").alias("violations"))
        for n in names])).alias("x")).select("x.*")
    parts = F.split("_c", r"\|")
    return rows.select(F.lit(table).alias("table_name"), parts.getItem(0).alias("check_name"),
                       F.when(parts.getItem(1) != "", parts.getItem(1)).alias("column_name"),
                       parts.getItem(2).alias("severity"), "violations")


def findings(ledger: Ledger) -> DataFrame:
    """All validator check results as (table_name, check_name, column_name,
    severity, violations): one aggregate pass per table plus the two orphan
    anti-joins."""
    frames = [_table_findings(df, t) for t, df in _tables(ledger).items()]
    o = orphan_counts(ledger).select(F.col("child_table").alias("table_name"),
                                     F.lit("orphan").alias("check_name"),
                                     F.col("child_column").alias("column_name"),
                                     F.lit("error").alias("severity"),
                                     F.col("orphans").alias("violations"))
    return _union(frames).unionByName(o)


def quality_gate(ledger: Ledger, include_constraints: bool = True) -> DataFrame:
    """Counts failing checks (not rows): ``errors``, ``warnings``, ``checks``
    and ``passed`` (no error)."""
    f = findings(ledger)
    if include_constraints:
        f = f.unionByName(constraint_violations(ledger).select(
            "table_name", "check_name", "column_name", "severity", "violations"))
    failing = F.col("violations") > 0
    return (f.agg(F.count("*").alias("checks"),
                  count_if(failing & (F.col("severity") == "error")).alias("errors"),
                  count_if(failing & (F.col("severity") == "warning")).alias("warnings"))
            .select("errors", "warnings", "checks", (F.col("errors") == 0).alias("passed")))


def dataset_health(spark: SparkSession, root: str,
                   names=("branches", "customers", "accounts", "bank_transactions",
                          "compliance_flags", "transaction_feed")) -> DataFrame:
    """Row count and OK/FAILED per table; an unreadable table does not stop the rest."""
    rows = []
    for name in names:
        try:
            rows.append((name, read_table(spark, root, name, declared=False).count(), "OK"))
        except (AnalysisException, Exception):
            rows.append((name, None, "FAILED"))
    return spark.createDataFrame(rows, "dataset_name string, row_count bigint, status string")


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations, "
    f"'error' AS severity FROM {t}" for t, cols in WATCHED_NULL_COLUMNS for c in cols)

DUPLICATE_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, "
    f"count(*) - count(DISTINCT {k}) - (CASE WHEN count(*) FILTER (WHERE {k} IS NULL) > 0 THEN 1 ELSE 0 END) "
    f"AS violations FROM {t}" for t, k in PRIMARY_KEYS.items())

ORPHAN_COUNTS_SQL = """
SELECT 'accounts' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       count(*) AS orphans
FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id IS NOT DISTINCT FROM a.customer_id)
UNION ALL
SELECT 'bank_transactions', 'account_id', 'accounts', count(*)
FROM bank_transactions t WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id IS NOT DISTINCT FROM t.account_id)
"""

BUSINESS_RULE_WARNINGS_SQL = """
SELECT 'nonpositive_amount' AS check_name, 'warning' AS severity, count(*) FILTER (WHERE amount <= 0) AS violations
FROM bank_transactions
UNION ALL SELECT 'amount_outlier', 'info', count(*) FILTER (WHERE amount > 1000000) FROM bank_transactions
UNION ALL SELECT 'closed_account_activity', 'warning', count(*) FILTER (WHERE account_status_at_tx = 'Closed')
FROM bank_transactions
"""

DATASET_HEALTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset_name, count(*) AS row_count, 'OK' AS status FROM {t}"
    for t in ("branches", "customers", "accounts", "bank_transactions", "compliance_flags",
              "transaction_feed"))


def row_rejections(df: DataFrame, table: str) -> Column:
    """Sorted reasons the warehouse schema would reject each row (empty when
    none): not-null, domain, range and length checks of the table."""
    checks = []
    for c in NOT_NULL.get(table, []):
        checks.append((f"null:{c}", F.col(c).isNull()))
    for (t, c), values in DOMAINS.items():
        if t == table:
            checks.append((f"domain:{c}", ~F.col(c).isin(values)))
    for (t, c), (lo, hi) in RANGES.items():
        if t == table:
            checks.append((f"range:{c}", ~F.col(c).between(lo, hi)))
    for c, n in MAX_LENGTHS.get(table, {}).items():
        checks.append((f"too_long:{c}", F.length(c) > n))
    return F.array_sort(F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])))


def quarantine(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows the schema accepts and rejected rows with reasons."""
    marked = df.withColumn("reasons", row_rejections(df, table))
    good = marked.filter(F.size("reasons") == 0).drop("reasons")
    return good, marked.filter(F.size("reasons") > 0)


def _rejections(df: DataFrame, table: str, tables: dict[str, DataFrame]) -> DataFrame:
    """(row_key, reasons) of each row, those reasons included that other rows and tables decide.

    Of several rows with one value of a unique column, all but the first by key are rejected.
    Rows are cut down to what the later steps need.  Keys without a parent are found and
    stored first; they are few, so the table itself is seldom shuffled to meet them.
    """
    unique = [c for t, c in sorted(UNIQUE) if t == table]
    foreign = [(c, parent, pkey) for child, c, parent, pkey, _ in FOREIGN_KEYS if child == table]
    rows = df.select(F.col(PRIMARY_KEYS[table]).alias("row_key"), row_rejections(df, table).alias("reasons"),
                     *[F.col(c).alias(f"_{c}") for c in [*unique, *(c for c, _, _ in foreign)]])
    more = []
    for c in unique:
        same = Window.partitionBy(f"_{c}", F.when(F.col(f"_{c}").isNull(), F.col("row_key"))).orderBy("row_key")
        rows = rows.withColumn(f"_again_{c}", F.col(f"_{c}").isNotNull() & (F.row_number().over(same) > 1))
        more.append((f"unique:{c}", F.col(f"_again_{c}")))
    for c, parent, pkey in foreign:
        known = tables[parent].select(F.col(pkey).alias("_key"))
        lost = stored_once(df.select(F.col(c).alias("_key")).where("_key is not null").distinct()
                           .join(known, "_key", "left_anti").select(F.col("_key").alias(f"_lost_{c}")), "keys_without_parent")
        rows = rows.join(lost, F.col(f"_{c}") == F.col(f"_lost_{c}"), "left")
        more.append((f"foreign_key:{c}", F.col(f"_lost_{c}").isNotNull()))
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in more])) if more else F.array()
    return rows.select("row_key", F.array_sort(F.concat("reasons", found.cast("array<string>"))).alias("reasons"))


def rejected_rows(ledger: Ledger) -> DataFrame:
    """Rows of the five tables the warehouse schema would reject, with the
    table name, the row's key and all reasons, foreign keys and unique columns included."""
    tables = _tables(ledger)
    return _union([_rejections(df, table, tables).where(F.size("reasons") > 0)
                   .select(F.lit(table).alias("table_name"), "row_key", "reasons")
                   for table, df in tables.items()])
