"""Delete cascades and constraint reports, both driven by the schema registry.

Both walk the foreign keys declared in :mod:`learnlake.schemas`; every step
is a semi, anti or left join on one key, so each shuffle moves one key
column of the child table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake import schemas


def _children(name: str, present: set[str]):
    for t in schemas.TABLES.values():
        if t.name not in present:
            continue
        for fk in t.foreign:
            if fk.table == name:
                yield t.name, fk


def delete_cascade(tables: dict[str, DataFrame], table: str, ids: DataFrame) -> tuple[dict, DataFrame]:
    """Delete ``ids`` from ``table`` and apply the cascade and set-null rules transitively.

    Returns (new tables, report) where the report has one row per given table:
    ``deleted`` rows removed and ``nulled`` rows whose reference became NULL.
    A table reached by two routes gets the union of both deletions.  Fails if
    rows that stay refer to a deleted one by a key whose rule is "no action".
    """
    present = set(tables)
    key = lambda name: list(schemas.table(name).key)
    deleted: dict[str, DataFrame] = {table: tables[table].join(ids, "id", "left_semi").select(*key(table))}
    nulls: dict[str, list] = {}
    queue = [table]
    while queue:
        parent = queue.pop(0)
        gone = deleted[parent]
        for child, fk in _children(parent, present):
            if fk.on_delete == schemas.CASCADE:
                hit = tables[child].join(gone.select(F.col("id").alias(fk.column)), fk.column, "left_semi").select(*key(child))
                deleted[child] = hit if child not in deleted else deleted[child].unionByName(hit).distinct()
                queue.append(child)
            elif fk.on_delete == schemas.SET_NULL:
                nulls.setdefault(child, []).append((fk.column, parent))
    new_tables = dict(tables)
    for name, gone in deleted.items():
        new_tables[name] = tables[name].join(gone, key(name), "left_anti").select(tables[name].columns)
    for parent, gone in deleted.items():
        for child, fk in _children(parent, present):
            if fk.on_delete == schemas.NO_ACTION and not new_tables[child].join(
                    gone.select(F.col("id").alias(fk.column)), fk.column, "left_semi").isEmpty():
                raise ValueError(f"{child}.{fk.column} still refers to deleted rows of {parent}")
    report_parts = []
    for name in tables:
        t = new_tables[name]
        nulled_flag = F.lit(False)
        for column, parent in nulls.get(name, []):
            marker = f"_gone_{column}"
            t = t.join(deleted[parent].select(F.col("id").alias(column), F.lit(True).alias(marker)), column, "left")
            nulled_flag = nulled_flag | F.coalesce(F.col(marker), F.lit(False))
            t = t.withColumn(column, F.when(F.col(marker), F.lit(None).cast(schemas.ID)).otherwise(F.col(column)))
        t = t.withColumn("_nulled", nulled_flag)
        new_tables[name] = t.select(*tables[name].columns)
        removed = (
            deleted[name].agg(F.count(F.lit(1))).scalar() if name in deleted else F.lit(0).cast("bigint")
        )
        report_parts.append(
            t.agg(F.count_if(F.col("_nulled")).cast("bigint").alias("nulled")).select(
                F.lit(name).alias("table_name"), removed.cast("bigint").alias("deleted"), "nulled"
            )
        )
    report = report_parts[0]
    for p in report_parts[1:]:
        report = report.unionByName(p)
    return new_tables, report


def without_accounts(tables: dict[str, DataFrame], user_ids: DataFrame) -> dict[str, DataFrame]:
    """The tables without the accounts ``user_ids`` (column ``id``) and the rows that belong to them.

    Progress goes with its enrollment.  Rows that name no student stay.
    """
    gone = user_ids.select("id").distinct()
    students = gone.withColumnRenamed("id", "student_id")
    kept = {}
    for name, table in tables.items():
        if name in ("auth_users", "profiles"):
            kept[name] = table.join(gone, "id", "left_anti")
        elif name == "module_progress":
            left = tables["enrollments"].join(students, "student_id", "left_semi").select(F.col("id").alias("enrollment_id"))
            kept[name] = table.join(left, "enrollment_id", "left_anti")
        else:
            kept[name] = table.join(students, "student_id", "left_anti")
        kept[name] = kept[name].select(table.columns)
    return kept


def validate_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of NOT NULL, enum, primary key, unique key and foreign key rules.

    One row per violation: (table_name, rule, key, detail).  NULLs pass unique
    and foreign-key checks.  For a feed delivered at least once, repeated ids
    are only a violation when the copies differ.
    """
    parts = []
    for name, df in tables.items():
        t = schemas.table(name)
        key_text = F.concat_ws(",", *[F.col(k).cast("string") for k in t.key])
        # every row-level rule of the table in one scan: an array of the row's violations
        checks = [(F.col(c).isNull(), f"not null {c}", F.lit(None).cast("string"))
                  for c in t.not_null if c in df.columns]
        checks += [(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), f"enum {c}", F.col(c).cast("string"))
                   for c, allowed in t.enums.items()]
        if checks:
            found = F.filter(
                F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), detail.alias("detail")))
                          for cond, rule, detail in checks]),
                lambda x: x.isNotNull(),
            )
            parts.append(df.select(key_text.alias("key"), F.explode(found).alias("_v")).select(
                F.lit(name).alias("table_name"), F.col("_v.rule").alias("rule"), "key",
                F.col("_v.detail").alias("detail")))
        if name in schemas.AT_LEAST_ONCE:
            dup = df.groupBy(*t.key).agg(F.count_distinct(F.struct(*df.columns)).alias("_n")).where(F.col("_n") > 1)
            rule = "primary key (copies differ)"
        else:
            dup = df.groupBy(*t.key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            rule = "primary key"
        parts.append(dup.select(
            F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
            F.concat_ws(",", *[F.col(k).cast("string") for k in t.key]).alias("key"),
            F.col("_n").cast("string").alias("detail")))
        for cols in t.unique:
            cond = None
            for c in cols:
                cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
            dup = df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            parts.append(dup.select(
                F.lit(name).alias("table_name"), F.lit("unique " + ",".join(cols)).alias("rule"),
                F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key"),
                F.col("_n").cast("string").alias("detail")))
        for fk in t.foreign:
            if fk.table not in tables:
                continue
            parent = tables[fk.table].select(F.col(fk.ref_column).alias(fk.column))
            orphans = df.where(F.col(fk.column).isNotNull()).join(parent, fk.column, "left_anti")
            parts.append(orphans.select(
                F.lit(name).alias("table_name"), F.lit(f"foreign key {fk.column} -> {fk.table}").alias("rule"),
                key_text.alias("key"), F.col(fk.column).cast("string").alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
