"""Checks that find rows violating the declared constraints.

Every violation starts with the columns in `VIOLATION_COLUMNS`. The checks cover whichever of the
fifteen entities are present in the given tables and return no rows for valid data.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillworks.functions.rules import (
    any_of,
    breaks,
    text_size_sql,
    get_field_constraints,
)
from tillworks.functions.text import folded
from tillworks.operators.joins import splittable_join, union_all, will_broadcast
from tillworks.schema import ENTITIES, FOREIGN_KEYS, Entity, Field, ForeignKey, Tables
from tillworks.session import run_concurrently
from tillworks.sources.dataset import select_columns
from tillworks.sources.scratch import materialize

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]
VALUE_RULES = ("not_null", "length", "enum", "range", "json")


def finding(name: str, rule: str, column: str) -> list[Column]:
    """Build the `VIOLATION_COLUMNS` expressions for an entity row that violates a rule."""
    expressions = (f"'{name}'", f"'{rule}'", f"'{column}'", ENTITIES[name].key)
    return [
        F.expr(f"{expr} AS {alias}")
        for expr, alias in zip(expressions, VIOLATION_COLUMNS)
    ]


def _entities(tables: Tables) -> list[Entity]:
    return [entity for name, entity in ENTITIES.items() if name in tables]


def _scan_for_violations(
    df: DataFrame, name: str, checks: Sequence[tuple[Field, str, Column]]
) -> DataFrame:
    """Evaluate (field, rule, violation condition) checks in a single scan."""
    violations = [
        F.when(condition, _violation_struct(field, rule))
        for field, rule, condition in checks
    ]
    key = F.col(ENTITIES[name].key).alias("row_key")
    return (
        df.where(any_of(condition for _, _, condition in checks))
        .select(F.lit(name).alias("table_name"), key, F.inline(F.array(violations)))
        .where("rule IS NOT NULL")
        .selectExpr(*VIOLATION_COLUMNS, "detail")
    )


def _violation_struct(field: Field, rule: str) -> Column:
    detail_sql = text_size_sql(field) if rule == "length" else field.name
    return F.expr(
        f"('{rule}' AS rule, '{field.name}' AS column_name, string({detail_sql}) AS detail)"
    )


def _declared_rules(
    fields: Iterable[Field], rules: Collection[str], inserting: bool = False
) -> list:
    return [
        (field, rule)
        for field in fields
        for rule in get_field_constraints(field, inserting)
        if rule in rules
    ]


def find_value_violations(
    df: DataFrame,
    name: str,
    rules: Collection[str] = VALUE_RULES,
    inserting: bool = False,
) -> DataFrame:
    """Find values that violate a column constraint. `detail` is the value, or its size if too long."""
    fields = [field for field in ENTITIES[name].fields if field.name in df.columns]
    constraints = _declared_rules(fields, rules, inserting)
    return _scan_for_violations(
        df, name, [(field, rule, breaks(field, rule)) for field, rule in constraints]
    )


def find_cast_violations(df: DataFrame, name: str) -> DataFrame:
    """Find values that cannot be cast to their declared type, such as numbers that overflow."""
    checks = []
    for field in map(ENTITIES[name].field, df.columns):
        value = F.col(field.name)
        checks.append(
            (field, "type", value.isNotNull() & value.try_cast(field.type).isNull())
        )
    return _scan_for_violations(df, name, checks)


def check_values(tables: Tables, rules: Collection[str] = VALUE_RULES) -> DataFrame:
    """Check the selected `VALUE_RULES` with one scan per table and deduplicate the violations."""
    violations = []
    for entity in _entities(tables):
        checked_columns = [
            field.name for field, _ in _declared_rules(entity.fields, rules)
        ]
        if checked_columns:
            df = select_columns(
                tables, entity.name, *dict.fromkeys([entity.key, *checked_columns])
            )
            violations.append(find_value_violations(df, entity.name, rules))
    return union_all(violations).distinct()


def check_not_null(tables: Tables) -> DataFrame:
    """Find nulls in required columns."""
    return check_values(tables, ["not_null"]).select(VIOLATION_COLUMNS)


def check_ranges(tables: Tables) -> DataFrame:
    """Find out-of-range values: ratings below 1 or above 5."""
    bad_value = F.col("detail").cast("int").alias("bad_value")
    return check_values(tables, ["range"]).select(*VIOLATION_COLUMNS, bad_value)


def check_enums(tables: Tables) -> DataFrame:
    """Find values that match none of their column's allowed enum values, ignoring case."""
    return check_values(tables, ["enum"]).withColumnRenamed("detail", "bad_value")


def check_types(tables: Tables) -> DataFrame:
    """Find strings that exceed their column's maximum length."""
    actual_size = F.col("detail").cast("int").alias("actual_size")
    return check_values(tables, ["length"]).select(*VIOLATION_COLUMNS, actual_size)


def check_json(tables: Tables) -> DataFrame:
    """Find payments whose gateway response is not valid JSON, along with their order IDs."""
    field = ENTITIES["payments"].field("gateway_response")
    invalid_payments = tables["payments"].where(breaks(field, "json"))
    return invalid_payments.select(
        *finding("payments", "json", field.name), "order_id"
    ).distinct()


def _extract_keys(
    tables: Tables, entity: Entity, links: Sequence[ForeignKey]
) -> DataFrame:
    """Extract each entity row's primary key and its foreign keys in `links` in a single scan."""
    parents = [
        fk.parent for fk in links if fk.child == entity.name and fk.parent in tables
    ]
    table_names = [entity.name, *parents]
    key_columns = [ENTITIES[name].key for name in table_names]
    df = select_columns(tables, entity.name, *dict.fromkeys(key_columns))
    if len(key_columns) > 1:
        keys = df.select(F.posexplode(F.array(key_columns)).alias("place", "row_key"))
    else:
        keys = df.selectExpr("0 AS place", f"{entity.key} AS row_key")
    entity_index = F.lit([list(ENTITIES).index(name) for name in table_names])[
        F.col("place")
    ]
    return keys.select(
        entity_index.alias("entity"), "row_key", F.expr("place = 0 AS is_own")
    )


def find_key_anomalies(tables: Tables, links: Sequence[ForeignKey] = ()) -> DataFrame:
    """Find primary keys that are null, duplicated, or referenced through `links` but missing.

    `entity` is the index of the key's table in `ENTITIES`, and `occurrences` is the number of rows
    in that table with the key. Only these keys can violate a primary or foreign key constraint.
    """
    return (
        union_all(_extract_keys(tables, entity, links) for entity in _entities(tables))
        .where("is_own OR row_key IS NOT NULL")
        .groupBy("row_key", "entity")
        .agg(F.count_if("is_own").alias("occurrences"))
        .where("occurrences != 1 OR row_key IS NULL")
    )


def check_primary_keys(tables: Tables, irregular: DataFrame | None = None) -> DataFrame:
    """Find null or duplicate primary keys, with their number of `occurrences`.

    `irregular` is an optional precomputed result of `find_key_anomalies` for the same tables.
    """
    anomalies = find_key_anomalies(tables) if irregular is None else irregular
    return anomalies.where("occurrences > 0").select(
        F.lit(list(ENTITIES))[F.col("entity")].alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.lit([entity.key for entity in ENTITIES.values()])[F.col("entity")].alias(
            "column_name"
        ),
        "row_key",
        "occurrences",
    )


def find_unique_violations(
    df: DataFrame, name: str, unique_columns: Sequence[str]
) -> DataFrame:
    """Find rows that share a unique key value. `first_key` is each group's lowest primary key."""
    entity = ENTITIES[name]
    normalized = {
        column: folded(column)
        for column in unique_columns
        if entity.field(column).type == StringType()
    }
    values = (
        df.select(entity.key, *unique_columns)
        .dropna(subset=list(unique_columns))
        .withColumns(normalized)
    )
    duplicate_groups = (
        values.groupBy(*unique_columns)
        .agg(F.min(entity.key).alias("first_key"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return splittable_join(values, duplicate_groups, unique_columns).select(
        *finding(name, "unique", ",".join(unique_columns)), "first_key"
    )


def check_unique(tables: Tables) -> DataFrame:
    """Find unique constraint violations, ignoring case and accents in strings. Nulls never match."""
    return union_all(
        find_unique_violations(tables[entity.name], entity.name, unique_columns)
        for entity in _entities(tables)
        for unique_columns in entity.unique
    )


def find_missing_parents(
    child_dfs: Iterable[DataFrame], parent_df: DataFrame, key: str
) -> DataFrame:
    """Materialize the distinct foreign key values that have no matching parent row.

    The result is usually small, in which case orphan rows can be found without shuffling them.
    """
    referenced_keys = (
        union_all(df.select(key) for df in child_dfs).where(F.isnotnull(key)).distinct()
    )
    return materialize(referenced_keys.join(parent_df.select(key), key, "left_anti"))


def _find_orphans(
    df: DataFrame, name: str, missing_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return violations for rows whose foreign key value is in `missing_keys` for that column.

    All columns are checked in one scan, unless that would carry them through each other's shuffles.
    """
    if len(missing_keys) > 1 and not all(map(will_broadcast, missing_keys.values())):
        return union_all(
            _find_orphans(df, name, {column: keys})
            for column, keys in missing_keys.items()
        )
    key_aliases = {column: f"_missing_{column}" for column in missing_keys}
    for column, key_alias in key_aliases.items():
        df = df.join(
            missing_keys[column].toDF(key_alias),
            F.col(column) == F.col(key_alias),
            "left",
        )
    violations = [
        F.struct(
            *finding(name, "foreign_key", column), F.col(key_alias).alias("missing_key")
        )
        for column, key_alias in key_aliases.items()
    ]
    orphans = df.dropna("all", subset=list(key_aliases.values()))
    return orphans.select(F.inline(F.array(violations))).where(
        "missing_key IS NOT NULL"
    )


def check_foreign_keys(
    tables: Tables,
    links: Sequence[ForeignKey] = FOREIGN_KEYS,
    irregular: DataFrame | None = None,
) -> DataFrame:
    """Find rows whose foreign key, reported as `missing_key`, has no parent. Nulls are allowed.

    `irregular` is an optional precomputed result of `find_key_anomalies` for the same tables and
    links. When provided, the search for missing parents is limited to those keys.
    """
    links = [fk for fk in links if fk.child in tables and fk.parent in tables]

    def find_missing_keys(parent: str) -> DataFrame:
        key = ENTITIES[parent].key
        if irregular is None:
            child_dfs = [tables[fk.child] for fk in links if fk.parent == parent]
            return find_missing_parents(child_dfs, tables[parent], key)
        anomalies = irregular.where(F.col("entity") == list(ENTITIES).index(parent))
        anomalies = anomalies.withColumnRenamed("row_key", key)
        return find_missing_parents(
            [anomalies], anomalies.where("occurrences > 0"), key
        )

    def find_table_orphans(child: str) -> DataFrame:
        missing_by_column = {
            fk.column: missing_by_parent[fk.parent] for fk in links if fk.child == child
        }
        return _find_orphans(tables[child], child, missing_by_column)

    parents = sorted({fk.parent for fk in links})
    spark = tables[parents[0]].sparkSession
    missing_by_parent = dict(
        zip(parents, run_concurrently(spark, find_missing_keys, parents))
    )
    return union_all(
        map(find_table_orphans, sorted({fk.child for fk in links}))
    ).distinct()


def check_all(tables: Tables) -> DataFrame:
    """Union the violations from all checks, casting each check's extra column to a `detail` string."""
    key_anomalies = materialize(find_key_anomalies(tables, FOREIGN_KEYS))
    checks = (
        check_values,
        partial(check_primary_keys, irregular=key_anomalies),
        # Materialize separately, or Spark replans all checks after each of this check's many stages.
        lambda tables: materialize(check_unique(tables)),
        partial(check_foreign_keys, irregular=key_anomalies),
    )
    spark = next(iter(tables.values())).sparkSession
    return union_all(
        violations.select(
            *VIOLATION_COLUMNS,
            F.col(violations.columns[-1]).cast("string").alias("detail"),
        )
        for violations in run_concurrently(spark, lambda check: check(tables), checks)
    )
