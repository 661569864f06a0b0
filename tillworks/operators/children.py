"""Aggregate and join child entities (images, payments, shipments) in either storage layout.

Landing data nests them as arrays in their parent rows, so no shuffle is needed. A loaded dataset
stores them as separate tables, which are aggregated and joined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import money, zero_if_null
from tillworks.schema import ENTITIES, Tables
from tillworks.sources.dataset import is_landed
from tillworks.sources.landing import NESTED_ENTITIES, element_schema, read_with_nested

ChildExpression = Callable[[Column], Column]


class ChildAggregate(NamedTuple):
    """A per-parent aggregate, defined both over a nested array and over child rows."""

    of_list: Callable[[Column], Column]
    of_rows: ChildExpression


def count_where(predicate: ChildExpression) -> ChildAggregate:
    """Count the children that match `predicate`."""
    return ChildAggregate(
        lambda children: F.array_size(F.filter(children, predicate)).cast("long"),
        lambda child: F.count_if(predicate(child)),
    )


def money_total(amount: ChildExpression) -> ChildAggregate:
    """Sum the children's non-null amounts."""

    def add_amount(acc: Column, child: Column) -> Column:
        return money(acc + zero_if_null(amount(child)))

    return ChildAggregate(
        lambda children: F.aggregate(children, money(F.lit(0)), add_amount),
        lambda child: F.sum(amount(child)),
    )


def lowest(value: ChildExpression) -> ChildAggregate:
    """Take the minimum of the children's non-null values."""
    return ChildAggregate(
        lambda children: F.array_min(F.transform(children, value)),
        lambda child: F.min(value(child)),
    )


def highest(value: ChildExpression) -> ChildAggregate:
    """Take the maximum of the children's non-null values."""
    return ChildAggregate(
        lambda children: F.array_max(F.transform(children, value)),
        lambda child: F.max(value(child)),
    )


def first_where(predicate: ChildExpression) -> ChildAggregate:
    """Select the first child matching `predicate`, in array order if nested, else in key order."""
    return ChildAggregate(
        lambda children: F.get(F.filter(children, predicate), 0),
        lambda child: F.min(F.when(predicate(child), child)),
    )


def summarize_children(
    tables: Tables, name: str, columns: Sequence[str], **aggregates: ChildAggregate
) -> DataFrame:
    """Return parent rows with aggregates of child `columns`, which may be null without children."""
    parent, array_column = NESTED_ENTITIES[name]
    if is_landed(tables, parent, name):
        array_exprs = {
            alias: agg.of_list(F.col(array_column)) for alias, agg in aggregates.items()
        }
        nested = read_with_nested(tables.spark, tables.manifest.landing, name, columns)
        return nested.withColumns(array_exprs).drop(array_column)
    join_key = ENTITIES[parent].key
    child = F.struct(element_schema(name, columns).names)
    agg_exprs = [agg.of_rows(child).alias(alias) for alias, agg in aggregates.items()]
    return tables[parent].join(
        tables[name].groupBy(join_key).agg(*agg_exprs), join_key, "left"
    )


def with_parent(
    tables: Tables, name: str, columns: Sequence[str], *parent_columns: str
) -> DataFrame:
    """Return `columns` from each child row along with `parent_columns` from its parent."""
    parent, array_column = NESTED_ENTITIES[name]
    if is_landed(tables, parent, name):
        nested = read_with_nested(tables.spark, tables.manifest.landing, name, columns)
        df = nested.selectExpr(
            *parent_columns, f"inline(array_compact({array_column}))"
        )
    else:
        join_key = ENTITIES[parent].key
        df = tables[name].join(
            tables[parent].select(join_key, *parent_columns), join_key
        )
    return df.select(*columns, *parent_columns)
