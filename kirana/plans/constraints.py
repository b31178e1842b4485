"""Clean tables that keep all declared constraints together.

The result is what a store with its constraints switched on would hold after
inserting the tables parents first, row by row in key order.  A refused row
holds no value and is no parent, so its unique values stay free for later rows
and the rows that name it are refused in turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kirana.operators import quality
from kirana.plans.results import JobResult
from kirana.session import cut_lineage
from kirana.sources.schemas import PRIMARY_KEYS
from kirana.sources.tables import ShopTables

INSERT_ORDER = ("category", "seller", "users", "product", "cart", "cart_item", "shop_order", "order_item", "payment", "shipment",
                "review")
#: Up to so many rows in conflict over several values are settled in one ordered pass; more take further rounds first.
ORDERED_ROWS = 200_000


def _failed_row_check(table: str) -> Column:
    """The first check that a row fails by itself, or null."""
    def any_of(conditions: list[Column]) -> Column:
        found = F.lit(False)
        for c in conditions:
            found = found | F.coalesce(c, F.lit(False))
        return found

    missing = [F.col(c).isNull() for c in quality.REQUIRED_COLUMNS[table]]
    wide = [F.char_length(c) > width for name, c, width in quality.WIDTH_RULES if name == table]
    outside = [quality.range_violation(*rule[1:]) for rule in quality.RANGE_RULES if rule[0] == table]
    unknown = [~F.col(c).isin(*allowed) for name, c, allowed in quality.DOMAIN_RULES if name == table]
    return F.when(any_of(missing), "not_null").when(any_of(wide), "width").when(any_of(outside), "range").when(any_of(unknown), "domain")


def _firsts(rows: DataFrame, value: str) -> DataFrame:
    return rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.min("place").alias(f"first_{value}"))


def _ordered_pass(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Places of the rows kept when each in turn takes its values if all are free."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken: set = set()
        for batch in batches:
            kept = []
            for place, *own in zip(*(c.to_pylist() for c in batch.columns)):
                held = {(i, v) for i, v in enumerate(own) if v is not None}
                if not held & taken:
                    taken |= held
                    kept.append(place)
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64())], names=["place"])

    schema = StructType([StructField("place", LongType())])
    return rows.select("place", *values).repartition(1).sortWithinPartitions("place").mapInArrow(run, schema)


def first_come(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Places of the rows kept when rows in order of ``place`` are refused if an earlier kept one has an equal value.

    With one value that is the first row of each.  With several, a round keeps
    the rows that are first in all of theirs and refuses what these exclude.
    """
    if len(values) == 1:
        alone = rows.where(F.col(values[0]).isNull()).select("place")
        return _firsts(rows, values[0]).select(F.col(f"first_{values[0]}").alias("place")).unionByName(alone)
    kept, left = None, rows.select("place", *values)
    while True:
        marked = left
        for v in values:
            marked = marked.join(_firsts(left, v), v, "left")
        first = F.lit(True)
        for v in values:
            first = first & F.coalesce(F.col(f"first_{v}") == F.col("place"), F.lit(True))
        marked = cut_lineage(marked.select("place", *values, first.alias("first")))
        now = marked.where("first").select("place")
        kept = now if kept is None else kept.unionByName(now)
        left = marked.where("not first").drop("first")
        for v in values:
            left = left.join(marked.where("first").select(v), v, "left_anti")
        left = cut_lineage(left.select("place", *values))
        if left.limit(ORDERED_ROWS + 1).count() <= ORDERED_ROWS:
            return kept.unionByName(_ordered_pass(left, values))


def _enforce(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows with the check that refuses them in ``check``, or null."""
    key, columns = PRIMARY_KEYS[table], rows.columns
    rules = [cols for name, cols in quality.UNIQUE_RULES if name == table]
    if rules:
        # The place tells equal rows apart; larger ids come later.
        rows = rows.orderBy(key, *[c for c in columns if c != key]).withColumn("place", F.monotonically_increasing_id())
    judged, orphan = rows.withColumn("check", _failed_row_check(table)), F.lit(False)
    for child, column, parent, parent_key in quality.FOREIGN_KEYS:
        if child == table:
            known = parents[parent].select(F.col(parent_key).alias(column), F.lit(True).alias(f"has_{column}"))
            judged = judged.join(known, column, "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(f"has_{column}").isNull())
    if not rules:
        return judged.withColumn("check", F.coalesce("check", F.when(orphan, "foreign_key"))).select(*columns, "check")
    values = {f"value{i}": F.to_json(F.struct(*cols)) if len(cols) > 1 else F.col(cols[0]).cast("string") for i, cols in enumerate(rules)}
    whole = cut_lineage(judged.select(*columns, "place", "check", orphan.alias("orphan"), *[v.alias(name) for name, v in values.items()]))
    # Rows are judged by their values alone, so whole rows only meet the few that are refused.
    judged = whole.select("place", "check", "orphan", *values)
    kept = cut_lineage(first_come(judged.where("check is null and not orphan"), list(values)).withColumn("kept", F.lit(True)))
    judged, held = judged.join(kept, "place", "left"), F.lit(False)
    for v in values:
        judged = judged.join(judged.where("kept").select(v, F.col("place").alias(f"holder_{v}")), v, "left")
        held = held | F.coalesce(F.col(f"holder_{v}") < F.col("place"), F.lit(False))
    check = F.coalesce("check", F.when(F.col("kept"), F.lit(None)).when(held, "unique").otherwise("foreign_key"))
    refused = judged.select("place", check.alias("check")).where("check is not null")
    return whole.drop("check").join(refused, "place", "left").select(*columns, "check")


def enforce_constraints(t: ShopTables) -> JobResult:
    """One row per refused row with the first check that it fails; the tables hold the rows kept, unchanged."""
    parents: dict[str, DataFrame] = {}
    tables: dict[str, DataFrame] = {}
    refused = None
    for table in INSERT_ORDER:
        judged = cut_lineage(_enforce(t[table], table, parents))
        tables[table] = judged.where("check is null").drop("check")
        parents[table] = tables[table].select(PRIMARY_KEYS[table]).distinct()
        found = judged.where("check is not null").select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_id"), "check")
        refused = found if refused is None else refused.unionByName(found)
    return JobResult(refused, {**tables, "refused": refused})
