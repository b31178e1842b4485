"""Data-quality checks derived from the shop's declared constraints.

The exports come from a store whose constraints were switched off, so every
rule may be broken somewhere.  Each check scans a table once and returns its
violations as rows; none of them stops at the first failure.  Where a rule
decides which row survives (uniqueness), the check can also split a table
into kept and rejected rows.

All checks compose from scans, map-side-combined aggregates and anti joins,
so a hot key (one repeated value holding many rows) never gathers in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.sources.schemas import (
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    PRIMARY_KEYS,
    SHIPMENT_STATUSES,
    SHOP_SCHEMAS,
)
from kirana.sources.tables import ShopTables

# Required (NOT NULL) columns per table, besides the key.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("name", "email"),
    "seller": ("seller_name", "contact_email"),
    "category": ("category_name",),
    "product": ("seller_id", "category_id", "product_name", "price", "stock_quantity"),
    "cart": ("user_id", "created_date"),
    "cart_item": ("cart_id", "product_id", "quantity"),
    "shop_order": ("user_id", "order_date", "total_amount", "order_status"),
    "order_item": ("order_id", "product_id", "quantity", "price_at_purchase"),
    "payment": ("order_id", "payment_method", "payment_status", "payment_date"),
    "shipment": ("order_id", "courier_name", "tracking_number", "shipment_status"),
    "review": ("product_id", "user_id", "rating", "review_date"),
    "change_feed": ("ts", "kind"),
}

# Uniqueness rules: (table, columns); the row with the smallest key keeps the value.
UNIQUE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("users", ("email",)),
    ("seller", ("contact_email",)),
    ("category", ("category_name",)),
    ("cart", ("user_id",)),
    ("payment", ("order_id",)),
    ("shipment", ("order_id",)),
    ("shipment", ("tracking_number",)),
    ("review", ("product_id", "user_id")),
)

# Range rules: (table, column, low, high, low inclusive); None means unbounded.
RANGE_RULES: tuple[tuple[str, str, float | None, float | None, bool], ...] = (
    ("seller", "rating", 0, 5, True),
    ("review", "rating", 1, 5, True),
    ("product", "price", 0, None, False),
    ("product", "stock_quantity", 0, None, True),
    ("cart_item", "quantity", 0, None, False),
    ("order_item", "quantity", 0, None, False),
    ("order_item", "price_at_purchase", 0, None, False),
    ("shop_order", "total_amount", 0, None, True),
)

# Closed value sets: (table, column, allowed values).
DOMAIN_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("shop_order", "order_status", ORDER_STATUSES),
    ("payment", "payment_method", PAYMENT_METHODS),
    ("change_feed", "payment_method", PAYMENT_METHODS),
    ("payment", "payment_status", PAYMENT_STATUSES),
    ("change_feed", "payment_status", PAYMENT_STATUSES),
    ("shipment", "shipment_status", SHIPMENT_STATUSES),
    ("change_feed", "shipment_status", SHIPMENT_STATUSES),
)

# References: (child table, column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("product", "seller_id", "seller", "seller_id"),
    ("product", "category_id", "category", "category_id"),
    ("cart", "user_id", "users", "user_id"),
    ("cart_item", "cart_id", "cart", "cart_id"),
    ("cart_item", "product_id", "product", "product_id"),
    ("shop_order", "user_id", "users", "user_id"),
    ("order_item", "order_id", "shop_order", "order_id"),
    ("order_item", "product_id", "product", "product_id"),
    ("payment", "order_id", "shop_order", "order_id"),
    ("shipment", "order_id", "shop_order", "order_id"),
    ("review", "product_id", "product", "product_id"),
    ("review", "user_id", "users", "user_id"),
)

# References that block deleting the parent (ON DELETE RESTRICT).
RESTRICT_EDGES: tuple[tuple[str, str, str], ...] = (
    ("product", "seller_id", "seller"),
    ("product", "category_id", "category"),
    ("cart_item", "product_id", "product"),
    ("order_item", "product_id", "product"),
    ("shop_order", "user_id", "users"),
    ("payment", "order_id", "shop_order"),
    ("shipment", "order_id", "shop_order"),
)

# Declared widths in characters (Unicode code points).
WIDTH_RULES: tuple[tuple[str, str, int], ...] = (
    ("users", "name", 255),
    ("users", "email", 255),
    ("users", "phone", 20),
    ("seller", "seller_name", 255),
    ("seller", "contact_email", 255),
    ("category", "category_name", 255),
    ("product", "product_name", 255),
    ("product", "image_url", 500),
    ("shop_order", "order_status", 50),
    ("payment", "payment_method", 50),
    ("payment", "payment_status", 50),
    ("shipment", "courier_name", 255),
    ("shipment", "tracking_number", 255),
    ("shipment", "shipment_status", 50),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _explode_flags(df: DataFrame, id_col: str, flags: Sequence[tuple[str, Column, Column]],
                   names: tuple[str, str]) -> DataFrame:
    """One output row per row and raised flag, from a single scan.

    ``flags`` holds (label, condition, value) triples; the result has columns
    ``names[0]`` (the label), ``row_id`` and ``names[1]`` (the value).
    """
    structs = [
        F.when(cond, F.struct(F.lit(label).alias("l"), value.alias("v"))) for label, cond, value in flags
    ]
    hits = df.select(F.col(id_col).alias("row_id"), F.filter(F.array(*structs), lambda s: s.isNotNull()).alias("h"))
    return hits.filter(F.size("h") > 0).select(F.explode("h").alias("x"), "row_id").select(
        F.col("x.l").alias(names[0]), "row_id", F.col("x.v").alias(names[1])
    )


def check_primary_keys(t: ShopTables) -> DataFrame:
    """Key values that are null or occur more than once, per table."""
    frames = []
    for name in SHOP_SCHEMAS:
        key = PRIMARY_KEYS[name]
        counts = t[name].groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            counts.filter(F.col("k").isNull() | (F.col("occurrences") > 1)).select(
                F.lit(name).alias("table_name"), F.col("k").cast("string").alias("key_value"), "occurrences"
            )
        )
    return _union(frames)


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, COUNT(*) AS occurrences "
    f"FROM {name} GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1"
    for name, key in PRIMARY_KEYS.items()
)


def _rule_name(table: str, cols: Sequence[str]) -> str:
    return f"{table}.{','.join(cols)}"


def _value_text(cols: Sequence[str]) -> Column:
    return F.col(cols[0]).cast("string") if len(cols) == 1 else F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def split_unique(df: DataFrame, cols: Sequence[str], id_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that keep their value of ``cols`` and rows that clash.

    The row with the smallest ``id_col`` keeps the value; rows with a null in
    any of ``cols`` never clash.  Returns (kept, rejected) where rejected has
    an extra ``kept_id`` column.
    """
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    keepers = df.filter(not_null).groupBy(*cols).agg(F.min(id_col).alias("kept_id"))
    marked = df.join(keepers, list(cols), "left")
    clash = F.col("kept_id").isNotNull() & (F.col(id_col) != F.col("kept_id"))
    kept = marked.filter(~clash | F.col(id_col).isNull()).drop("kept_id")
    rejected = marked.filter(clash)
    return kept.select(*df.columns), rejected.select(*df.columns, "kept_id")


def check_unique_keys(t: ShopTables) -> DataFrame:
    """Rows that break a uniqueness rule, beside the id of the row that keeps the value."""
    frames = []
    for table, cols in UNIQUE_RULES:
        key = PRIMARY_KEYS[table]
        _, rejected = split_unique(t[table].select(key, *cols), cols, key)
        frames.append(rejected.select(
            F.lit(_rule_name(table, cols)).alias("rule"), F.col(key).alias("row_id"),
            _value_text(cols).alias("value"), "kept_id",
        ))
    return _union(frames)


def unique_key_splits(t: ShopTables) -> dict[str, DataFrame]:
    """Per uniqueness rule, the whole rows of its table that keep their value and those that clash."""
    out = {}
    for table, cols in UNIQUE_RULES:
        name = f"{table}_{'_'.join(cols)}"
        out[f"{name}_kept"], out[f"{name}_rejected"] = split_unique(t[table], cols, PRIMARY_KEYS[table])
    return out


def _unique_sql(table: str, cols: Sequence[str]) -> str:
    key = PRIMARY_KEYS[table]
    value = f"CAST({cols[0]} AS VARCHAR)" if len(cols) == 1 else " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    cond = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    partition = ", ".join(cols)
    return (f"SELECT '{_rule_name(table, cols)}' AS rule, row_id, value, kept_id FROM ("
            f"SELECT {key} AS row_id, {value} AS value, MIN({key}) OVER (PARTITION BY {partition}) AS kept_id "
            f"FROM {table} WHERE {cond}) WHERE row_id <> kept_id")


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(_unique_sql(table, cols) for table, cols in UNIQUE_RULES)


def check_not_null(t: ShopTables) -> DataFrame:
    """Null values in required columns; every column of a table flagged in one scan."""
    frames = []
    for table, cols in REQUIRED_COLUMNS.items():
        key = PRIMARY_KEYS[table]
        flags = [(c, F.col(c).isNull(), F.lit(None).cast("string")) for c in cols]
        frames.append(
            _explode_flags(t[table], key, flags, ("column_name", "__v")).select(
                F.lit(table).alias("table_name"), "column_name", "row_id"
            )
        )
    return _union(frames)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, {PRIMARY_KEYS[table]} AS row_id FROM {table} WHERE {c} IS NULL"
    for table, cols in REQUIRED_COLUMNS.items() for c in cols
)


def range_violation(column: str, low, high, low_inclusive: bool) -> Column:
    c = F.col(column)
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((c < F.lit(low)) if low_inclusive else (c <= F.lit(low)))
    if high is not None:
        bad = bad | (c > F.lit(high))
    return c.isNotNull() & bad


def check_ranges(t: ShopTables) -> DataFrame:
    """Values outside the range rules, as plain decimal text; nulls pass."""
    frames = []
    by_table: dict[str, list] = {}
    for table, column, low, high, inclusive in RANGE_RULES:
        by_table.setdefault(table, []).append(
            (f"{table}.{column}", range_violation(column, low, high, inclusive), F.col(column).cast("string"))
        )
    for table, flags in by_table.items():
        frames.append(_explode_flags(t[table], PRIMARY_KEYS[table], flags, ("rule", "value")))
    return _union(frames).select("rule", "row_id", "value")


def _range_sql(table, column, low, high, inclusive) -> str:
    parts = []
    if low is not None:
        parts.append(f"{column} {'<' if inclusive else '<='} {low}")
    if high is not None:
        parts.append(f"{column} > {high}")
    return (f"SELECT '{table}.{column}' AS rule, {PRIMARY_KEYS[table]} AS row_id, CAST({column} AS VARCHAR) AS value "
            f"FROM {table} WHERE {column} IS NOT NULL AND ({' OR '.join(parts)})")


CHECK_RANGES_SQL = "\nUNION ALL\n".join(_range_sql(*rule) for rule in RANGE_RULES)


def check_domains(t: ShopTables) -> DataFrame:
    """Status and method values outside their closed sets (exact match; nulls pass)."""
    by_table: dict[str, list] = {}
    for table, column, allowed in DOMAIN_RULES:
        c = F.col(column)
        by_table.setdefault(table, []).append((f"{table}.{column}", c.isNotNull() & ~c.isin(*allowed), c))
    frames = [_explode_flags(t[table], PRIMARY_KEYS[table], flags, ("rule", "value"))
              for table, flags in by_table.items()]
    return _union(frames).select("rule", "row_id", "value")


CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}.{column}' AS rule, {PRIMARY_KEYS[table]} AS row_id, {column} AS value FROM {table} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN ({', '.join(repr(v) for v in allowed)})"
    for table, column, allowed in DOMAIN_RULES
)


def check_foreign_keys(t: ShopTables) -> DataFrame:
    """Child rows whose non-null reference names no parent row."""
    frames = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        parents = t[parent].select(F.col(parent_key).alias(column)).distinct()
        orphans = t[child].filter(F.col(column).isNotNull()).select(PRIMARY_KEYS[child], column).join(
            parents, column, "left_anti"
        )
        frames.append(orphans.select(
            F.lit(f"{child}.{column}").alias("reference"), F.col(PRIMARY_KEYS[child]).alias("row_id"),
            F.col(column).alias("missing_id"),
        ))
    return _union(frames)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{column}' AS reference, c.{PRIMARY_KEYS[child]} AS row_id, c.{column} AS missing_id "
    f"FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{column})"
    for child, column, parent, parent_key in FOREIGN_KEYS
)


def check_widths(t: ShopTables) -> DataFrame:
    """Text values longer than their declared width, in characters."""
    by_table: dict[str, list] = {}
    for table, column, width in WIDTH_RULES:
        n = F.char_length(F.col(column))
        by_table.setdefault(table, []).append((f"{table}.{column}", n > F.lit(width), n))
    frames = [_explode_flags(t[table], PRIMARY_KEYS[table], flags, ("rule", "length"))
              for table, flags in by_table.items()]
    return _union(frames).select("rule", "row_id", F.col("length").cast("int").alias("length"))


CHECK_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}.{column}' AS rule, {PRIMARY_KEYS[table]} AS row_id, CAST(length({column}) AS INTEGER) AS length "
    f"FROM {table} WHERE length({column}) > {width}"
    for table, column, width in WIDTH_RULES
)


def restricted_deletes(t: ShopTables) -> DataFrame:
    """For every parent row, the child tables whose rows would block deleting it."""
    frames = []
    for child, column, parent in RESTRICT_EDGES:
        parent_key = PRIMARY_KEYS[parent]
        counts = t[child].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("parent_id")).agg(
            F.count(F.lit(1)).alias("blocking_rows")
        )
        parents = t[parent].select(F.col(parent_key).alias("parent_id"))
        frames.append(parents.join(counts, "parent_id").select(
            F.lit(parent).alias("parent_table"), "parent_id", F.lit(f"{child}.{column}").alias("edge"), "blocking_rows"
        ))
    return _union(frames)


RESTRICTED_DELETES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{parent}' AS parent_table, p.{PRIMARY_KEYS[parent]} AS parent_id, '{child}.{column}' AS edge, "
    f"c.n AS blocking_rows FROM {parent} p JOIN (SELECT {column} AS k, COUNT(*) AS n FROM {child} "
    f"WHERE {column} IS NOT NULL GROUP BY {column}) c ON c.k = p.{PRIMARY_KEYS[parent]}"
    for child, column, parent in RESTRICT_EDGES
)


def _row_rule_flags(table: str) -> list[tuple[str, Column]]:
    """(check, condition) for every row-level rule of ``table``: required, range, domain, width."""
    flags: list[tuple[str, Column]] = [("not_null", F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(table, ())]
    flags += [("range", range_violation(column, low, high, inclusive))
              for tbl, column, low, high, inclusive in RANGE_RULES if tbl == table]
    flags += [("domain", F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
              for tbl, column, allowed in DOMAIN_RULES if tbl == table]
    flags += [("width", F.char_length(F.col(column)) > F.lit(width))
              for tbl, column, width in WIDTH_RULES if tbl == table]
    return flags


def quality_report(t: ShopTables) -> DataFrame:
    """Violation counts per table and check, over every rule above.

    All row-level rules of a table (required columns, ranges, domains and
    widths) are counted in one scan of that table; keys and references need
    their own aggregation or anti join.
    """
    parts = []
    for table in SHOP_SCHEMAS:
        flags = _row_rule_flags(table)
        if not flags:
            continue
        checks = sorted({check for check, _ in flags})
        counts = t[table].agg(*[
            F.sum(sum((F.coalesce(cond, F.lit(False)).cast("long") for c, cond in flags if c == check),
                      F.lit(0).cast("long"))).alias(check)
            for check in checks
        ])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(check).alias("check"), F.col(check).alias("violations")) for check in checks
        ])).alias("x")).select(F.lit(table).alias("table_name"), "x.check", "x.violations")
        parts.append(stacked)
    parts += [
        check_primary_keys(t).groupBy("table_name").agg(F.sum("occurrences").alias("violations"))
        .withColumn("check", F.lit("primary_key")),
        check_unique_keys(t).groupBy(F.split(F.col("rule"), r"\.").getItem(0).alias("table_name"))
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("check", F.lit("unique")),
        check_foreign_keys(t).groupBy(F.split(F.col("reference"), r"\.").getItem(0).alias("table_name"))
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("check", F.lit("foreign_key")),
    ]
    out = _union([p.select("table_name", "check", F.col("violations").cast("bigint").alias("violations"))
                  for p in parts])
    return out.filter(F.col("violations") > 0)


def _count_by_table(sql: str, table_expr: str, check: str, measure: str = "COUNT(*)") -> str:
    return (f"SELECT {table_expr} AS table_name, '{check}' AS \"check\", CAST({measure} AS BIGINT) AS violations "
            f"FROM ({sql}) GROUP BY 1")


QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _count_by_table(CHECK_PRIMARY_KEYS_SQL, "table_name", "primary_key", "SUM(occurrences)"),
    _count_by_table(CHECK_UNIQUE_KEYS_SQL, "split_part(rule, '.', 1)", "unique"),
    _count_by_table(CHECK_NOT_NULL_SQL, "table_name", "not_null"),
    _count_by_table(CHECK_RANGES_SQL, "split_part(rule, '.', 1)", "range"),
    _count_by_table(CHECK_DOMAINS_SQL, "split_part(rule, '.', 1)", "domain"),
    _count_by_table(CHECK_FOREIGN_KEYS_SQL, "split_part(reference, '.', 1)", "foreign_key"),
    _count_by_table(CHECK_WIDTHS_SQL, "split_part(rule, '.', 1)", "width"),
])
