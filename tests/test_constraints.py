"""Tables that keep all constraints, against inserting row by row."""

from __future__ import annotations

import re

import pytest

from kirana.operators import quality
from kirana.plans import constraints
from kirana.sources.schemas import PRIMARY_KEYS
from kirana.sources.tables import ShopTables


def insert_all(t: ShopTables) -> dict:
    """Refused rows by (table, id, check) and the number of rows kept per table."""
    refused, keys, counts = [], {}, {}
    for table in constraints.INSERT_ORDER:
        key, taken, keys[table], counts[table] = PRIMARY_KEYS[table], set(), set(), 0
        for row in t[table].orderBy(key, *[c for c in t[table].columns if c != key]).collect():
            values = {(cols, tuple(row[c] for c in cols)) for name, cols in quality.UNIQUE_RULES if name == table and all(row[c] is not None for c in cols)}
            if any(row[c] is None for c in quality.REQUIRED_COLUMNS[table]):
                check = "not_null"
            elif any(name == table and len(row[c] or "") > width for name, c, width in quality.WIDTH_RULES):
                check = "width"
            elif any(name == table and row[c] is not None and (row[c] < low or row[c] == low and not inclusive or high is not None and row[c] > high)
                     for name, c, low, high, inclusive in quality.RANGE_RULES):
                check = "range"
            elif any(name == table and row[c] is not None and row[c] not in allowed for name, c, allowed in quality.DOMAIN_RULES):
                check = "domain"
            elif values & taken:
                check = "unique"
            elif any(name == table and row[c] is not None and row[c] not in keys[parent] for name, c, parent, _ in quality.FOREIGN_KEYS):
                check = "foreign_key"
            else:
                taken |= values
                keys[table].add(row[key])
                counts[table] += 1
                continue
            refused.append((table, row[key], check))
    return {"refused": sorted(refused, key=str), "kept": counts}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_result_equals_inserting_row_by_row_and_refuses_nothing_again(spark, request, which):
    t = ShopTables.read(spark, request.getfixturevalue(which))
    result = constraints.enforce_constraints(t)
    kept = {name: result[name] for name in constraints.INSERT_ORDER}
    assert {"refused": sorted(map(tuple, result.report.collect()), key=str), "kept": {n: df.count() for n, df in kept.items()}} == insert_all(t)
    assert constraints.enforce_constraints(ShopTables.of(spark, **kept)).report.isEmpty()


@pytest.mark.parametrize("ordered_rows", [0, 200_000])
def test_chain_of_conflicts_over_two_values(spark, monkeypatch, ordered_rows):
    # Every row shares one value with the row before it, so every other row stays.
    monkeypatch.setattr(constraints, "ORDERED_ROWS", ordered_rows)
    count = 5_000 if ordered_rows else 9
    rows = spark.range(count).selectExpr("id as place", "cast((id + 1) div 2 as string) as a", "cast(id div 2 as string) as b")
    assert sorted(r.place for r in constraints.first_come(rows, ["a", "b"]).collect()) == list(range(0, count, 2))


def test_whole_rows_are_shuffled_once_to_drop_the_refused(spark, tiny_dir, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        constraints._enforce(ShopTables.read(spark, tiny_dir).users, "users", {}).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"Exchange *\nInput \[\d+\]: \[[^\n]*\bphone#", capsys.readouterr().out)) == 1
