"""Keys, references, dependent columns and company coverage against hand-written values, brute force and SQL."""

import random
from itertools import combinations

import pytest

from oracle import assert_same_rows
from sparkprofile.operators import dependencies, keys
from sparkprofile.operators.dependencies import column_dependencies
from sparkprofile.operators.references import column_references
from sparkprofile.plans import relations


def test_dependencies_of_a_small_table(spark):
    rows = [(1, "x", "p", 0.5), (1, "x", "P", 0.5), (2, "x", "", None), (2, "x", "", None), (3, "y", None, 1.0), (None, "y", "p", 1.0)]
    df = spark.createDataFrame(rows, "id long, `a.b` string, c string, d double")
    for table in (df, df.unionByName(df)):
        times = table.count() // len(rows)
        got = {(r.determinant, r.dependent): (r.rows, r.consistent_rows, r.strength) for r in column_dependencies({"t": table}).collect()}
        assert got == {
            ("id", "a.b"): (5 * times, 5 * times, 1.0), ("a.b", "id"): (5 * times, 3 * times, 0.6),
            ("id", "c"): (4 * times, 3 * times, 0.75), ("c", "id"): (4 * times, 4 * times, 1.0),
            ("a.b", "c"): (5 * times, 3 * times, 0.6), ("c", "a.b"): (5 * times, 4 * times, 0.8),
        }


def test_dependencies_without_rows_or_pairs(spark):
    none = spark.createDataFrame([], "a long, b string")
    assert [(r.rows, r.consistent_rows, r.strength) for r in column_dependencies({"t": none}).collect()] == [(0, 0, None)] * 2
    assert column_dependencies({"t": none.select("a")}).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (relations.property_dependencies, relations.DEPENDENCIES_SQL), (relations.company_coverage, relations.COMPANY_COVERAGE_SQL),
    (relations.reference_discovery, relations.REFERENCES_SQL),
], ids=["property_dependencies", "company_coverage", "reference_discovery"])
def test_relations_match_sql(spark, data_dir, folder, query, sql):
    assert_same_rows(query(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql)


def _keys_by_trying_all(columns, rows):
    distinct, found = set(rows), []
    for width in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), width):
            if not any(set(k) <= set(chosen) for k in found) and len({tuple(r[i] for i in chosen) for r in distinct}) == len(distinct):
                found.append(chosen)
    return {",".join(columns[i] for i in k) for k in found} if rows else set()


@pytest.mark.parametrize("sample_rows", [keys.SAMPLE_ROWS, 3])
def test_minimal_keys_match_brute_force(spark, monkeypatch, sample_rows):
    """With a sample of a few rows, the passes over all rows must find what the sample missed."""
    monkeypatch.setattr(keys, "SAMPLE_ROWS", sample_rows)
    draw = random.Random(5)
    texts = [None, "", "a", "A", "a ", "é"]
    wide = [(draw.randrange(40), draw.choice(texts), draw.choice(texts), draw.choice([None, 0.5, 1.5]), draw.randrange(5)) for _ in range(150)]
    cases = {
        "wide": ("a long, b string, `c.d` string, e double, f long", wide + wide[:20]),
        "unique": ("a long, b string", [(i, "x") for i in range(30)]),
        "swapped_nulls": ("a string, b string", [(None, "x"), ("x", None), (None, None)]),
        "one_row": ("a long, b string", [(1, None), (1, None)]),
        "no_rows": ("a long, b string", []),
    }
    tables = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in cases.items()}
    got = keys.minimal_keys(tables).collect()
    for name, (_, rows) in cases.items():
        assert {r.key_columns for r in got if r.table_name == name} == _keys_by_trying_all(tables[name].columns, rows), name
    assert all(r.width == len(r.key_columns.split(",")) for r in got)
    assert keys.minimal_keys({"no_rows": tables["no_rows"]}).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_found_keys_identify_the_rows_of_every_table(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = relations.key_discovery(spark, root).collect()
    for table in {r.table_name for r in found}:
        rows = spark.read.parquet(f"{root}/{table}.parquet").distinct().cache()
        sizes = lambda chosen: rows.select(*chosen).distinct().count()
        for key in [r.key_columns.split(",") for r in found if r.table_name == table][:3]:
            assert sizes(key) == rows.count()
            assert len(key) == 1 or all(sizes([c for c in key if c != left_out]) < rows.count() for left_out in key)
        rows.unpersist()


def test_references_of_small_tables(spark):
    people = spark.createDataFrame([(1, "x", [("x",), (None,), ("y",)]), (2, "", None), (2, None, [])], "id long, name string, known array<struct<name:string>>")
    # More columns than one word of bits holds, of which only the last has values.
    wide = spark.createDataFrame([(2,), (3,), (None,)], "id long").selectExpr(*(f"cast(null as string) as c{i}" for i in range(70)), "id", "0.5D as other")
    want = {
        ("people", "id", "wide", "id", 2, 1, 0.5), ("wide", "id", "people", "id", 2, 1, 0.5),
        ("people", "name", "people", "known.name", 2, 1, 0.5), ("people", "known.name", "people", "name", 2, 1, 0.5),
    }
    for rows in (people, people.unionByName(people)):
        assert {tuple(r) for r in column_references({"people": rows, "wide": wide}).collect()} == want
    assert column_references({"people": people.limit(0)}).count() == 0
    assert column_references({"numbers": wide.select("other")}).count() == 0


def test_keys_screened_on_part_of_the_rows_are_the_same(spark, monkeypatch):
    rows = [(i, i % 40, i // 40, i % 7, None if i % 3 else "x") for i in range(600)] * 2
    df = spark.createDataFrame(rows, "a long, b long, c long, d long, e string")
    for name, value in (("SAMPLE_ROWS", 3), ("SCREENED_ROWS", 50), ("WITNESSES", 1)):
        monkeypatch.setattr(keys, name, value)
    assert {r.key_columns for r in keys.minimal_keys({"t": df}).collect()} == _keys_by_trying_all("abcde", rows)


def test_a_task_counts_a_bounded_number_of_column_pairs(spark, monkeypatch):
    df = spark.createDataFrame([(i % 2, i % 3, i % 4, str(i % 5)) for i in range(60)], "a long, b long, c long, d string")
    want = sorted(map(tuple, column_dependencies({"t": df}).collect()))
    monkeypatch.setattr(dependencies, "PAIRS_AT_ONCE", 1)
    assert sorted(map(tuple, column_dependencies({"t": df}).collect())) == want and len(want) == 12
