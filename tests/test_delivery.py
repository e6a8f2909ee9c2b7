"""Schema discovery and loading on small JSON Lines files, whose odd lines are made up for the tests."""

import os

from pyspark.sql import types as T
from sparkprofile.sources.delivery import load_delivery, loaded_table, quarantined_lines

LINES = [
    '{"id": 1, "name": "a", "at": "2020-01-01T00:00:00Z", "n": 1.5}',
    '{"id": 1, "name": "a", "at": "2020-01-01T00:00:00Z", "n": 1.5}',
    '{"id": 2, "n": 3, "more": {"x": 1}}',
    '{"id": 3, "name": nu',
    "[1, 2]",
    "plain text",
    '{"name": "no key"}',
    '{"id": null, "name": "null key"}',
    '{"id": "4", "name": "text for a number"}',
    '{"id": 5, "name": 5}',
    '{"id": 6, "at": "some day"}',
    '{"id": 7.5}',
    '{"id": 8, "name": null, "n": null}',
    "",
]
SCHEMA = T.StructType().add("id", "long").add("name", "string").add("at", "timestamp").add("n", "double")


def _write(folder, lines):
    os.makedirs(folder, exist_ok=True)
    for i in range(2):
        with open(f"{folder}/part-{i}", "w") as f:
            f.write("\n".join(lines[i::2]) + "\n")


def test_lines_are_loaded_or_quarantined_with_their_reason(spark, workdir):
    _write(f"{workdir}/in/t_table.json", LINES)
    _write(f"{workdir}/in/none_table.json", [""])
    wanted = {("t", "malformed"): 3, ("t", "missing_key"): 2, ("t", "wrong_type"): 4, ("t", "loaded"): 4}
    wanted |= {("none", o): 0 for _, o in wanted}
    for _ in range(2):  # a rerun replaces what was loaded
        counts = load_delivery(spark, f"{workdir}/in", f"{workdir}/out", {"t": SCHEMA, "none": SCHEMA}).collect()
        assert {(r.table_name, r.outcome): r.lines for r in counts} == wanted
        loaded = loaded_table(spark, f"{workdir}/out", "t", SCHEMA)
        assert loaded.columns == SCHEMA.fieldNames()
        assert sorted((r.id, r.name or "", r.n or 0) for r in loaded.collect()) == [(1, "a", 1.5), (1, "a", 1.5), (2, "", 3.0), (8, "", 0)]
        assert loaded_table(spark, f"{workdir}/out", "none", SCHEMA).count() == 0 == quarantined_lines(spark, f"{workdir}/out", "none").count()
        rejected = {r.line: r.outcome for r in quarantined_lines(spark, f"{workdir}/out", "t").collect()}
        assert set(rejected) == set(LINES[3:12]) and rejected[LINES[9]] == "wrong_type"
