"""Table differences through digests; all rows are made up for the tests."""

import random

import pytest

from skyfold.operators.differences import table_differences

SCHEMA = "topic string, n int, text string, data binary"


def compare(spark, left, right):
    frames = [spark.createDataFrame(rows, SCHEMA).repartition(parts) for rows, parts in ((left, 3), (right, 5))]
    return {(r["topic"], r["n"]): r["difference"] for r in table_differences(*frames, ["topic", "n"]).collect()}


@pytest.mark.parametrize("size", [40, 6000, 30000])
def test_planted_differences(spark, size):
    rng = random.Random(size)
    rows = [(f"t{n % 3}", n, rng.choice([None, "", "a"]), rng.choice([None, b"", b"a"])) for n in range(size)]
    lost, changed, emptied, doubled, new = rng.sample(range(size), 5)
    found = [r for r in rows if r[1] != lost]
    found = [(*r[:2], "other", r[3]) if r[1] == changed else r for r in found]
    found = [(*r[:3], None if r[3] == b"" else b"" if r[3] is None else None) if r[1] == emptied else r for r in found]
    found += [rows[doubled], rows[doubled], ("t9", new, None, None)]
    rng.shuffle(found)
    assert compare(spark, rows, found) == {
        rows[lost][:2]: "missing", rows[changed][:2]: "changed", rows[emptied][:2]: "changed",
        rows[doubled][:2]: "repeated", ("t9", new): "unexpected"}


def test_equal_tables_and_empty_ones(spark):
    rows = [("t", n, None, b"x") for n in range(500)]
    assert compare(spark, rows, rows[::-1]) == {}
    assert compare(spark, [], []) == {}
    assert set(compare(spark, rows, []).values()) == {"missing"}
    assert len(compare(spark, [], rows)) == 500
