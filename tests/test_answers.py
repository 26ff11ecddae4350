"""Fill accuracy, edition weights, double entries, recommendations and answer effects against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabprep.operators import anonymity
from tabprep.operators.anonymity import blank_identifying
from tabprep.operators.fill_accuracy import constant_fill_accuracy, fold_of, mean_fill_accuracy, mode_fill_accuracy
from tabprep.operators.raking import raking_weights


def missing(text):
    return text is None or text.strip(" ").lower() in ("", "na")


# --- accuracy of fills ------------------------------------------------------------


@pytest.mark.parametrize("keys", [(), ("k",)])
def test_mode_fills_equal_filling_row_by_row(spark, keys):
    chance = random.Random(1)
    rows = [(i, chance.choice([None, "x", "y"]), chance.choice(["a", "b", "c", " NA ", None, f"only{i}"])) for i in range(-60, 60)]
    known = filled = hits = 0
    for i, k, v in rows:
        if missing(v):
            continue
        known += 1
        donors = Counter(w for j, m, w in rows if j % 5 != i % 5 and not missing(w) and (not keys or (k is not None and m == k)))
        if donors:
            filled += 1
            hits += v == min(donors, key=lambda w: (-donors[w], w))
    df = spark.createDataFrame(rows, "id long, k string, v string")
    found = mode_fill_accuracy(df, ["v"], fold_of("id"), keys).first()
    assert tuple(found) == ("v", known, filled, hits, pytest.approx(hits / filled), None)


def test_mean_and_constant_fills(spark):
    df = spark.createDataFrame([(1, "10"), (2, "20"), (6, "NaN"), (7, "40"), (8, "-3")], "id long, v string")
    # 10 is filled with the mean of 20 and 40; those two, in one fold, with 10.
    assert tuple(mean_fill_accuracy(df, "v", fold_of("id")).first()) == ("v", 3, 3, None, None, pytest.approx((20 + 10 + 30) / 3))
    assert tuple(constant_fill_accuracy(df, "v", "20").first()) == ("v", 5, 5, 1, 0.2, None)
    alone = df.where("id = 1")
    assert tuple(mean_fill_accuracy(alone, "v", fold_of("id")).first()) == ("v", 1, 0, None, None, None)
    none = df.where(F.lit(False))
    assert tuple(mean_fill_accuracy(none, "v", fold_of("id")).first()) == ("v", 0, 0, None, None, None)
    assert tuple(mode_fill_accuracy(none, ["v"], fold_of("id")).first()) == ("v", 0, 0, 0, None, None)


# --- weights ----------------------------------------------------------------------


def test_weights_give_each_group_the_wanted_mix(spark):
    chance = random.Random(2)

    def people(n, odds, extra):
        return [(chance.choices(["A", "B", None], odds)[0] if i >= extra else f"rare{i % 7}", chance.choice("xyz")) for i in range(n)]

    before = [(year, i, *p) for year, odds in ((1, (5, 3, 2)), (2, (1, 1, 1))) for i, p in enumerate(people(2000, odds, 60))]
    today = people(3000, (2, 5, 3), 90)
    df = spark.createDataFrame(before, "year int, id long, c string, e string")
    wanted = spark.createDataFrame(today, "c string, e string")
    rows = raking_weights(df, wanted, "year", "c", "e", least=50).collect()
    assert len(rows) == len(before)
    pooled = lambda c: "rare" if c and c.startswith("rare") else c
    for year in (1, 2):
        own = [r for r in rows if r["year"] == year]
        assert sum(r["weight"] for r in own) / len(own) == pytest.approx(1)
        for column, place in (("c", 0), ("e", 1)):
            shares = Counter(pooled(t[place]) for t in today)
            for value, n in shares.items():
                weight = sum(r["weight"] for r in own if pooled(r[column]) == value)
                assert weight / len(own) == pytest.approx(n / len(today), rel=1e-4)


def test_weights_without_a_wanted_mix_are_null(spark):
    df = spark.createDataFrame([(1, "A", "x")], "year int, c string, e string")
    assert raking_weights(df, df.where(F.lit(False)), "year", "c", "e").first()["weight"] is None
    assert raking_weights(df.where(F.lit(False)), df, "year", "c", "e").count() == 0


# --- double entries ---------------------------------------------------------------


# --- recommendations --------------------------------------------------------------


# --- effects of answers -----------------------------------------------------------


# --- anonymous rows ---------------------------------------------------------------


def test_nobody_is_singled_out_and_nothing_is_blanked_needlessly(spark):
    chance = random.Random(7)
    rows = [(i, *[chance.choice(["a", "a", "b", "c", None, " NA ", f"v{i % 40}"]) for _ in range(3)], f"text {i}") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, x string, y string, z string, other string")
    released = blank_identifying(df, ["x", "y", "z"], 10).collect()
    assert sorted((r["id"], r["other"]) for r in released) == [(r[0], r[4]) for r in rows]
    true = {r[0]: tuple(None if missing(v) else v for v in r[1:4]) for r in rows}
    shown = {r["id"]: tuple(r)[1:4] for r in released}
    within = lambda less, more: all(a is None or a == b for a, b in zip(less, more, strict=True))
    assert all(within(shown[i], true[i]) for i in true)
    sizes = Counter(shown.values())
    assert len(sizes) > 5 and all(n >= 10 for values, n in sizes.items() if any(values))
    # No fuller set of values could be shown by enough rows, counting all that could change to it.
    fuller = {tuple(v if k >> i & 1 else None for i, v in enumerate(t)) for t in true.values() for k in range(1, 8)}
    for values in fuller:
        could = sum(within(values, true[i]) and within(shown[i], values) and shown[i] != values for i in true)
        assert could == 0 or sizes[values] + could < 10
    assert blank_identifying(df.where(F.lit(False)), ["x", "y", "z"], 10).count() == 0


def test_blanking_sends_combinations_to_the_rows(spark, monkeypatch):
    df = spark.createDataFrame([(i, "a" if i < 12 else None, "b" if i % 2 else "c") for i in range(20)], "id int, x string, y string")
    found = blank_identifying(df, ["x", "y"], 5)
    assert "__digest" in found._jdf.queryExecution().optimizedPlan().toString()
    expected = sorted(found.collect(), key=str)
    monkeypatch.setattr(anonymity, "BROADCAST_COMBINATIONS", 0)
    assert sorted(blank_identifying(df, ["x", "y"], 5).collect(), key=str) == expected
