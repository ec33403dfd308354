from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

from playtally.functions import day_sets
from playtally.operators.changes import ChangeSet
from tests.support import create_df


def test_net_change_counts_duplicates_matches_nulls_and_tolerates_float_error(spark):
    unchanged = [
        ("nulls", None, None),
        ("zero", 0.0, ["a"]),
        ("endless", float("inf"), []),
    ]
    before = [
        *unchanged,
        ("noise", 0.1 + 0.2, None),
        ("large", 1e15 + 0.125, None),
        ("cent", 1e6, None),
    ]
    after = [
        *unchanged,
        ("noise", 0.3, None),
        ("large", 1e15, None),
        ("cent", 1e6 + 0.01, None),
    ]
    duplicate = ("n", 1.0, None)
    schema = "name string, amount double, items array<string>"
    change = ChangeSet(
        create_df(spark, schema, before + [duplicate] * 3),
        create_df(spark, schema, after + [duplicate] * 25_000),
    )
    net_counts = Counter(map(tuple, change.net().drop("items").collect()))
    assert net_counts == {
        ("cent", 1e6, -1): 1,
        ("cent", 1e6 + 0.01, 1): 1,
        ("n", 1.0, 1): 24_997,
    }
    assert (
        ChangeSet.of_weighted(change.net()).applied_to(change.before).count()
        == len(after) + 25_000
    )


def test_change_set_updates_totals_and_drops_zero_rows(spark):
    before, after, totals = (
        create_df(spark, "key string, rows long, amount long", rows)
        for rows in (
            [("a", 1, 5), (None, 2, 0)],
            [("a", 1, 0), ("b", 1, 1)],
            [("a", 3, 5), (None, 2, 0), ("c", 1, 0)],
        )
    )
    assert sorted(ChangeSet(before, after).added_to(totals, ["key"]).collect()) == [
        ("a", 3, 0),
        ("b", 1, 1),
        ("c", 1, 0),
    ]


def test_day_sets_match_python_sets(spark):
    rng, epoch = random.Random(0), date(1970, 1, 1)
    choices = [-65, -64, -1, 0, 1, 62, 63, 64, 127, 20_000, 20_007, 2_000_000]
    pairs = [
        (rng.sample(choices, rng.randint(0, 3)), rng.sample(choices, rng.randint(1, 3)))
        for _ in range(200)
    ]
    rows = [
        [[epoch + timedelta(day) for day in days] for days in pair] for pair in pairs
    ]
    union_df = create_df(spark, "a array<date>, b array<date>", rows).selectExpr(
        f"{day_sets.from_dates('b', day_sets.from_dates('a'))} AS days"
    )
    first_day = day_sets.first_day("days")
    actual = union_df.selectExpr(
        day_sets.dates("days"),
        first_day,
        day_sets.contains_day("days", f"{first_day} + 1"),
    ).collect()
    for (members, earliest, has_next), (a, b) in zip(actual, pairs):
        assert sorted((member - epoch).days for member in members) == sorted({*a, *b})
        assert (earliest, has_next) == (min(a + b), min(a + b) + 1 in a + b)
