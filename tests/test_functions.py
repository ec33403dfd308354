from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from playtally.config import Rules, Vocabulary
from playtally.functions import times
from playtally.functions.numbers import safe_ratio, round_half_even
from playtally.functions.sql import identifier, literal
from playtally.functions.text import any_word_pattern, first_match, strip_whitespace
from tests.support import values

TEXTS = st.lists(
    st.text() | st.text("'\\${}:env\"`%_ \t\r\n\u00a0"), min_size=1, max_size=30
)


@examples(max_examples=10, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_string_literals_round_trip_and_strip_matches_python(spark, texts):
    texts = [*texts, "${spark.app.name}"]
    expressions = [
        sql
        for text in texts
        for sql in (literal(text), strip_whitespace(literal(text)))
    ]
    actual = spark.range(1).selectExpr(f"array({', '.join(expressions)})").first()[0]
    assert actual == [expected for text in texts for expected in (text, text.strip())]


def test_identifier_quotes_special_characters(spark):
    assert (
        spark.range(1).toDF("a.`b` c").selectExpr(identifier("a.`b` c")).first()[0] == 0
    )


def test_rounding_scales_first_and_rounds_half_to_even(spark):
    numbers = [0.125, 1.015, 2.675, -0.005, *(np.arange(2000) / 1000).tolist()]
    df = spark.createDataFrame(list(enumerate(numbers)), "id long, x double")
    assert (
        values(df, round_half_even("x", 2), order=["id"])
        == np.round(numbers, 2).tolist()
    )
    assert tuple(
        spark.range(1)
        .selectExpr(safe_ratio("1", "16", 3), safe_ratio("5", "0", 3))
        .first()
    ) == (0.062, 0.0)


def test_dates_and_times_are_utc_before_epoch_and_during_dst_transition(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
        datetime(2026, 3, 8, 2, 30, 0, 7),
    ]
    epoch_micros = [
        ((ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),) for ts in timestamps
    ]
    expressions = (
        times.utc_date("t"),
        times.format_time_of_day("t"),
        times.hour_of_day("t"),
        times.to_timestamp_ntz("t"),
    )
    actual = values(
        spark.createDataFrame(epoch_micros, "t long"), *expressions, order=["t"]
    )
    assert actual == [
        (ts.date(), f"{ts:%H:%M:%S.%f}", ts.hour, ts) for ts in timestamps
    ]
    assert times.midnight_micros(date(1970, 1, 2)) == 86_400_000_000


def test_dayparts_change_at_start_hour_and_wrap_past_midnight(spark):
    actual = values(
        spark.range(24),
        times.daypart("CAST(id AS INT)", Rules().local_dayparts),
        order=["id"],
    )
    assert actual == ["Gece"] * 6 + ["Sabah"] * 5 + ["Öğle"] * 3 + [
        "Öğleden Sonra"
    ] * 3 + ["Akşam"] * 6 + ["Gece"]


def test_word_pattern_returns_leftmost_literal_match(spark):
    words_by_text = {"'x b a.'": ["a.", "b"], "'ax'": ["a."], "'a'": []}
    expressions = [
        first_match(text, any_word_pattern(words))
        for text, words in words_by_text.items()
    ]
    assert tuple(spark.range(1).selectExpr(*expressions).first()) == ("b", None, None)


def test_rules_are_read_from_json():
    text = '{"doll_price": 9, "utc_dayparts": [[0, "all day"]], "vocabulary": {"coffee_name": "Tea"}}'
    expected = Rules(
        doll_price=9,
        utc_dayparts=((0, "all day"),),
        vocabulary=Vocabulary(coffee_name="Tea"),
    )
    assert Rules.from_json(text) == expected


@pytest.mark.parametrize(
    ("text", "message"),
    [('{"price": 1}', "price"), ('{"tier_sizes": [3]}', "same tiers")],
)
def test_invalid_rules_are_rejected(text, message):
    with pytest.raises(ValueError, match=message):
        Rules.from_json(text)
