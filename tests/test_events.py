from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from playtally.config import Rules
from playtally.events.enrich import QUESTION_PARAMS, enrich, enrich_export, locate
from playtally.events.flatten import ParamKeys, discover_keys, flatten, filter_since
from playtally.events.labels import Labels
from playtally.events.mini_games import buff_features, mini_game_features
from playtally.events.sessions import SESSION_CONTEXT_PARAMS, add_session_context
from playtally.events.spending import ITEM_COLUMNS, SPEND_PARAMS, add_spend_categories
from playtally.operators.columns import to_safe_column_name
from playtally.sources import files
from tests.support import (
    HOUR,
    TWO_EVENING_EVENTS,
    entry,
    event,
    export,
    settings,
    values,
)


def decode_param_values(spark, key: str, cases: list, rules: Rules = Rules()) -> list:
    events = [
        event("e", offset, event_params=[entry(key, value)])
        for offset, value in enumerate(cases)
    ]
    return values(
        flatten(export(spark, *events), ParamKeys.of(key), rules),
        f"event_params__{key}",
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_parse_from_any_value_field_and_invalid_values_are_null(spark, ansi):
    invalid = [
        "bonus",
        "1d",
        "NaN",
        "Infinity",
        "1e999",
        float("inf"),
        float("nan"),
        None,
        {},
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        integers = decode_param_values(
            spark,
            "current_tier",
            [2, "2.0", 2.0, {"float_value": 2.0}, str(2**53 + 1), 2.5, 1e30, *invalid],
        )
        doubles = decode_param_values(spark, "gold", [3, "2.5", "-1e2", *invalid])
    assert integers == [2, 2, 2, 2, 2**53 + 1] + [None] * (2 + len(invalid))
    assert doubles == [3.0, 2.5, -100.0] + [None] * len(invalid)


def test_placeholder_zeros_are_ignored_unless_keep_zeros_is_set(spark):
    cases = [
        0,
        {"float_value": 0.0},
        0.0,
        {"int_value": 0, "double_value": 4.0},
        {"string_value": "1", "int_value": 2},
    ]
    assert decode_param_values(spark, "gold", cases) == [None, None, 0.0, 4.0, 1.0]
    assert decode_param_values(spark, "gold", cases, Rules(keep_zeros=True)) == [
        0.0,
        0.0,
        0.0,
        0.0,
        1.0,
    ]
    assert decode_param_values(
        spark, "ad_error_code", ["", 3, {"string_value": "", "int_value": 7}]
    ) == [None, "3", "7"]


def test_duplicate_key_uses_last_entry_even_if_null(spark):
    param_lists = [
        [entry("gold", 1), entry(None, 5), entry("gold", 2)],
        [entry("gold", 1), entry("gold", None)],
    ]
    param_lists += [[entry("Gold", 1), None], [], None]
    events = export(
        spark,
        *(
            event("e", offset, event_params=entries)
            for offset, entries in enumerate(param_lists)
        ),
    )
    assert values(flatten(events, ParamKeys.of("gold")), "event_params__gold") == [
        2.0,
        None,
        None,
        None,
        None,
    ]


def test_flatten_handles_schema_drift(spark):
    events = export(spark, event("e", geo={"city": "Bursa"})).drop(
        "device", "user_properties"
    )
    events = events.withColumn(
        "geo", col("geo").withField("metro", lit("M")).dropFields("country")
    )
    columns = (
        "geo__city",
        "geo__metro",
        "geo__country",
        "device__language",
        "user__first_open_time",
    )
    assert values(flatten(events), *columns) == [("Bursa", "M", None, None, None)]
    with pytest.raises(ValueError, match="event_timestamp"):
        flatten(events.drop("event_timestamp"))


def test_param_column_name_is_independent_of_other_keys(spark):
    params = [
        entry("Menu_Name", "x"),
        entry("a.b c", "y"),
        entry("a.b c", "z"),
        entry("menu_name", "m"),
    ]
    columns = (
        "event_params__menu_name",
        to_safe_column_name("event_params__Menu_Name"),
        "`event_params__a__b c`",
    )
    for extra_params in ([], [entry("MENU_NAME", "w")]):
        events = export(spark, event("e", event_params=[*extra_params, *params]))
        assert values(flatten(events, discover_keys(events)), *columns) == [
            ("m", "x", "z")
        ]


def test_every_key_gets_a_column_despite_many_unknown_keys(spark, labels, tmp_path):
    unknown_params = {f"junk_{i}": f"{i}" for i in range(600)}
    events = export(
        spark,
        event("e", 0, **unknown_params),
        event("e", 1, **unknown_params),
        event("e", 2, stack_trace="rare"),
    )
    first, _, last = (
        files.store(enrich_export(events, labels), str(tmp_path)).toArrow().to_pylist()
    )
    assert {
        key: first[f"event_params__{key}"] for key in unknown_params
    } == unknown_params
    assert last["event_params__stack_trace"] == "rare"


def test_unknown_keys_do_not_widen_session_shuffle(spark, labels):
    def count_shuffle_columns(num_keys: int) -> int:
        unknown_params = {f"junk_{i}": "x" for i in range(num_keys)}
        enriched = enrich_export(
            export(spark, event("e", 0, **unknown_params), event("e", 1)), labels
        )
        assert {f"event_params__{key}" for key in unknown_params} < set(
            enriched.columns
        )
        node = enriched._jdf.queryExecution().executedPlan().initialPlan()
        while node.nodeName() != "Exchange":
            node = node.children().head()
        return node.output().size()

    assert count_shuffle_columns(2000) == count_shuffle_columns(1)


def test_params_packed_in_map_preserve_types_labels_and_precedence(spark):
    params = [
        entry("mood", "sad"),
        entry(None, "x"),
        None,
        entry("mood", "ok"),
        entry("gone", 1),
        entry("gone", None),
    ]
    params += [entry("a.b", "dot"), entry("a__b", "bar"), entry("pack_size", "3")]
    params += [entry("current_question_index", "junk")]
    events = export(
        spark,
        event("e", event_params=params, user_properties=[entry("mood", 7)]),
        event("e", 1),
    )
    labels = Labels(
        spark.sql("SELECT 'mood' AS field_name, 'ok' AS raw_value, 'Fine' AS label")
    )
    keys = ["mood", "gone", "a__b", "a__b__2", "current_question_index", "pack_size"]
    actual = values(
        enrich_export(events, labels),
        "user__mood",
        *(f"event_params__{key}" for key in keys),
    )
    assert actual == [("7", "Fine", None, "dot", "bar", None, 3), (None,) * 7]


def test_minutes_and_hours_are_rounded_from_stored_seconds(spark):
    events = [event("session_start", session=1), event("session_start", session=2)]
    events += [event("e", 92.7, session=1), event("e", 120.6, session=2)]
    session_events = add_session_context(
        flatten(export(spark, *events), ParamKeys.of(*SESSION_CONTEXT_PARAMS))
    )
    assert values(session_events, "session_duration_minutes", "session_duration_hours")[
        2:
    ] == [(1.55, 0.026), (2.01, 0.033)]


def test_enrich_adds_derived_columns(spark, labels):
    enriched = enrich(flatten(export(spark, *reversed(TWO_EVENING_EVENTS))), labels)
    actual = enriched.orderBy("user_pseudo_id", "event_timestamp").toArrow().to_pydict()
    first_row = [
        actual[name][0]
        for name in ("ts_hour", "ts_daytime_named", "ts_weekday", "ts_is_weekend")
    ]
    assert first_row == [23, "Gece", "Cumartesi", "Hafta Sonu"]
    assert actual["session_duration_seconds"] == [600] * 8 + [15] * 2 + [None] * 3
    assert actual["event_duration_seconds"] == [
        1,
        9,
        10,
        10,
        270,
        300,
        1200,
        0,
        15,
        0,
        0,
        4,
        0,
    ]
    assert (
        actual["question_address"] == [None] * 2 + ["T - T: 2 - Q: 3"] * 6 + [None] * 5
    )
    assert actual["cumulative_question_index"] == [None] * 2 + [15] * 6 + [None] * 5
    assert (actual["event_params__spent_to"][5], actual["doll_name"][5]) == (
        "Doll",
        "Pip",
    )
    assert (actual["prev_event_name"][-1], actual["prev_event_menu"][-1]) == (
        "Menu Opened",
        "Shop Menu",
    )


def test_session_duration_uses_first_start_and_is_null_if_starts_are_filtered_out(
    spark,
):
    midnight = 4 * HOUR
    names = {
        -30: "menu_opened",
        -20: "session_start",
        -10: "session_start",
        0: "menu_closed",
        50: "app_update",
    }
    events = export(
        spark, *(event(name, midnight + offset) for offset, name in names.items())
    )

    def get_durations(df) -> list:
        session_events = add_session_context(
            flatten(df, ParamKeys.of(*SESSION_CONTEXT_PARAMS))
        )
        return values(session_events, "session_duration_seconds")

    assert get_durations(events) == [20.0] * 5
    assert get_durations(filter_since(events, date(2025, 12, 7))) == [None] * 2


def test_questions_are_numbered_by_tier_and_raw_character(spark, labels):
    cases = {
        ("t", 1): (12, 12),
        ("T", 1): (16, 16),
        ("t", 4): (10, 46),
        ("pip", 2): (12, 28),
        ("pip", 3): (12, 40),
        ("pip", 4): (10, 50),
        ("pip", 5): (None, None),
        (None, 2): (None, None),
        ("pip", None): (None, None),
    }
    events = [
        event(
            "e",
            offset,
            session=None,
            character_name=character,
            current_tier=tier,
            current_qi=1,
        )
        for offset, (character, tier) in enumerate(cases)
    ]
    progress_df = locate(
        flatten(export(spark, *events), ParamKeys.of(*QUESTION_PARAMS)), labels
    )
    assert values(
        progress_df, "event_params__current_question_index", "cumulative_question_index"
    ) == list(cases.values())


def test_progress_is_forward_filled_in_event_order_within_player_session(spark, labels):
    events = [
        event("e", 0, batch_event_index=2),
        event("e", 0, batch_event_index=1, current_tier=3),
        event(
            "e",
            0,
            batch_event_index=None,
            character_name="pip",
            current_tier=2,
            current_qi=12,
        ),
        event("e", 1, player="b"),
    ]
    progress_df = locate(
        flatten(export(spark, *events), ParamKeys.of(*QUESTION_PARAMS)), labels
    )
    addresses = values(
        progress_df, "question_address", order=["event_timestamp", "batch_event_index"]
    )
    assert addresses == [
        "Pip - T: 2 - Q: 1",
        "Pip - T: 3 - Q: 1",
        "Pip - T: 3 - Q: 1",
        None,
    ]


def test_mini_game_results_are_parsed(spark):
    cases = {
        "maze_hand_WomanHandÜç_maze_level_3": (
            "Woman",
            "Üç",
            "3",
            None,
            None,
            None,
            None,
        ),
        "maze_hand_ManHand": (None,) * 7,
        "buff_Extra-Life_gift_TRUE_gold_no": (
            None,
            None,
            None,
            "Extra",
            True,
            False,
            None,
        ),
        "buff": (None, None, None, None, False, False, None),
        "earned_buff_-Şans2 x": (None,) * 6 + ("Şans2",),
        "Buff_x_gift_true": (None,) * 7,
    }
    results = spark.createDataFrame(
        list(enumerate(cases)), "id int, event_params__mini_game_ri string"
    )
    assert values(results, *mini_game_features().values(), order=["id"]) == list(
        cases.values()
    )
    assert (
        values(
            results, buff_features(Rules(buff_type_token=2))["buff_type"], order=["id"]
        )[2]
        == "gift"
    )


def test_first_matching_spend_category_takes_precedence(spark):
    cases = {
        ("\tpotion doll", "shop"): ("Doll", "potion", None, None, None),
        ("doll", "board"): ("Doll", "", None, None, None),
        ("potion_schedule", "shop"): ("Permanent Item", None, "schedule", None, None),
        ("amulet_of_potion", "board"): ("Consumable Item", None, None, "amulet", None),
        ("key", "board"): ("Board Item", None, None, None, "key"),
        (None, "board_item"): ("Board Item", None, None, None, None),
        ("Crystal Ball", "board"): ("Crystal Ball", None, None, None, None),
        ("key", None): ("Key", None, None, None, None),
        ("KEY", "shop"): ("KEY", None, None, None, None),
    }
    events = [
        event("e", offset, spent_to=target, where_its_spent=location)
        for offset, (target, location) in enumerate(cases)
    ]
    categorized = add_spend_categories(
        flatten(export(spark, *events), ParamKeys.of(*SPEND_PARAMS))
    )
    assert values(
        categorized, "event_params__spent_to", *ITEM_COLUMNS.values()
    ) == list(cases.values())


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_inlined_and_joined_labels_match(spark, inline_limit):
    entries = [
        ("menu_name", "a", "b"),
        ("event_params__menu_name", "b", 'it\'s "c"'),
        ("absent", "a", "z"),
    ]
    table = spark.createDataFrame(
        entries, "field_name string, raw_value string, label string"
    )
    labels = Labels(table, inline_limit)
    menus = spark.createDataFrame(
        list(enumerate(["a", "b", "A", None])), "id int, event_params__menu_name string"
    )

    assert values(labels.apply(menus), menus.columns[1], order=["id"]) == [
        "b",
        'it\'s "c"',
        "A",
        None,
    ]
    assert values(
        labels.apply(menus, keep_unmapped=False), menus.columns[1], order=["id"]
    )[1:3] == ['it\'s "c"', None]
    assert (
        labels.digest() != Labels(table.filter("label <> 'z'"), inline_limit).digest()
    )
