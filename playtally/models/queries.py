"""Named queries that run each model on a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from playtally.config import DEFAULT_RULES, Rules
from playtally.dataset import TODAY, Dataset
from playtally.events.enrich import QUESTION_PARAMS
from playtally.events.spending import SPEND_PARAMS
from playtally.models import answers, baskets, churn, difficulty, segments

# Train/test split dates: players first seen and answers given on or after these are held out of training.
CHURN_TEST_FROM = date(2025, 12, 25)
ANSWERS_TEST_FROM = date(2026, 1, 1)


def question_difficulty(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each question's difficulty, adjusted for the skill of the players who answered it."""
    return difficulty.estimate_question_difficulty(
        _load_answers(Dataset(spark, folder, rules))
    )


def wrong_answer_prediction(
    spark: SparkSession,
    folder: str,
    test_from: date = ANSWERS_TEST_FROM,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the miss probability of each test-period answer from player and question history."""
    return answers.predict_wrong_answers(
        _load_answers(Dataset(spark, folder, rules)), test_from
    )


def purchase_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find shop itemsets with at least 2% support and at least three buyers."""
    return baskets.find_frequent_itemsets(_load_purchases(Dataset(spark, folder)))


def item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend three shop items per buyer, based on similar players' purchases."""
    return baskets.recommend_items(_load_purchases(Dataset(spark, folder)))


def churn_prediction(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    test_from: date = CHURN_TEST_FROM,
) -> DataFrame:
    """Predict from first-day activity the probability that each player is inactive for the following week."""
    return churn.predict_churn(Dataset(spark, folder).flat(), today, test_from)


def player_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's activity counts and assign them to one of five play-style segments."""
    return segments.segment_players(Dataset(spark, folder).flat("ga_session_id"))


def _load_answers(dataset: Dataset) -> DataFrame:
    return answers.answers(
        dataset.flat(*QUESTION_PARAMS), dataset.labels, dataset.rules
    )


def _load_purchases(dataset: Dataset) -> DataFrame:
    return baskets.shop_purchases(dataset.flat(*SPEND_PARAMS))
