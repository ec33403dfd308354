from __future__ import annotations

import random

from playtally.operators.leaders import IS_CUTOFF, TopK
from tests.support import create_df

SCHEMA = "player string, score long"
LEADERS = TopK("score", "player", needed=3, reserve=2)


class Board:
    """In-memory leaderboard that checks the incremental top-K rows against a full sort after every update."""

    def __init__(self, spark, scores: dict[str, int | None]):
        self._spark = spark
        self.scores = scores
        self.full_reads = 0
        self._keep(LEADERS.of(create_df(spark, SCHEMA, scores.items())))

    def change(self, scores: dict[str, int | None], removed: str = "") -> None:
        self.scores = {
            player: score
            for player, score in (self.scores | scores).items()
            if player not in removed
        }
        top_k_df = create_df(
            self._spark, f"{SCHEMA}, {IS_CUTOFF} boolean", self.leaders
        )
        changed_keys_df = create_df(
            self._spark, "player string", [(player,) for player in {*scores, *removed}]
        )
        upserts_df = create_df(
            self._spark,
            SCHEMA,
            [row for row in scores.items() if row[0] not in removed],
        )
        self._keep(LEADERS.updated(top_k_df, changed_keys_df, upserts_df, self._read))

    def _read(self):
        self.full_reads += 1
        return create_df(self._spark, SCHEMA, self.scores.items())

    def _keep(self, top_k_df) -> None:
        def sort_key(row: tuple) -> tuple:
            return row[1] is None, -(row[1] or 0), row[0]

        self.leaders, ranking = sorted(top_k_df.collect(), key=sort_key), sorted(
            self.scores.items(), key=sort_key
        )
        count = len(self.leaders)
        assert (
            min(LEADERS.needed, len(ranking))
            <= count
            <= LEADERS.needed + LEADERS.reserve
        )
        assert self.leaders == [
            (*row, rank == count < len(ranking))
            for rank, row in enumerate(ranking[:count], 1)
        ]


def test_top_k_rescans_table_only_when_reserve_is_exhausted(spark):
    board = Board(spark, dict(zip("abcdefgh", range(80, 0, -10))))
    board.change({"h": 75, "e": 40})
    board.change({"a": 0}, removed="b")
    assert [row.player for row in board.leaders] == ["h", "c", "d"]
    board.change({"d": 50})
    assert board.full_reads == 0
    board.change({"d": 49})
    assert board.full_reads == 1 and len(board.leaders) == 5


def test_top_k_handles_deleting_all_top_rows_and_small_or_empty_tables(spark):
    board = Board(spark, {})
    board.change(dict.fromkeys("abcdefg", 1))
    board.change({}, removed="abcde")
    board.change({"z": None}, removed="f")
    board.change({}, removed="gz")
    assert board.full_reads == 1 and not board.leaders


def test_top_k_matches_full_sort_after_random_updates(spark):
    rng = random.Random(3)
    players = "abcdefghijkl"
    scores = [None, 0, 1, 1, 2, 3]
    board = Board(spark, {player: rng.choice(scores) for player in players})
    for _ in range(15):
        updates = {player: rng.choice(scores) for player in rng.sample(players, 4)}
        board.change(updates, removed="".join(rng.sample(players, rng.randint(0, 2))))
    assert 0 < board.full_reads < 8
