from __future__ import annotations

from types import SimpleNamespace

import pytest

from playtally import runtime
from playtally.catalog import discover_queries
from tests.support import assert_tables_equal, simulate_executor_loss, settings


@pytest.mark.parametrize("query", ["identity_groups", "purchase_itemsets"])
def test_queries_with_truncated_lineage_survive_executor_loss(spark, small, query):
    result = discover_queries()[query](spark, small)
    before = result.toArrow()
    simulate_executor_loss(spark)
    assert before.num_rows > 0
    assert_tables_equal(result, before)


def test_tuning_preserves_explicit_session_config(spark):
    with settings(spark, {"spark.sql.codegen.hugeMethodLimit": "65535"}):
        assert (
            runtime.apply_tuning(spark).conf.get("spark.sql.codegen.hugeMethodLimit")
            == "65535"
        )


def test_query_does_not_modify_session_config(spark, small):
    session = spark.newSession()
    before = session.conf.getAll
    discover_queries()["retention_rates"](session, small)
    assert session.conf.getAll == before


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(**conf: str):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.make_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.make_scratch_path(make_cluster_session(), "job")
