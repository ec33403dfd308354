"""Apply deduplication results to the source documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from playtally.functions.sql import aggregate
from playtally.llm.columns import PassthroughColumns
from playtally.operators.joins import build_key_set, semi_join, anti_join
from playtally.runtime import reliable_checkpoint


def drop_surplus(
    documents: DataFrame,
    key_exprs: Mapping[str, Column | str],
    cluster_members: DataFrame,
) -> DataFrame:
    """Drop duplicate documents and return the remaining rows unchanged.

    ``cluster_members`` has one row per document that has duplicates, with the key columns from ``key_exprs`` and a
    ``stays`` flag. When several rows share a key, exactly one is kept if any of them is flagged. Text is shuffled
    only if the duplicate keys are too large to broadcast.
    """
    keys = list(key_exprs)
    grouped = aggregate(
        cluster_members, keys, {"stays": "bool_or(stays)", "repeats": "count(*) > 1"}
    )
    duplicate_keys = reliable_checkpoint(grouped.filter("repeats OR NOT stays"))
    passthrough = PassthroughColumns(documents)
    keyed_docs = passthrough.beside(**key_exprs)
    deduped = anti_join(keyed_docs, build_key_set(duplicate_keys, keys), keys)
    if not (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        deduped = deduped.unionByName(
            semi_join(keyed_docs, build_key_set(tied_keys, keys), keys).dropDuplicates(
                keys
            )
        )
    return passthrough.restore(deduped)
