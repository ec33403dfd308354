"""Allow or block URLs using explicit rules, falling back to logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, when

from playtally.functions.sql import literal, to_aliased_columns
from playtally.llm.arrays import byte_lengths, split_by_size
from playtally.llm.columns import PassthroughColumns, lower_ascii
from playtally.llm.sampling import balanced_sample
from playtally.llm.url_model import (
    NUM_BUCKETS,
    L2_PENALTIES,
    NgramFeatures,
    fit_with_cross_validation,
    sigmoid,
)

ALLOW, BLOCK = "allow", "block"
SAMPLE_ROWS = 10_000

_NUM_FOLDS = 3
_BYTES_AT_ONCE = 2**18
_URL_PART = (
    "regexp_extract(make_valid_utf8(coalesce(url, '')), '://([^/?#]*)([^?#]*)', {})"
)
_HOST_AND_PATH = {"host": lower_ascii(_URL_PART.format(1)), "path": _URL_PART.format(2)}


class UrlRule(NamedTuple):
    """Matches URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """Predicts which URLs to block. ``penalty`` is the L2 penalty selected by cross-validation."""

    weights: np.ndarray
    penalty: float

    @classmethod
    def fit(cls, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> UrlClassifier:
        """Train on a DataFrame of ``url`` and ``verdict``, skipping rows labelled neither allow nor block.

        Uses a roughly class-balanced sample of at most ``sample_rows`` distinct rows. Folds are grouped by host,
        so the penalty is tuned for unseen hosts. With no training rows, every predicted probability is 0.5.
        """
        label = f"CASE verdict WHEN '{ALLOW}' THEN 0 WHEN '{BLOCK}' THEN 1 END"
        sample = balanced_sample(
            labelled.select(*to_aliased_columns({**_HOST_AND_PATH, "label": label})),
            sample_rows,
        )
        sample = sample.selectExpr(
            "*", f"pmod(xxhash64(host), {_NUM_FOLDS}) AS fold"
        ).coalesce(1)
        if not len(
            fitted := sample.mapInArrow(
                _fit_sample, "weights array<float>, penalty double"
            ).toArrow()
        ):
            return cls(np.zeros(NUM_BUCKETS, np.float32), L2_PENALTIES[0])
        return cls(fitted["weights"][0].values.to_numpy(), fitted["penalty"][0].as_py())

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Classify each URL, adding ``host``, ``path``, the matching ``rule``, ``verdict`` and ``block_probability``.

        The longest matching rule applies, with ties broken by list order. If no rule matches, a URL is blocked when
        its probability exceeds the threshold. The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``,
        with A-Z lowercased; the path continues up to ``?`` or ``#``. No shuffle is required.

        - A URL that is null, empty or missing ``://`` gets an empty host and path. Long URLs are not truncated.
        - Duplicate rows get the same verdict, and empty input produces no rows.
        - Other columns pass through unless their names collide with the five output columns.
        """
        passthrough = PassthroughColumns(pages)
        weights = self.weights

        def predict_block_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            chunks = split_by_size(
                byte_lengths(hosts) + byte_lengths(paths), _BYTES_AT_ONCE
            )
            logits = [
                NgramFeatures.of(hosts[chunk], paths[chunk]).logits(weights)
                for chunk in chunks
            ]
            return pa.array(sigmoid(np.concatenate([[], *logits])))

        df = passthrough.beside(**_HOST_AND_PATH).withColumn(
            "rule", expr(_longest_matching_rule_sql(rules))
        )
        df = df.withColumn(
            "probability",
            arrow_udf(predict_block_probability, "double")("host", "path"),
        )
        probability = col("probability")
        verdict = coalesce(
            "rule.verdict", when(probability > threshold, BLOCK).otherwise(ALLOW)
        )
        return passthrough.restore(
            df,
            host="host",
            path="path",
            rule="rule.name",
            verdict=verdict,
            block_probability=probability,
        )


def _longest_matching_rule_sql(rules: Sequence[UrlRule]) -> str:
    """Build SQL for a struct of the longest matching rule's ``name`` and ``verdict``, or null if none matches."""
    cases = [
        f"WHEN endswith(concat('.', host), {literal(f'.{rule.host}')}) AND startswith(path, {literal(rule.path)}) "
        f"THEN struct({literal(rule.host + rule.path)} AS name, {literal(rule.verdict)} AS verdict)"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return (
        f"(CASE {' '.join(cases)} END)"
        if cases
        else "CAST(NULL AS struct<name: string, verdict: string>)"
    )


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on the executor so that only the fitted model is collected to the driver."""
    if non_empty_batches := [batch for batch in batches if len(batch)]:
        hosts, paths, labels, folds = pa.concat_batches(non_empty_batches).columns
        weights, penalty = fit_with_cross_validation(
            NgramFeatures.of(hosts, paths), labels.to_numpy(), folds.to_numpy()
        )
        yield pa.record_batch({"weights": [weights], "penalty": [penalty]})
