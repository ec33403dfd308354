"""Language identification with calibrated rejection: fitted on a bounded sample, applied without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from playtally.functions.sql import filter_without_pushdown
from playtally.llm.columns import TEXT_OR_EMPTY
from playtally.llm.sampling import balanced_sample
from playtally.llm.subword_model import BUCKET_BITS, Examples, SubwordModel, Subwords

UNDETERMINED = "und"
MIN_SCORE = 0.5
_NUM_FOLDS = 2
_HISTOGRAM_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
)
_MODEL_SCHEMA = pa.schema(
    {
        "languages": pa.list_(pa.string()),
        "embeddings": pa.list_(pa.float32()),
        "weights": pa.list_(pa.float32()),
        "biases": pa.list_(pa.float32()),
        "calibration": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on at most ``sample_rows`` distinct labelled texts, roughly balanced across languages.

    Each text is represented by a histogram of all its subwords, with at most one entry per bucket regardless of
    length. Scores are calibrated by cross-fitting: a model trained on each half of the sample is evaluated on the other.
    """

    sample_rows: int = 2000
    dimensions: int = 16
    steps: int = 2000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts the language from the full ``text`` alone, so duplicate texts and rows get identical results.

    - A text that is null, empty or has no letters is labelled ``und``, scores 0 and is rejected.
    - Any other text gets the most likely trained language, the first by name on a tie. Its score is the calibrated
      probability, and it is rejected if that is below ``min_score``.
    - Training drops duplicates and rows with no ``lang`` or no letters, so they can't displace a language from the sample.
      With no training rows, as in an empty table, all texts are ``und``, and only those without letters are rejected.
    - Other columns never affect a prediction.
    """

    languages: tuple[str, ...]
    model: SubwordModel
    min_score: float = MIN_SCORE

    @classmethod
    def fit(
        cls, documents: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> LanguageIdentifier:
        labelled = documents.selectExpr("text", "CAST(lang AS string) AS label").where(
            col("text").rlike(r"\p{L}")
        )
        sample = balanced_sample(labelled, training.sample_rows, _to_histograms)
        fit = partial(_fit_sample, training=training)
        return cls._from_row(
            sample.coalesce(1).mapInArrow(fit, from_arrow_schema(_MODEL_SCHEMA))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder, so that later crawls need no labels and are classified consistently."""
        row = _serialize_model(self.languages, self.model, self.min_score)
        spark.createDataFrame(pa.Table.from_batches([row])).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageIdentifier:
        return cls._from_row(spark.read.parquet(folder))

    @classmethod
    def _from_row(cls, model_df: DataFrame) -> LanguageIdentifier:
        if not len(table := model_df.toArrow()):
            return cls(
                (),
                SubwordModel(
                    *(
                        np.zeros(shape, np.float32)
                        for shape in [(2**BUCKET_BITS, 0), (0, 1), 1]
                    )
                ),
            )
        languages, *parameters = (column[0].values for column in table.columns)
        embeddings, weights, biases, (*calibration, min_score) = (
            values.to_numpy() for values in parameters
        )
        embeddings = embeddings.reshape(-1, 2**BUCKET_BITS).T
        weights = weights.reshape(-1, len(biases))
        return cls(
            tuple(languages.to_pylist()),
            SubwordModel(embeddings, weights, biases, *calibration),
            min_score,
        )

    def prediction(self) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``rejected`` for the ``text`` column."""
        model = self.model
        min_score = self.min_score
        num_languages = len(self.languages)
        names = pa.array([*self.languages, UNDETERMINED])

        def predict(texts: pa.Array) -> pa.Array:
            probabilities, has_letter = model.predict(texts)
            probabilities[:, num_languages] = 0
            best_index = probabilities.argmax(axis=1)
            score = probabilities.max(axis=1) * has_letter
            rejected = ~has_letter | (num_languages > 0) & (score < min_score)
            fields = [
                names.take(np.where(has_letter, best_index, num_languages)),
                pa.array(score),
                pa.array(rejected),
            ]
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "rejected"]
            )

        return arrow_udf(predict, "lang_pred string, score double, rejected boolean")(
            expr(TEXT_OR_EMPTY)
        )

    def accepted(self, documents: DataFrame) -> DataFrame:
        """Return the rows that are not rejected, unchanged."""
        return documents.where(~self.prediction()["rejected"])


def _fit_sample(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Train on the executor that holds the sample, so that only the model is collected to the driver."""
    if not (non_empty_batches := [batch for batch in batches if len(batch)]):
        return
    sample = pa.concat_batches(non_empty_batches)
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    examples = Examples.of(labels, sample["buckets"], sample["counts"])
    rng = np.random.default_rng(training.seed)

    def train(train_examples: Examples) -> SubwordModel:
        hyperparameters = training.dimensions, training.steps, training.learning_rate
        return SubwordModel.train(train_examples, len(languages), *hyperparameters, rng)

    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    trials = []
    num_held_out = 0
    for fold in range(_NUM_FOLDS):
        # A language with a single example can't be evaluated, since it would be missing from the training folds.
        if (held_out := (folds == fold) & np.isin(labels, labels[folds != fold])).any():
            trials += train(examples.subset(folds != fold)).trials(
                examples.subset(held_out), rng
            )
            num_held_out += held_out.sum()
    yield _serialize_model(
        languages, train(examples).calibrated(trials, num_held_out), MIN_SCORE
    )


def _serialize_model(
    languages: Sequence[str], model: SubwordModel, min_score: float
) -> pa.RecordBatch:
    calibration = [model.sharpness, model.doubt, min_score]
    columns = [
        list(languages),
        model.embeddings.T.ravel(),
        model.weights.ravel(),
        model.biases,
        calibration,
    ]
    return pa.record_batch([[values] for values in columns], schema=_MODEL_SCHEMA)


def _to_histograms(drawn: DataFrame) -> DataFrame:
    def compute_histograms(texts: pa.Array) -> pa.Array:
        histograms = [
            Subwords.of(texts.slice(row, 1)).histogram() for row in range(len(texts))
        ]
        return pa.array(histograms, _HISTOGRAM_TYPE)

    features = drawn.select(
        "draw",
        "label",
        arrow_udf(compute_histograms, from_arrow_type(_HISTOGRAM_TYPE))("text").alias(
            "own"
        ),
    )
    return filter_without_pushdown(
        features.select("draw", "label", "own.*"), "size(buckets) > 0"
    )
