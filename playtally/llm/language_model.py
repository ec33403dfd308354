"""Document scoring with a hidden Markov language model trained on the corpus itself.

A hidden state emits a word in two steps: the word's shape, then the word given that shape. The first step
has a fixed number of parameters, which Baum-Welch learns from every training token. The second uses exact
word counts with add-one smoothing. The vocabulary is unbounded and is never collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from playtally.functions.sql import aggregate
from playtally.llm.columns import TEXT_OR_EMPTY
from playtally.llm.hmm import HiddenMarkovModel, batch_sizes_per_step
from playtally.llm.lookups import partitioned_lookup
from playtally.llm.task_files import require_empty_folder
from playtally.llm.token_blocks import (
    BLOCK_SCHEMA,
    END_SHAPE,
    NUM_SHAPES,
    TokenBlock,
    encode_blocks,
    word_shapes,
)
from playtally.runtime import reliable_checkpoint, get_shuffle_partitions
from playtally.sources.files import create_text, read_text

# A task holds one vocabulary partition in memory at a time, so partitions grow in number rather than in size.
_DOCUMENTS_PER_PARTITION = 20_000
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class TokenizedCorpus:
    """Documents tokenised once into checkpointed blocks, with the vocabulary split into ``parts`` partitions.

    A-Z is lower-cased. Texts are split on ASCII whitespace, and one end token is appended.
    """

    blocks: DataFrame
    parts: int

    @classmethod
    def encode(
        cls,
        documents: DataFrame,
        held_out: Column | bool = False,
        parts: int | None = None,
    ) -> TokenizedCorpus:
        """Tokenise the documents. Those for which ``held_out`` is true are scored but excluded from training."""
        parts = parts or max(
            get_shuffle_partitions(documents.sparkSession),
            documents.count() // _DOCUMENTS_PER_PARTITION,
        )
        rows = documents.select(
            col("doc_id").cast("long"),
            lit(held_out).eqNullSafe(True).alias("held_out"),
            make_valid_utf8(expr(TEXT_OR_EMPTY)).alias("text"),
        )
        blocks = rows.mapInArrow(partial(encode_blocks, parts=parts), BLOCK_SCHEMA)
        return cls(
            reliable_checkpoint(
                blocks.withColumn("block", monotonically_increasing_id())
            ),
            parts,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``tokens_per_shape`` and ``words_per_shape`` are aggregated from its ``vocabulary``.

    ``history`` holds the HMM's mean log10 likelihood per training token before each Baum-Welch iteration,
    which shows whether training has converged.

    - A null or empty text is just the end token. Each text is a single sequence, regardless of length.
    - Duplicate rows and rows with a null or duplicate ``doc_id`` are all used for training and scored.
    - Without training documents every word is unknown and scores are still finite. Empty input gives empty output.
    - Other columns are ignored.
    """

    chain: HiddenMarkovModel
    vocabulary: DataFrame
    parts: int
    tokens_per_shape: np.ndarray
    words_per_shape: np.ndarray
    history: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        corpus: TokenizedCorpus,
        num_states: int = 8,
        passes: int = 6,
        seed: int = 0,
    ) -> LanguageModel:
        """Count the words, then run ``passes`` Baum-Welch iterations, each over all training tokens."""
        dictionary_chunks = corpus.blocks.selectExpr("inline(dictionary)").repartition(
            "part"
        )
        words = dictionary_chunks.selectExpr(
            "part", "inline(arrays_zip(split(words, ' '), counts)) AS (word, count)"
        )
        vocabulary = reliable_checkpoint(
            aggregate(
                words.filter("count > 0"), ["part", "word"], {"count": "sum(count)"}
            )
        )
        shape_counts = vocabulary.select(
            arrow_udf(word_shapes, "short")("word").alias("row"), "count", lit(1)
        )
        tokens_per_shape, words_per_shape = _sum_matrix_rows(shape_counts, NUM_SHAPES).T

        frequencies = (tokens_per_shape + 0.5) / (tokens_per_shape + 0.5).sum()
        chain = HiddenMarkovModel.initial(frequencies, num_states, seed)
        blocks = corpus.blocks.select("held_out", "lengths", "shapes", "tokens")
        schema = ", ".join(
            ["row long", *(f"state{state} double" for state in range(num_states))]
        )
        history = []
        for _ in range(passes):
            totals = _sum_matrix_rows(
                blocks.mapInArrow(partial(_expected_counts, chain=chain), schema),
                NUM_SHAPES + num_states + 2,
            )
            chain = HiddenMarkovModel.estimate(totals[:-1], frequencies)
            history.append(float(totals[-1, 0] / max(tokens_per_shape.sum(), 1)))
        return cls(
            chain,
            vocabulary,
            corpus.parts,
            tokens_per_shape,
            words_per_shape,
            tuple(history),
        )

    def save(self, folder: str) -> None:
        """Write the model to an empty folder. The parameters are written last, so a partial write can't be loaded."""
        spark = self.vocabulary.sparkSession
        require_empty_folder(spark, folder)
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        parameters = {
            "chain": [values.tolist() for values in self.chain],
            "parts": self.parts,
            "shapes": [self.tokens_per_shape.tolist(), self.words_per_shape.tolist()],
            "history": self.history,
        }
        create_text(spark, f"{folder}/parameters.json", json.dumps(parameters))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        parameters = json.loads(read_text(spark, f"{folder}/parameters.json"))
        chain = HiddenMarkovModel(*map(np.array, parameters["chain"]))
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            chain,
            vocabulary,
            parameters["parts"],
            *np.array(parameters["shapes"]),
            tuple(parameters["history"]),
        )

    def score(self, corpus: TokenizedCorpus) -> DataFrame:
        """Return one row per document with its exact log10 probability as ``score``.

        ``base_score`` is an add-one unigram baseline. ``n_known`` counts how many of the document's
        ``n_tokens`` occur among the ``train_tokens``.
        """
        if corpus.parts != self.parts:
            raise ValueError(
                f"Encode the documents with parts={self.parts}, as the model's vocabulary is."
            )
        dictionary_chunks = corpus.blocks.selectExpr(
            "block", "inline(dictionary)"
        ).drop("counts")
        counts = partitioned_lookup(
            self.vocabulary,
            dictionary_chunks,
            _lookup_word_counts,
            "block long, part long, counts array<long>",
        )
        score_fn = partial(
            _score_block,
            chain=self.chain,
            tokens=self.tokens_per_shape,
            distinct=self.words_per_shape,
        )
        blocks = corpus.blocks.drop("dictionary").withColumnRenamed("block", "part")
        return partitioned_lookup(
            counts.toDF("part", "stretch", "counts"), blocks, score_fn, _SCORE_SCHEMA
        )


def _sum_matrix_rows(rows: DataFrame, num_rows: int) -> np.ndarray:
    """Sum distributed matrix rows by row index (the first column) and collect them into a dense matrix."""
    totals = rows.groupBy("row").agg(*map(F.sum, rows.columns[1:])).toArrow()
    row_indices, *columns = (column.to_numpy() for column in totals.columns)
    matrix = np.zeros((num_rows, len(columns)))
    matrix[row_indices] = np.column_stack(columns)
    return matrix


def _expected_counts(
    batches: Iterator[pa.RecordBatch], chain: HiddenMarkovModel
) -> Iterator[pa.RecordBatch]:
    """Yield one task's expected counts, plus a final row whose first value is its log likelihood."""
    totals = np.zeros((len(chain.emission) + len(chain.start) + 2, len(chain.start)))
    for batch in batches:
        for row in range(len(batch)):
            block = TokenBlock.decode(batch, row)
            shapes = block.shapes[block.tokens[~block.held_out[block.document]]]
            counts, log_likelihood = chain.expected_counts(
                shapes, batch_sizes_per_step(block.lengths[~block.held_out])
            )
            totals[:-1] += counts
            totals[-1, 0] += log_likelihood
    nonzero_rows = np.flatnonzero(totals.any(axis=1))
    yield pa.record_batch(
        {
            "row": nonzero_rows,
            **{
                f"state{state}": column
                for state, column in enumerate(totals[nonzero_rows].T)
            },
        }
    )


def _lookup_word_counts(
    vocabulary: pa.Table, stretches: pa.RecordBatch
) -> pa.RecordBatch:
    words = pc.split_pattern(stretches["words"], " ")
    indices = pc.index_in(
        words.flatten(), value_set=vocabulary["word"].combine_chunks()
    )
    counts = pa.ListArray.from_arrays(
        words.offsets, vocabulary["count"].combine_chunks().take(indices).fill_null(0)
    )
    return pa.record_batch(
        {"block": stretches["block"], "part": stretches["part"], "counts": counts}
    )


def _score_block(
    stretches: pa.Table,
    blocks: pa.RecordBatch,
    chain: HiddenMarkovModel,
    tokens: np.ndarray,
    distinct: np.ndarray,
) -> pa.RecordBatch:
    """Score one block, given the corpus count of every word in its dictionary."""
    block = TokenBlock.decode(blocks, 0)
    counts = (
        stretches.sort_by("stretch")["counts"].combine_chunks().flatten().to_numpy()
    )
    shapes = block.shapes[block.tokens]
    # Reserve one count per shape for out-of-vocabulary words, except for the end token's shape, which has no other words.
    shape_totals = tokens + distinct + 1
    shape_totals[END_SHAPE] = tokens[END_SHAPE] + 1
    log_count_sums = block.per_document(np.log10(counts + 1)[block.tokens])
    prob_per_count = (
        chain.step_probabilities(shapes, batch_sizes_per_step(block.lengths))
        / shape_totals[shapes]
    )
    return pa.record_batch(
        {
            "doc_id": blocks["doc_ids"][0].values,
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": block.per_document((counts > 0)[block.tokens]).astype(np.int64),
            "train_tokens": np.full(len(block.lengths), tokens.sum(), np.int64),
            "base_score": log_count_sums
            - block.lengths * np.log10(tokens.sum() + distinct.sum() + 1),
            "score": log_count_sums + block.per_document(np.log10(prob_per_count)),
        }
    )
