"""Text expressions and helpers for passing input columns through an operator unchanged."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from playtally.runtime import reliable_checkpoint

TEXT_OR_EMPTY = "coalesce(text, '')"

# Composite key that distinguishes documents even when ids are null or duplicated.
DOC_KEY_EXPRS = {"doc_id": "doc_id", "text_hash": "xxhash64(text)"}


def lower_ascii(text: str) -> str:
    """Return SQL that lowercases only A-Z. Pure ASCII input uses ``lower``, which is equivalent and much faster."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return (
        f"IF(octet_length({text}) = char_length({text}), lower({text}), {translated})"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document hashes to the given deterministic fold. Null ids belong to no fold."""
    return expr(f"crc32(CAST(doc_id AS string)) % {num_folds} <=> {fold}")


class PassthroughColumns:
    """Preserves input columns under temporary aliases to avoid name collisions with an operator's columns."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._neutral = [f"_carried_{i}" for i in range(len(rows.columns))]

    def beside(self, **derived_columns: Column | str) -> DataFrame:
        """Return the aliased input columns plus ``derived_columns``, which can reference the original names."""
        return self._rows.select("*", *map(_to_column, derived_columns.values())).toDF(
            *self._neutral, *derived_columns
        )

    def numbered(self, **derived_columns: Column | str) -> DataFrame:
        """Like ``beside``, but add a ``place`` that is stable across reads and distinguishes heavily duplicated rows.

        ``place`` is the row index within the Parquet file. Other sources get a generated id and are checkpointed.
        """
        try:
            return self.beside(
                **derived_columns,
                place=self._rows.metadataColumn("_metadata")["row_index"],
            )
        except AnalysisException:
            return reliable_checkpoint(
                self.beside(**derived_columns, place=monotonically_increasing_id())
            )

    def neutral_name(self, name: str) -> str:
        """Return the temporary alias of an input column."""
        return self._neutral[
            [column.lower() for column in self._rows.columns].index(name)
        ]

    def restore(self, rows: DataFrame, **results: Column | str) -> DataFrame:
        """Restore the input columns and append ``results``. A result replaces an input column of the same name."""
        result_columns = {
            name: _to_column(value).alias(name) for name, value in results.items()
        }
        name_pairs = zip(self._rows.columns, self._neutral)
        restored_columns = [
            result_columns.pop(name.lower(), col(temp_name).alias(name))
            for name, temp_name in name_pairs
        ]
        return rows.select(*restored_columns, *result_columns.values())


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value
