"""Block-wise passes over documents for models that store a small vector per vocabulary term.

The model is a table with the `sums` of each `term`. It is never collected or broadcast, so the
vocabulary can be any size. Documents are hash-partitioned into blocks of bounded size. Each pass
joins a block to the model rows for its terms and emits new partial sums, so even the most frequent
term is sent only once per block. Larger blocks let more documents share a model row, so blocks are
large and processed in slices. Documents, terms and models are stored as bucketed tables, so a pass
shuffles only the joined model rows and the partial sums.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.operators import segments
from courseloom.operators.joins import attach
from courseloom.operators.shipping import register_pickle_by_value
from courseloom.sources.scratch import (
    MAX_BUCKETS,
    materialize_bucketed,
    materialize_with_metric,
)

register_pickle_by_value(__name__)

TERM_SUMS_SCHEMA = "term string, sums array<double>"
BLOCK_ENTRIES = 3_000_000
SLICE_ENTRIES = 20_000


@dataclass(frozen=True)
class TermBlock:
    """A slice of documents with the term index, value and `model` row of each document-term entry."""

    texts: pa.Table
    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    model: np.ndarray


@dataclass(frozen=True)
class TermBlocks:
    """Documents bucketed by `block`, the distinct terms of each block, and the model's width."""

    texts: DataFrame
    needed: DataFrame
    width: int
    tasks: int

    @classmethod
    def deal(cls, texts: DataFrame, id_column: str, width: int) -> "TermBlocks":
        """Hash-partition `texts` into blocks. Expects parallel array columns `terms` and `values`."""
        texts, num_entries = materialize_with_metric(
            texts, "texts", F.sum(F.size("terms"))
        )
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_blocks = max((num_entries or 0) // BLOCK_ENTRIES + 1, parallelism)
        block_texts = texts.withColumn(
            "block", F.pmod(F.xxhash64(id_column), F.lit(num_blocks))
        )
        block_terms = block_texts.select(
            "block", F.explode("terms").alias("term")
        ).distinct()
        # Extra partitions reduce the chance that two blocks hash to the same task.
        num_partitions = min(
            3 * num_blocks if (num_entries or 0) > BLOCK_ENTRIES else num_blocks,
            MAX_BUCKETS,
        )
        block_texts, block_terms = (
            materialize_bucketed(
                df.repartition(num_partitions, key), f"by-{key}", num_partitions, key
            )
            for df, key in ((block_texts, "block"), (block_terms, "term"))
        )
        return cls(block_texts, block_terms, width, num_partitions)

    def apply(
        self, model: DataFrame, func: Callable[[TermBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each slice of documents. Terms missing from `model` default to zeros."""
        width = self.width

        def process_block(texts: pa.Table, model_rows: pa.Table) -> pa.Table:
            return pa.concat_tables(
                map(func, _split_block(texts, model_rows, width)[1])
            )

        return self._with_rows(model, process_block, schema)

    def sums_by_term(
        self, model: DataFrame, contribution_fn: Callable[[TermBlock], np.ndarray]
    ) -> DataFrame:
        """Sum the per-entry vectors from `contribution_fn` by term in each block (TERM_SUMS_SCHEMA)."""
        width = self.width

        def aggregate_block(texts: pa.Table, model_rows: pa.Table) -> pa.Table:
            terms, slices = _split_block(texts, model_rows, width)
            sums = np.zeros(len(terms) * width)
            for block_slice in slices:
                flat_indices = block_slice.terms[:, None].astype(
                    np.int64
                ) * width + np.arange(width)
                np.add.at(
                    sums, flat_indices.ravel(), contribution_fn(block_slice).ravel()
                )
            return pa.table(
                {"term": terms, "sums": matrix_to_list_array(sums.reshape(-1, width))}
            )

        return self._with_rows(model, aggregate_block, TERM_SUMS_SCHEMA)

    def _with_rows(self, model: DataFrame, run: Callable, schema: str) -> DataFrame:
        model_rows = (
            attach(self.needed, model, "term")
            .repartition(self.tasks, "block")
            .groupBy("block")
        )
        return self.texts.groupBy("block").cogroup(model_rows).applyInArrow(run, schema)

    def add_up(
        self, partial_sums: DataFrame, power: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Aggregate partial sums into a model. Also return each column's sum of `value ** power`."""
        # Terms are unique within a block, so map-side aggregation would only cost memory.
        by_term = partial_sums.repartition(self.tasks, "term").groupBy("term")
        model = by_term.agg(self._column_sums(1).alias("sums"))
        model = materialize_bucketed(model, "term-sums", self.tasks, "term")
        totals = model.agg(self._column_sums(power)).first()[0]
        return model, np.array([total or 0.0 for total in totals])

    def _column_sums(self, power: int) -> Column:
        sum_exprs = (
            f"sum(pow(sums[{column}], {power}))" for column in range(self.width)
        )
        return F.expr(f"array({', '.join(sum_exprs)})")


def _split_block(
    texts: pa.Table, model_rows: pa.Table, width: int
) -> tuple[pa.Array, Iterator[TermBlock]]:
    """Return a block's distinct terms and an iterator of document slices with their model rows."""
    encoded_terms = texts["terms"].combine_chunks().flatten().dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    values, offsets = segments.flatten(texts["values"].combine_chunks())
    sums, _ = segments.flatten(model_rows["sums"].combine_chunks())
    model = np.zeros((len(encoded_terms.dictionary), width))
    model[pc.index_in(model_rows["term"], encoded_terms.dictionary).to_numpy()] = (
        sums.reshape(-1, width)
    )

    def iter_slices() -> Iterator[TermBlock]:
        for start, end in pairwise(
            segments.find_run_offsets(offsets[:-1] // SLICE_ENTRIES)
        ):
            span = slice(offsets[start], offsets[end])
            local_offsets = offsets[start : end + 1] - offsets[start]
            yield TermBlock(
                texts[start:end],
                local_offsets,
                term_ids[span],
                values[span],
                model[term_ids[span]],
            )

    return encoded_terms.dictionary, iter_slices()


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return segments.to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
