"""Sort-based exact deduplication of document text.

The normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes equal
texts adjacent, and each text is compared in full with its neighbour. The id is the last sort key,
so a large duplicate group is spread over many partitions. Only the first and last text of each
partition are compared again, to merge runs that span a partition boundary.
"""

import hashlib
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseloom.llm.documents import (
    map_documents,
    deduplicate_by_id,
    write_staging_table,
    texts,
)
from courseloom.operators.shipping import Batches

# Partitioning on a text prefix of this length plus the digest bounds the partitioner's sample size.
SORT_PREFIX_BYTES = 32


def find_exact_duplicates(
    docs_df: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Group documents whose texts are byte-identical after lower-casing A-Z.

    Returns each document's doc_id, keep_id (the smallest or largest id in its group), group_size,
    kept and text_sha256 (the digest of the normalised text). Null and empty texts form one group.
    Rows with a null id are dropped, rows with the same id count once, other columns are ignored,
    and empty input gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    id_order, id_agg = (
        (F.asc("doc_id"), F.min) if keep == "smallest" else (F.desc("doc_id"), F.max)
    )
    schema = "head binary, text_sha256 string, content binary"
    runs_df = write_staging_table(
        map_documents(deduplicate_by_id(texts(docs_df)), lambda: _normalise, schema)
        .repartitionByRange("head", "text_sha256", id_order)
        .sortWithinPartitions("head", "text_sha256", "content", id_order)
        .mapInArrow(
            _label_duplicate_runs,
            "doc_id long, text_sha256 string, run long, edge binary",
        ),
        "sorted-runs",
    )

    boundary_df = runs_df.filter(F.col("edge").isNotNull())
    run_leaders_df = boundary_df.select(
        "run", id_agg("run").over(Window.partitionBy("edge")).alias("leader")
    )
    groups_df = (
        runs_df.groupBy("run")
        .count()
        .join(run_leaders_df.distinct(), "run", "left")
        .withColumn("keep_id", F.coalesce("leader", "run"))
        .withColumn("group_size", F.sum("count").over(Window.partitionBy("keep_id")))
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return runs_df.join(groups_df, "run").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def _normalise(rows: pa.RecordBatch) -> list[pa.Array]:
    content = pc.ascii_lower(rows["text"]).cast(pa.binary())
    values = content.to_pylist()
    prefixes = pa.array([value[:SORT_PREFIX_BYTES] for value in values], pa.binary())
    return [
        prefixes,
        pa.array([hashlib.sha256(value).hexdigest() for value in values]),
        content,
    ]


def _label_duplicate_runs(batches: Batches) -> Batches:
    """Label each run of equal texts with its first doc_id.

    Only the partition's first and last rows keep their text, in the `edge` column.
    """
    non_empty_batches = (batch for batch in batches if batch.num_rows)
    batch, prev_text, run_id = next(non_empty_batches, None), None, 0
    while batch is not None:
        doc_ids = batch["doc_id"].to_numpy()
        content = batch["content"]
        first_text = content[0].as_py()
        last_text = content[-1].as_py()
        text_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate([[first_text != prev_text], text_changed])
        run_ids = np.concatenate([[run_id], doc_ids[is_run_start]])[
            np.cumsum(is_run_start)
        ]

        next_batch = next(non_empty_batches, None)
        boundary_texts = [None] * len(doc_ids)
        if prev_text is None:
            boundary_texts[0] = first_text
        if next_batch is None:
            boundary_texts[-1] = last_text
        yield pa.record_batch(
            [
                doc_ids,
                batch["text_sha256"],
                run_ids,
                pa.array(boundary_texts, pa.binary()),
            ],
            ["doc_id", "text_sha256", "run", "edge"],
        )
        batch, prev_text, run_id = next_batch, last_text, run_ids[-1]
