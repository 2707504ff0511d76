"""Exact near-duplicate clustering by Jaccard similarity of word shingles.

Candidate pairs come from R-trees over count vectors (`count_tree`) and are verified against their
shingle sets. A single global tree would be neither distributed nor selective, so documents are
first partitioned into cells keyed by a shared shingle, and large cells are split into tiles. The
search runs in two passes:

1. Seed pass. Each document is assigned to a few cells and searches for one match among their
   lowest-id documents. This merges most of a near-duplicate cluster of any size in linear work.
2. Exhaustive pass. Two similar documents must share one of their rarest shingles (prefix
   filtering), so those shingles are the cell keys. Pairs within a cluster are skipped because they
   cannot change the result, and the largest cluster in each cell is left off the probe side.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.llm import arrays, packets
from courseloom.llm.components import connected_components
from courseloom.llm.count_tree import NUM_TOKEN_GROUPS, Boxes, CountTree, count_vectors
from courseloom.llm.documents import (
    map_documents,
    deduplicate_by_id,
    write_staging_table,
    texts,
)
from courseloom.llm.repeats import Occurrences, find_repeated_keys
from courseloom.llm.words import Words
from courseloom.operators import segments
from courseloom.operators.joins import assign_tiles, skew_join
from courseloom.operators.ranking import top_k
from courseloom.operators.shipping import Batches

SEED_CELLS = 3
SEED_CANDIDATES = 16
TILE_ROWS = 1_000

_POINTS_PER_TREE = 20_000


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster documents by linking shingle sets with a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    produces one shingle of all its words. A null text or one without words has no shingles and
    matches nothing. Shingles are compared by 64-bit hash.

    Returns doc_id, n_shingles and component_id, the minimum id in the document's connected
    component, including its own. Rows with a null id are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input produces an empty result.
    """
    members, sets, least = _prepare_shingle_sets(docs, threshold, shingle_words)
    clusters = sets.select("doc_id", F.col("doc_id").alias("class_id"))
    seed_pairs = _find_candidate_pairs(
        *_seed_cells(sets), sets, least, tile_rows, one_each=True
    )
    clusters = _merge_clusters(clusters, _verified(seed_pairs, sets, least))
    prefix_pairs = _find_candidate_pairs(
        *_prefix_cells(sets, clusters, least), sets, least, tile_rows
    )
    clusters = _merge_clusters(clusters, _verified(prefix_pairs, sets, least))

    assignments = skew_join(
        members, clusters.withColumnRenamed("doc_id", "first_id"), "first_id", "left"
    )
    component_id = F.coalesce("class_id", "first_id").alias("component_id")
    return assignments.select("doc_id", "n_shingles", component_id)


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    tile_rows: int = TILE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the member documents of each set.

    Pairs have columns src, dst (the smaller id) and jaccard. The members table maps each doc_id to
    the `first_id` that identifies its set, so exact duplicates are never paired. The pair count is
    quadratic in the size of a group of distinct near-duplicates; `cluster_near_duplicates` applies
    the same input and matching rules but needs only a few of those pairs.
    """
    members, sets, least = _prepare_shingle_sets(docs, threshold, shingle_words)
    singletons = sets.select("doc_id", F.col("doc_id").alias("class_id"))
    candidates = _find_candidate_pairs(
        *_prefix_cells(sets, singletons, least), sets, least, tile_rows
    )
    return _verified(candidates, sets, least), members


def _prepare_shingle_sets(
    docs: DataFrame, threshold: float, shingle_words: int
) -> tuple[DataFrame, DataFrame, Fraction]:
    """Return the document-to-set mapping, the candidate sets, and the threshold as a fraction."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive."
        )
    least = Fraction(threshold).limit_denominator(1_000_000)
    corpus = deduplicate_by_id(texts(docs))
    members = write_staging_table(
        _group_identical_sets(corpus, shingle_words), "members"
    )
    return (
        members,
        write_staging_table(
            _filter_candidate_sets(corpus, members, shingle_words, least),
            "shingle-sets",
        ),
        least,
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, in text order, and each hash's text index."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    sizes = np.where(words.counts > 0, np.maximum(words.counts, shingle_words), 0)
    offsets = segments.sizes_to_offsets(sizes)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[segments.expand_ranges(offsets[:-1], words.counts)] = hashes
    window_counts = np.maximum(sizes - shingle_words + 1, 0)
    shingles = arrays.window_hashes(padded, shingle_words)[
        segments.expand_ranges(offsets[:-1], window_counts)
    ]
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), window_counts)
    (shingles, text_indices), _ = packets.distinct(np.stack([shingles, text_indices]))
    return shingles, text_indices.view(np.int64)


def _group_identical_sets(corpus: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's n_shingles and `first_id`, the minimum id of its non-empty set."""

    def fingerprint(batch: pa.RecordBatch) -> list:
        shingles, text_indices = shingle_sets(batch["text"], shingle_words)
        offsets = np.searchsorted(text_indices, np.arange(batch.num_rows + 1))
        digests = [
            xxhash.xxh3_128_digest(np.sort(shingles[start:end]))
            for start, end in pairwise(offsets)
        ]
        return [np.diff(offsets), pa.array(digests, pa.binary())]

    fingerprints = write_staging_table(
        map_documents(corpus, lambda: fingerprint, "n_shingles long, digest binary"),
        "sizes",
    )
    first_ids = fingerprints.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return skew_join(fingerprints, first_ids, "digest").selectExpr(
        "doc_id", "n_shingles", "IF(n_shingles > 0, first_id, doc_id) AS first_id"
    )


def _filter_candidate_sets(
    corpus: DataFrame, members: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Return shared `shingles` and `counts` for each distinct set that could meet the threshold.

    A shingle unique to one document cannot be in an intersection, so it only adds to n_shingles.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Occurrences:
        shingles, text_indices = shingle_sets(batch["text"], shingle_words)
        return Occurrences([shingles], batch["doc_id"].to_numpy()[text_indices])

    def add_count_vectors(batches: Batches) -> Batches:
        for batch in batches:
            counts = count_vectors(*segments.flatten(batch["shingles"]))
            yield batch.append_column(
                "counts", pa.array(map(bytes, counts), pa.binary())
            )

    shared = find_repeated_keys(
        corpus, extract_shingles, 1, packets.shard_count(corpus)
    ).toDF("doc_id", "shingles")
    # A broadcast join would run both Python steps in one task, requiring two Python workers.
    candidate_sets = (
        shared.join(members.filter("doc_id = first_id").hint("merge"), "doc_id")
        .filter(F.size("shingles") >= _min_overlap(least))
        .select("doc_id", "n_shingles", "shingles")
    )
    schema = "doc_id long, n_shingles long, shingles array<long>, counts binary"
    return candidate_sets.mapInArrow(add_count_vectors, schema)


def _min_overlap(least: Fraction) -> Column:
    return F.expr(f"(n_shingles * {least.numerator} - 1) div {least.denominator} + 1")


def _seed_cells(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the probes and index points (cell, doc_id, class_id) for the seed pass."""
    cell = F.explode(F.slice(F.sort_array("shingles"), 1, SEED_CELLS)).alias("cell")
    entries = write_staging_table(
        sets.select(cell, "doc_id", F.col("doc_id").alias("class_id")), "seed-cells"
    )
    return entries, write_staging_table(
        top_k(entries, ["cell"], ["doc_id"], SEED_CANDIDATES), "seed-partners"
    )


def _prefix_cells(
    sets: DataFrame, clusters: DataFrame, least: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and index points for the exhaustive pass.

    Shingles found in only one cluster rank first in the prefix order and are not used as cell keys.
    """
    postings = sets.join(clusters, "doc_id").select(
        F.explode("shingles").alias("cell"), "doc_id", "class_id", "n_shingles"
    )
    multi_cluster_cells = (
        postings.groupBy("cell")
        .agg(
            F.count("*").alias("holders"),
            F.expr("min(class_id) < max(class_id) AS mixed"),
        )
        .filter("mixed")
    )
    prefix_length = F.greatest(
        F.size("ranked") - _min_overlap(least) + 1, F.lit(0)
    ).cast("int")
    entries = write_staging_table(
        postings.join(write_staging_table(multi_cluster_cells, "contested"), "cell")
        .groupBy("doc_id", "class_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "cell")))["cell"].alias(
                "ranked"
            )
        )
        .select(
            F.explode(F.slice("ranked", 1, prefix_length)).alias("cell"),
            "doc_id",
            "class_id",
        ),
        "prefixes",
    )
    largest_clusters = (
        entries.groupBy("cell", "class_id")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "class_id"))["class_id"].alias("largest"),
            F.count("*"),
        )
        .toDF("cell", "largest", "classes")
    )
    points = write_staging_table(
        skew_join(entries, largest_clusters.filter("classes > 1"), "cell"),
        "prefix-cells",
    )
    return points.filter("class_id != largest"), points


def _find_candidate_pairs(
    probes: DataFrame,
    points: DataFrame,
    sets: DataFrame,
    least: Fraction,
    tile_rows: int,
    one_each: bool = False,
) -> DataFrame:
    """Return the probe-point pairs (src, dst) within each cell that survive R-tree pruning.

    With `one_each`, each tree returns only the lowest-id candidate per document.
    """

    def search(tiles: pa.Table) -> pa.Table:
        return _search_tiles(tiles, least, one_each)

    probes, points, tile_keys = assign_tiles(probes, points, ["cell"], tile_rows)
    columns = [F.xxhash64(*tile_keys).alias("tile"), "doc_id", "class_id"]
    probe_entries = probes.select(*columns, F.lit(True).alias("is_probe"))
    entries = write_staging_table(
        probe_entries.union(points.select(*columns, F.lit(False))), "tiles"
    )
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_trees = max(entries.count() // _POINTS_PER_TREE, num_partitions)
    pairs = (
        entries.join(sets.drop("shingles"), "doc_id")
        .withColumn("tree", F.pmod("tile", F.lit(num_trees)))
        .groupBy("tree")
        .applyInArrow(search, "src long, dst long")
    )
    return write_staging_table(pairs.distinct(), "candidates")


def _search_tiles(entries: pa.Table, least: Fraction, one_each: bool) -> pa.Table:
    doc_ids = entries["doc_id"].to_numpy()
    is_probe = entries["is_probe"].to_numpy()
    counts = np.frombuffer(b"".join(entries["counts"].to_pylist()), np.int32).reshape(
        -1, NUM_TOKEN_GROUPS
    )
    coordinates = (
        entries[name].to_numpy() for name in ("tile", "class_id", "n_shingles")
    )
    boxes = Boxes.of_points(counts, *coordinates)
    probes = np.flatnonzero(is_probe)
    points = np.flatnonzero(~is_probe)

    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    min_neighbors = np.arange(len(unique_ids))
    pair_chunks = [np.empty(0, np.int64)]
    for probe_hits, point_hits in CountTree(boxes.take(points)).search(
        boxes.take(probes), least
    ):
        probe_docs = doc_indices[probes[probe_hits]]
        point_docs = doc_indices[points[point_hits]]
        if one_each:
            np.minimum.at(min_neighbors, probe_docs, point_docs)
        else:
            pair_chunks.append(
                np.maximum(probe_docs, point_docs) << 32
                | np.minimum(probe_docs, point_docs)
            )
    matched = np.flatnonzero(min_neighbors < np.arange(len(unique_ids)))
    pairs = np.unique(
        np.concatenate([*pair_chunks, matched << 32 | min_neighbors[matched]])
    )
    return pa.table(
        {"src": unique_ids[pairs >> 32], "dst": unique_ids[pairs & 0xFFFFFFFF]}
    )


def _verified(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the pairs whose exact `jaccard` similarity meets the threshold `least`."""
    doc_shingles = sets.select("doc_id", "n_shingles", "shingles")
    joined = skew_join(
        pairs,
        doc_shingles.toDF("dst", "dst_size", "dst_shingles"),
        "dst",
        shard_rows=TILE_ROWS,
    )
    joined = joined.join(doc_shingles.toDF("src", "src_size", "src_shingles"), "src")
    overlap = F.size(F.array_intersect("src_shingles", "dst_shingles")).cast("long")
    total_size = F.col("src_size") + F.col("dst_size")
    meets_threshold = (
        overlap * (least.numerator + least.denominator) >= total_size * least.numerator
    )
    return joined.filter(meets_threshold).select(
        "src", "dst", (overlap / (total_size - overlap)).alias("jaccard")
    )


def _merge_clusters(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Merge linked clusters and return the updated `class_id` of each doc_id."""
    links = write_staging_table(links.drop("jaccard"), "verified")
    for endpoint in ("dst", "src"):
        labeled_links = links.join(clusters.toDF(endpoint, "class_id"), endpoint)
        links = labeled_links.drop(endpoint).withColumnRenamed("class_id", endpoint)
    roots = connected_components(links).withColumnRenamed("node", "class_id")
    with_roots = skew_join(clusters, roots, "class_id", "left")
    return write_staging_table(
        with_roots.selectExpr("doc_id", "coalesce(root, class_id) AS class_id"),
        "classes",
    )
