"""Find the keys in each document that occur more than once across the corpus."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courseloom.llm import packets
from courseloom.llm.arrays import combine
from courseloom.llm.words import split_text_batches
from courseloom.operators.segments import to_list_array, find_run_offsets
from courseloom.operators.shipping import Batches

_UNDECIDED, _REPEATED = 0, 1


class Occurrences(NamedTuple):
    """Keys of one or more hashes, their document ids, and output values (the key by default)."""

    keys: list[np.ndarray]
    doc_ids: np.ndarray
    values: np.ndarray | None = None


def find_repeated_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Occurrences],
    key_size: int,
    num_shards: int,
) -> DataFrame:
    """Return doc_id and an unordered `repeats` array for each document with a repeated key.

    Each block of documents sends a key to its shard at most twice. Further occurrences are known
    repeats and are partitioned by document instead, so even a key in a third of the documents does
    not cause skew. Documents are processed in id order, so a task retried after executor loss
    routes every occurrence the same way as before.
    """
    route = packets.ShuffleRoute(num_shards)

    def send_by_document(repeats: np.ndarray) -> pa.Table:
        return route.send(
            repeats,
            packets.assign_shards(combine(repeats[1], 1), num_shards),
            _REPEATED,
        )

    def select_repeats(entries: np.ndarray, mask: np.ndarray) -> np.ndarray:
        value_index = key_size + 1 if len(entries) > key_size + 1 else 0
        return np.stack([entries[value_index][mask], entries[key_size][mask]])

    def send_occurrences(batches: Batches) -> Batches:
        for block in split_text_batches(batches, packets.BLOCK_BYTES):
            keys, *payload = extract_keys(block)
            order = np.argsort(keys[0])
            fields = [field for field in (*keys, *payload) if field is not None]
            entries = np.stack([field.view(np.uint64)[order] for field in fields])
            is_known_repeat = _interior_occurrence_mask(entries[:key_size], order)
            yield from send_by_document(
                select_repeats(entries, is_known_repeat)
            ).to_batches()
            entries = entries.compress(~is_known_repeat, axis=1)
            shard_ids = packets.assign_shards(entries[0], num_shards)
            yield from route.send(entries, shard_ids, _UNDECIDED).to_batches()

    def detect_repeats(shard: pa.Table) -> pa.Table:
        repeats = [packets.gather(shard, 2, _REPEATED)]
        if undecided := packets.filter_by_part(shard, _UNDECIDED):
            entries = np.hstack([packets.unpack(packet) for packet in undecided])
            _, inverse = packets.distinct(entries[:key_size])
            repeats.append(select_repeats(entries, np.bincount(inverse)[inverse] > 1))
        return send_by_document(np.hstack(repeats))

    def group_by_document(shard: pa.Table) -> pa.Table:
        values, doc_ids = packets.gather(shard, 2, _REPEATED).view(np.int64)
        order = np.argsort(doc_ids)
        bounds = find_run_offsets(doc_ids[order])
        repeats = to_list_array(bounds, values[order])
        return pa.table({"doc_id": doc_ids[order[bounds[:-1]]], "repeats": repeats})

    occurrence_packets = docs.sortWithinPartitions("doc_id").mapInArrow(
        send_occurrences, packets.PACKET_SCHEMA
    )
    repeat_packets = (
        route.deliver(occurrence_packets)
        .groupBy("shard")
        .applyInArrow(detect_repeats, packets.PACKET_SCHEMA)
    )
    repeats_by_shard = route.deliver(repeat_packets).groupBy("shard")
    return repeats_by_shard.applyInArrow(
        group_by_document, "doc_id long, repeats array<long>"
    )


def _interior_occurrence_mask(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag occurrences in the sorted `keys` that are not their key's first or last by position."""
    is_group_start = np.ones(len(positions), bool)
    is_group_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    first, last = (
        ufunc.reduceat(positions, starts)[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )
    return (first < positions) & (positions < last)
