"""A compact shuffle format that takes only a few bytes per token.

One Spark row per token would produce shuffle files several times the size of the corpus. Instead,
each task packs all its entries for a shard into a single compressed value, a packet, and Spark
groups the packets by shard. Entries are the columns of a uint64 matrix.

The shard count grows with the corpus, and a block that wrote to millions of shards would degrade to
one row per entry. `ShuffleRoute` therefore partitions in passes of bounded fan-out, like a radix
sort.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.llm.arrays import combine, stable_argsort
from courseloom.operators.segments import find_run_offsets
from courseloom.operators.shipping import Batches

# `part` identifies the type of the entries in a packet.
PACKET_SCHEMA = "shard long, part long, packet binary"

# Bytes of input text that a task processes at once, and bytes of input text per shard.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 6 << 20

# Maximum packets per block. One pass handles 30 GB of text, and two passes handle 150 TB.
MAX_FAN_OUT = 5_000

_RELAYED_AT_ONCE = 500_000


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle plan for approximately `shards` shards, whose ids may be arbitrary.

    Tasks pack their entries with `send`, and `deliver` runs the remaining passes on those rows. If
    there are too many shards for one pass, entries first go to intermediate partitions (relays).
    Each relay covers a range of shards and merges packets from many blocks before splitting them
    further.
    """

    shards: int

    @property
    def relays(self) -> list[int]:
        """The number of relays after each pass except the last."""
        num_passes = next(n for n in count(1) if MAX_FAN_OUT**n >= self.shards)
        fan_out = ceil(self.shards ** (1 / num_passes))
        return [fan_out**pass_number for pass_number in range(1, num_passes)]

    def send(
        self, entries: np.ndarray, shard_ids: np.ndarray, part: int = 0
    ) -> pa.Table:
        """Pack entries into PACKET_SCHEMA rows for the first shuffle pass."""
        return _forward_entries(entries, shard_ids, part, self.relays)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Run the relay passes and return packets keyed by final shard, in no particular order."""
        for pass_number, num_relays in enumerate(self.relays, 1):
            # Salt the key to spread each relay's load. The salt comes from the partition id, so a
            # retried task produces the same keys.
            salt = F.spark_partition_id() % ceil(self.shards / num_relays)
            packets = (
                packets.withColumn("lane", salt)
                .repartition("shard", "lane")
                .sortWithinPartitions("shard", "part")
                .mapInArrow(partial(_relay, self.relays[pass_number:]), PACKET_SCHEMA)
            )
        return packets


def _forward_entries(
    entries: np.ndarray, shard_ids: np.ndarray, part: int, ahead: list[int]
) -> pa.Table:
    """Pack entries for the next relay pass, or for their final shards if no relay passes remain.

    `ahead` lists the relay counts of the remaining passes. Entries sent to a relay have their shard
    id appended as the last field.
    """
    if not ahead:
        return scatter(entries, shard_ids, part)
    destinations = shard_ids.view(np.uint64)
    return scatter(
        np.vstack([entries, destinations]),
        assign_shards(combine(destinations, 1), ahead[0]),
        part,
    )


def _relay(ahead: list[int], batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, part), group in groupby(rows, itemgetter("shard", "part")):
        for merged in _coalesce_batches(unpack(row["packet"]) for row in group):
            entries = merged.take(np.argsort(merged[0]), axis=1)
            yield from _forward_entries(
                entries[:-1], entries[-1].view(np.int64), part, ahead
            ).to_batches()


def _coalesce_batches(entry_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small batches of entries into larger ones, using bounded memory."""
    buffer, num_buffered = [], 0
    for batch in entry_batches:
        buffer.append(batch)
        num_buffered += batch.shape[1]
        if num_buffered >= _RELAYED_AT_ONCE:
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def shard_count(docs: DataFrame) -> int:
    """Return a shard count that keeps shards small, with at least one per shuffle partition."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        total_bytes // SHARD_BYTES,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def pack(entries: np.ndarray) -> bytes:
    """Compress entries by byte plane. Compression is best when the first field is sorted."""
    return _pack_segments(
        np.array(entries, "<u8", order="C"), np.array([0, entries.shape[1]])
    )[0]


def _pack_segments(fields: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Build one packet per segment of `bounds`, delta-encoding the first field in place.

    A packet contains the field count, a bitmap of the byte planes in use, and those planes.
    """
    base_values = fields[0, bounds[1:-1]]
    fields[0, 1:] = np.diff(fields[0])
    fields[0, bounds[1:-1]] = base_values
    plane_mask = (
        _byte_planes(np.bitwise_or.reduce(fields, axis=1, keepdims=True))[:, :, 0] > 0
    )
    plane_mask[0, 0] = True
    planes = _byte_planes(fields)[plane_mask]
    header = bytes([len(fields), *np.packbits(plane_mask)])
    compress = zstandard.ZstdCompressor(1).compress
    return [
        header + compress(planes[:, start:end].tobytes())
        for start, end in pairwise(bounds)
    ]


def unpack(packet: bytes) -> np.ndarray:
    """Decode a packet into its entries."""
    num_fields = packet[0]
    plane_mask = (
        np.unpackbits(np.frombuffer(packet, np.uint8, num_fields, 1))
        .view(bool)
        .reshape(num_fields, 8)
    )
    planes = np.frombuffer(zstandard.decompress(packet[1 + num_fields :]), np.uint8)
    planes = planes.reshape(np.count_nonzero(plane_mask), -1)
    entries = np.zeros((num_fields, planes.shape[1]), "<u8")
    _byte_planes(entries)[plane_mask] = planes
    np.cumsum(entries[0], out=entries[0])
    return entries


def _byte_planes(entries: np.ndarray) -> np.ndarray:
    """Return a byte view of the entries, indexed by (field, byte position, entry)."""
    return entries.view(np.uint8).reshape(*entries.shape, 8).transpose(0, 2, 1)


def build_packet_table(
    shard_ids: Iterable[int], part: int, packets: list[bytes]
) -> pa.Table:
    """Build an Arrow table with schema PACKET_SCHEMA."""
    return pa.table(
        {
            "shard": pa.array(shard_ids, pa.int64()),
            "part": np.full(len(packets), part, np.int64),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def scatter(entries: np.ndarray, shard_ids: np.ndarray, part: int = 0) -> pa.Table:
    """Build one packet per non-empty shard, preserving entry order within each shard."""
    order = stable_argsort(pa.array(shard_ids).dictionary_encode().indices.to_numpy())
    bounds = find_run_offsets(shard_ids[order])
    packets = _pack_segments(
        entries.take(order, axis=1).astype("<u8", copy=False), bounds
    )
    return build_packet_table(shard_ids[order[bounds[:-1]]], part, packets)


def filter_by_part(packets: pa.Table, part: int) -> list[bytes]:
    """Return the packets with the given `part`."""
    return packets["packet"].filter(pc.equal(packets["part"], part)).to_pylist()


def gather(packets: pa.Table, fields: int, part: int = 0) -> np.ndarray:
    """Unpack and concatenate all packets of `part`. `fields` is the field count per entry."""
    return np.hstack(
        [np.empty((fields, 0), np.uint64), *map(unpack, filter_by_part(packets, part))]
    )


def hash_entries(entries: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all fields of each entry."""
    return reduce(combine, entries[1:], combine(entries[0], 1))


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so each shard's sorted hashes have small deltas."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


def distinct(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct entries in order of first occurrence, and the inverse indices."""
    first_indices = _first_occurrence_indices(hash_entries(entries))
    is_first = first_indices == np.arange(len(first_indices))
    return (
        entries.compress(is_first, axis=1),
        (np.cumsum(is_first, dtype=np.int32) - 1)[first_indices],
    )


def _first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash's first occurrence.

    Sorting touches far less memory than a hash table. The low bits of each hash are replaced with
    its index, so a plain sort is enough. The few collisions between hashes that differ only in
    those bits are resolved separately.
    """
    index_bits = len(hashes).bit_length()
    keys = hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    order = (keys & ((1 << index_bits) - 1)).view(np.int64)
    bounds = find_run_offsets(keys >> index_bits)
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(order[bounds[:-1]], np.diff(bounds))
    collisions = np.flatnonzero(hashes[first_indices] != hashes)
    _, unique_indices, inverse = np.unique(
        hashes[collisions], return_index=True, return_inverse=True
    )
    first_indices[collisions] = collisions[unique_indices[inverse]]
    return first_indices


def find(targets: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the index of each target in `entries`, or -1 if it is missing."""
    indices = pc.index_in(
        pa.array(hash_entries(targets)), pa.array(hash_entries(entries))
    )
    return indices.fill_null(-1).to_numpy()


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows one at a time, to limit memory use when rows are large."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]
