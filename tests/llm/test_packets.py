"""Test that shuffle routes deliver all entries in few packets and relays preserve results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courseloom.llm import packets
from courseloom.llm.katz import fit_katz
from courseloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import collect_by_doc_id, documents, generate_text

UINT64_VALUES = st.integers(0, 2**64 - 1) | st.sampled_from([0, 1 << 40])


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 7 << 32, 9 << 32]), UINT64_VALUES, UINT64_VALUES
        )
    )
)
def test_scatter_emits_one_packet_per_shard_and_preserves_order(rows):
    table = np.array(rows, np.uint64).reshape(-1, 3).T
    assert np.array_equal(packets.unpack(packets.pack(table)), table)
    shards = table[0].astype(np.int64)
    entries = table[1:]
    packet_rows = packets.scatter(entries, shards).to_pylist()
    assert sorted(row["shard"] for row in packet_rows) == sorted(set(shards))
    for row in packet_rows:
        assert np.array_equal(
            packets.unpack(row["packet"]), entries[:, shards == row["shard"]]
        )


@settings(deadline=None)
@given(st.lists(UINT64_VALUES | st.integers(0, 9)))
def test_first_occurrence_indices_distinguish_hashes_differing_in_low_bits(hashes):
    indices = packets._first_occurrence_indices(np.array(hashes, np.uint64))
    assert indices.tolist() == [hashes.index(value) for value in hashes]


@pytest.mark.parametrize("shards", [0, 1, 5_000, 5_001, 17_000_000, 10**10])
def test_shuffle_passes_respect_max_fan_out(shards):
    widths = np.array([1, *packets.ShuffleRoute(shards).relays, shards])
    assert (widths[1:] <= widths[:-1] * packets.MAX_FAN_OUT).all()


def test_packets_per_block_are_bounded_with_millions_of_shards():
    route = packets.ShuffleRoute(17_000_000)
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 500_000, np.uint64))
    packet_table = route.send(keys[None], packets.assign_shards(keys, route.shards))
    assert packet_table.num_rows <= packets.MAX_FAN_OUT
    assert packet_table.nbytes < 16 * len(keys)


@pytest.mark.parametrize("fan_out, passes", [(100, 1), (10, 2), (5, 3)])
def test_every_entry_reaches_its_shard_exactly_once(
    spark, monkeypatch, fan_out, passes
):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(packets, "_RELAYED_AT_ONCE", 150)
    route = packets.ShuffleRoute(100)
    assert len(route.relays) == passes - 1

    def assign_skewed_shards(ids):
        """Return widely spaced shard IDs, with a third of the entries assigned to one shard."""
        return np.where(ids % 3, ids % 100, 0) << 32

    def send_packets(batches):
        for batch in batches:
            for ids in np.array_split(batch["id"].to_numpy(), 4):
                for num_fields in (1, 2):
                    entries = np.tile(ids.view(np.uint64), (num_fields, 1))
                    yield from route.send(
                        entries, assign_skewed_shards(ids), num_fields
                    ).to_batches()

    packets_df = spark.range(6_000, numPartitions=3).mapInArrow(
        send_packets, packets.PACKET_SCHEMA
    )
    actual = [
        (row.part, row.shard, *entry)
        for row in route.deliver(packets_df).collect()
        for entry in packets.unpack(row.packet).T.tolist()
    ]
    assignments = enumerate(assign_skewed_shards(np.arange(6_000)).tolist())
    expected = [
        (num_fields, shard, *[n] * num_fields)
        for n, shard in assignments
        for num_fields in (1, 2)
    ]
    assert sorted(actual) == sorted(expected)


def test_multi_pass_shuffle_preserves_results(spark, monkeypatch):
    rows = [
        (n, f"{generate_text(n, 80)} {generate_text(100 + n % 25, 30)}")
        for n in range(40)
    ] + [(40, None)]
    docs_df = documents(spark, rows, partitions=5)

    def run_operators():
        scores = collect_by_doc_id(
            fit_katz(docs_df.filter("doc_id < 30")).score(docs_df)
        )
        deduplicated = collect_by_doc_id(remove_repeated_passages(docs_df, window=20))
        return {doc_id: row["score"] for doc_id, row in scores.items()}, deduplicated

    scores, deduplicated = run_operators()
    assert sum(row["n_removed"] > 0 for row in deduplicated.values()) == 30
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 3)
    assert run_operators() == (pytest.approx(scores), deduplicated)
