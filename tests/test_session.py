"""Shuffle partition sizing."""

from __future__ import annotations

from fleetlens.session import (
    MAX_SHUFFLE_PARTITIONS,
    MIN_SHUFFLE_PARTITIONS,
    PARTITION_BYTES,
    shuffle_partitions_for,
)


def test_shuffle_partitions_follow_shuffle_size_within_bounds():
    assert shuffle_partitions_for(0) == MIN_SHUFFLE_PARTITIONS
    assert shuffle_partitions_for(PARTITION_BYTES * 1000) == 1000
    assert shuffle_partitions_for(PARTITION_BYTES * 1000 + 1) == 1001
    assert shuffle_partitions_for(100 * 2**40) == MAX_SHUFFLE_PARTITIONS
