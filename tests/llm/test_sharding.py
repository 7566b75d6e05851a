from collections import Counter

import pytest

from orderloom.llm.sharding import assign_shards, assign_slots, write_shards
from tests.comparing import final_plan, rows_of
from tests.llm.corpora import documents, with_edge_case_rows


def test_slot_assignment_is_balanced_and_order_independent():
    shard_by_slot = assign_slots(range(64), 65537)
    assert set(Counter(shard_by_slot).values()) == {1024, 1025}
    assert assign_slots(range(63, -1, -1), 65537) == shard_by_slot


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = assign_slots(range(64), 65537)
    after = assign_slots(set(range(64)) - {17}, 65537)
    assert 17 not in after
    assert (
        sum(old != new and old != 17 for old, new in zip(before, after)) < 0.01 * 65537
    )


@pytest.mark.parametrize(
    "shards, slots", [(4, 100), (4, 1), (0, 7), (8, 7), (4, 4194319)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(range(shards), slots)


def test_writes_every_row_to_its_assigned_shard(spark, tmp_path):
    rows, _ = with_edge_case_rows(["long " * 100_000, *map(str, range(2000))])
    sharded_df = assign_shards(documents(spark, rows), 5, slots=503)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert rows_of(written_df, "doc_id", "text") == sorted(rows, key=repr)

    shard_by_slot = assign_slots(range(5), 503)
    assignments = rows_of(written_df, "doc_id", "slot", "shard")
    assert all(shard == shard_by_slot[slot] for _, slot, shard in assignments)
    assert len(set(assignments)) == len({doc_id for doc_id, _ in rows})
    assert all(
        330 < size < 480
        for size in Counter(shard for *_, shard in assignments).values()
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 5


def test_shard_assignment_uses_broadcast_join(spark):
    plan = final_plan(assign_shards(spark.range(10).toDF("doc_id"), 3, slots=101))
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("ShuffleQueryStage", "Python", "Arrow", "ExistingRDD")
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), 3)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []
