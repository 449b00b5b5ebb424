"""Tests for tables, topics, the outbox and scratch folders."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from hirestream.metrics.totals import sum_by_keys
from hirestream.plans.scratch import materialize, create_scratch_folder, scratch_scope
from hirestream.plans.sizing import fits_broadcast, with_known_size
from hirestream.schemas import LONG, MESSAGE_OFFSET_COLUMNS, STRING, build_schema
from hirestream.sources.batches import ConcurrentWriteError, commit_batch
from hirestream.sources.dataset import open_archived_topic
from hirestream.sources.folders import Folder
from hirestream.sources.outbox import Outbox
from hirestream.sources.tables import UpsertTable
from hirestream.streaming.runner import run_stream
from tests.compare import collect_sorted
from tests.failures import Stopped, stop_after

ID_SCHEMA = build_schema(id=LONG)


def test_append_is_idempotent_per_batch_name(spark, store):
    table = store.table("numbers", ID_SCHEMA)
    assert table.read().isEmpty()
    for start, batch_name in ((0, "first"), (5, "first"), (10, "second")):
        table.append(spark.range(start, start + 1), batch_name)
    assert collect_sorted(table.read()) == [(0,), (10,)]


def test_failed_write_leaves_previous_snapshot_readable(spark, store):
    table = store.table("numbers", ID_SCHEMA)
    table.append(spark.range(2))
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stop"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df.toDF("id"), "new")
    assert collect_sorted(table.read()) == [(0,), (1,)]

    snapshot_df = table.read()
    table.replace(snapshot_df.where("id > 0"), "new")
    assert collect_sorted(table.read()) == [(1,)]
    assert collect_sorted(snapshot_df) == [(0,), (1,)]


def test_upserts_are_compacted_and_idempotent(spark, store):
    base_table = store.table("totals", build_schema(ID_SCHEMA, total=LONG))
    table = UpsertTable(base_table, lambda df: sum_by_keys(df, ["id"]), most_pending=2)
    for batch_name in "aabcacde":
        table.upsert(spark.range(2).withColumn("total", lit(1)), batch_name)
        assert len(base_table.live_batches()) <= 2
    assert collect_sorted(table.read()) == [(0, 5), (1, 5)]


def test_compaction_merges_small_batches_without_rewriting_large_batch(spark, store):
    table = store.table("numbers", ID_SCHEMA)
    table.append(spark.range(100, 50_000))
    (large_batch,) = table.live_batches()
    for start in range(5):
        table.append(spark.range(start, start + 1, 1, 1))
        table.compact(most_batches=3)
        assert table.live_batches()[:-1] == [large_batch]

    table.append(spark.range(50_000, 150_000))
    table.compact(most_batches=3)
    assert len(table.live_batches()) == 1
    assert table.read().count() == table.read().distinct().count() == 150_000 - 95


def test_growing_table_compacts_without_losing_or_duplicating_rows(spark, store):
    table = store.growing_table(
        "numbers", build_schema(ID_SCHEMA, side=LONG), divided_by=["side"]
    )
    for start in [*range(18), 0, 17]:
        table.append(
            spark.range(start, start + 1, 1, 1).withColumn("side", col("id") % 2),
            f"b{start}",
        )
    assert len(table.live_batches()) == 3
    assert collect_sorted(table.read()) == [(i, i % 2) for i in range(18)]
    assert collect_sorted(table.read_newest()) == [(17, 1)]


def test_rewrite_hides_extra_columns_and_lists_superseded_batches(spark, store):
    store.positions.append(spark.range(2).withColumn("name", lit("old")))
    (original_batch,) = store.positions.live_batches()
    assert store.superseded() == []
    renamed_df = store.positions.read().selectExpr(
        "id", "'new' AS name", "name AS former"
    )
    assert collect_sorted(store.rewrite("position", renamed_df, former=STRING)) == [
        (0, "new", "old"),
        (1, "new", "old"),
    ]
    assert collect_sorted(store.positions.read()) == [(0, "new"), (1, "new")]
    assert store.superseded() == [original_batch.folder.location]


@pytest.mark.parametrize("earlier", [0, 1], ids=["new table", "used table"])
def test_later_concurrent_commit_fails_and_can_be_retried(spark, store, earlier):
    table = store.table("numbers", ID_SCHEMA)
    if earlier:
        table.append(spark.range(earlier))

    def write_with_concurrent_append(target, _batch_number):
        spark.range(5).write.parquet(target.location)
        table.append(spark.range(10))

    with pytest.raises(ConcurrentWriteError):
        commit_batch(table.folder, write_with_concurrent_append, "slow")
    table.append(spark.range(5), "slow")
    assert (table.read().count(), store.superseded()) == (earlier + 15, [])


def test_stale_rewrite_does_not_overwrite_concurrent_append(spark, store):
    pinned_store = store.pinned()
    stale_df = pinned_store.positions.read()
    store.positions.append(spark.range(2).withColumn("name", lit("new")))
    with pytest.raises(ConcurrentWriteError):
        pinned_store.rewrite("position", stale_df)
    assert store.positions.read().count() == 2


def test_commit_interrupted_after_marker_rename_completes_exactly_once(spark, store):
    table = store.table("numbers", ID_SCHEMA)
    for expected_count, batch_name in enumerate("ab", start=1):
        with pytest.raises(Stopped), stop_after(Folder, "rename"):
            table.append(spark.range(1), batch_name)
        assert table.read().count() == expected_count
        table.append(spark.range(100), batch_name)
    assert collect_sorted(table.read()) == [(0,), (0,)]


def test_commit_does_not_list_previous_batches(spark, store, monkeypatch):
    topic = store.topic("numbers")
    table = store.growing_table("numbers", ID_SCHEMA)
    listed_folders = set()
    outbox = Outbox(
        store.table("journal", ID_SCHEMA),
        table=table.append,
        topic=lambda df, batch_name: topic.publish(
            df.selectExpr("id AS msg_key", "'{}' AS msg_value"), batch_name
        ),
    )
    outbox.send(lambda: spark.range(1), "first")
    original_children = Folder.children
    monkeypatch.setattr(
        Folder,
        "children",
        lambda folder: listed_folders.add(folder.name) or original_children(folder),
    )
    for batch_name in ("second", "first"):
        outbox.send(lambda: spark.range(1), batch_name)
    assert listed_folders == {"_head", "_receipts"}
    assert table.read().count() == topic.read().count() == 2


def test_single_file_is_replayed_in_multiple_micro_batches(spark, store, sample_dir):
    topic = open_archived_topic(spark, sample_dir, "candidate_messages")
    batch_sizes = []
    run_stream(
        "replay",
        topic.in_batches(3).stream(),
        lambda df, _: batch_sizes.append(df.count()),
        store,
    )
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == topic.read().count()


def test_folder_topic_assigns_unique_increasing_offsets_per_partition(spark, store):
    topic = store.topic("numbers")
    for start, batch_name in ((0, "a"), (0, "a"), (20, "b")):
        topic.publish(
            spark.range(start, start + 20).selectExpr(
                "id AS msg_key", "'{}' AS msg_value"
            ),
            batch_name,
        )
    messages = collect_sorted(
        topic.read(), *MESSAGE_OFFSET_COLUMNS, "msg_key", "topic", "msg_value"
    )
    assert len({message[:2] for message in messages}) == len(messages) == 40
    assert messages == sorted(
        messages, key=lambda message: (message[0], int(message[2]))
    )
    assert {message[3:] for message in messages} == {("numbers", b"{}")}


def test_outbox_retries_only_failed_delivery(spark, store):
    calls = []

    def flaky_sink(df, batch_name):
        calls.append("flaky")
        if calls.count("flaky") == 1:
            raise ConnectionError

    outbox = Outbox(
        store.table("journal", ID_SCHEMA),
        sound=lambda df, batch_name: calls.append("sound"),
        flaky=flaky_sink,
    )
    with pytest.raises(ConnectionError):
        outbox.send(lambda: spark.range(3))
    outbox.send_undecided(
        spark.range(3), "id", decide=lambda df: pytest.fail("decided twice")
    )
    assert calls == ["sound", "flaky", "flaky"]


def test_compacted_journal_is_not_redelivered(spark, store):
    delivered = []
    outbox = Outbox(
        store.table("journal", ID_SCHEMA),
        log=lambda df, batch_name: delivered.extend(collect_sorted(df)),
    )
    for end in (1, 2, 3):
        outbox.send_undecided(spark.range(end), "id", decide=lambda df: df)
        outbox.journal.compact(most_batches=2)
    assert delivered == collect_sorted(outbox.journal.read()) == [(0,), (1,), (2,)]


def test_with_known_size_materializes_only_when_size_is_unknown(spark):
    known_size_df = spark.range(3)
    unknown_size_df = spark.createDataFrame([(1,)], ID_SCHEMA)
    assert with_known_size(known_size_df) is known_size_df
    assert not fits_broadcast(unknown_size_df)
    assert fits_broadcast(with_known_size(unknown_size_df))


def test_scratch_scope_removes_only_its_own_folders(spark):
    with scratch_scope():
        outer_df = materialize(spark.range(3))
        with scratch_scope():
            inner_path = Path(
                create_scratch_folder(spark).location.removeprefix("file:")
            )
            assert inner_path.exists()
        assert not inner_path.exists()
        assert outer_df.count() == 3


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    location = create_scratch_folder(spark).location
    assert location.startswith(
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    )
