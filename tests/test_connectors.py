"""Test the Kafka and JDBC adapters with Spark's connector calls mocked."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from hirestream.schemas import CANDIDATE, MESSAGE, POSITION
from hirestream.sources.jdbc import build_uuid_predicates
from hirestream.sources.store import Store
from hirestream.sources.tables import empty_dataframe
from hirestream.sources.topics import open_topic
from tests.compare import collect_sorted

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


@pytest.fixture
def options(monkeypatch):
    """Capture the options passed to each reader and writer class."""
    captured = defaultdict(dict)

    def record_option(self, key, value):
        captured[type(self)][key] = value
        return self

    for io_class in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(io_class, "option", record_option)
    return captured


def test_reads_kafka_records_as_messages_from_earliest_offset(
    spark, store, options, monkeypatch
):
    sent_at = datetime(2025, 2, 3)
    records_df = spark.createDataFrame(
        [(b"k", b"{}", "events", 2, 7, sent_at)], KAFKA_RECORD_SCHEMA
    )
    for reader in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader, "load", lambda self: records_df)
    topic = Store(store.folder, "kafka://one:9092,two:9092").topic(
        "events", batch_size=500
    )

    for messages_df in (topic.read(), topic.stream()):
        assert messages_df.schema == MESSAGE
        assert collect_sorted(messages_df) == [("events", 2, 7, sent_at, "k", b"{}")]
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
    }
    assert (
        options[DataFrameReader].items()
        >= (common_options | {"endingOffsets": "latest"}).items()
    )
    assert (
        options[DataStreamReader].items()
        >= (common_options | {"maxOffsetsPerTrigger": 500}).items()
    )


def test_publishes_messages_to_kafka_as_key_and_value(
    spark, store, options, monkeypatch
):
    saved = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: saved.extend(self._df.collect())
    )
    messages_df = spark.createDataFrame(
        [(1, "k", "{}")], "other int, msg_key string, msg_value string"
    )
    Store(store.folder, "kafka://one:9092").topic("events").publish(messages_df)
    assert [row.asDict() for row in saved] == [{"key": "k", "value": "{}"}]
    assert options[DataFrameWriter] == {
        "kafka.bootstrap.servers": "one:9092",
        "topic": "events",
    }


def test_reads_kafka_client_options_from_session_config(spark, options, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.hirestream.kafka.security.protocol", "SSL")
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda self: session.createDataFrame([], KAFKA_RECORD_SCHEMA),
    )
    open_topic(session, "kafka://one:9092/events").read()
    assert options[DataFrameReader]["kafka.security.protocol"] == "SSL"


@pytest.mark.parametrize("count", [1, 3, 16])
def test_each_uuid_matches_exactly_one_partition_predicate(spark, count):
    ids = [
        (f"{digit:x}{fill * 7}-0000-0000-0000-000000000000",)
        for digit in range(16)
        for fill in "0f"
    ]
    match_count = sum(
        expr(predicate).cast("int") for predicate in build_uuid_predicates(count)
    )
    assert set(
        collect_sorted(spark.createDataFrame(ids, "id string").select(match_count))
    ) == {(1,)}


def test_jdbc_table_partitions_reads_and_inserts_only_new_rows(
    spark, store, monkeypatch
):
    read_options, inserted = {}, []
    positions_df = spark.createDataFrame([(1, "a"), (9, "b")], POSITION)
    tables = {"position": positions_df, "candidate": empty_dataframe(spark, CANDIDATE)}

    def mock_jdbc_read(self, url, table, **kwargs):
        read_options[table] = kwargs
        return tables.get(table, tables["position"].agg(F.min("id"), F.max("id")))

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc_read)
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda self, *args: inserted.extend(collect_sorted(self._df)),
    )
    # Fake credentials.
    monkeypatch.setenv("HIRESTREAM_DB_USER", "tester")
    monkeypatch.delenv("HIRESTREAM_DB_PASSWORD", raising=False)
    jdbc_store = Store(store.folder, database_url="jdbc:postgresql://db.example/hiring")

    jdbc_store.positions.append(spark.createDataFrame([(9, "b"), (10, "c")], POSITION))
    jdbc_store.candidates.read()
    assert inserted == [(10, "c")]
    assert (
        read_options["position"].items() >= {"lowerBound": 1, "upperBound": 9}.items()
    )
    assert read_options["position"]["properties"] == {"user": "tester"}
    assert len(read_options["candidate"]["predicates"]) == 16


def test_jdbc_table_rejects_rewrite(spark, store):
    jdbc_store = Store(store.folder, database_url="jdbc:postgresql://db.example/hiring")
    with pytest.raises(ValueError, match="only read and append"):
        jdbc_store.rewrite("position", empty_dataframe(spark, POSITION))
