"""JDBC backend for keeping the stored tables in a relational database."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from hirestream.plans.scratch import materialize
from hirestream.sources.tables import conform_to_schema, empty_dataframe

_CREDENTIAL_ENV_VARS = {
    "user": "HIRESTREAM_DB_USER",
    "password": "HIRESTREAM_DB_PASSWORD",
}
# Let PostgreSQL accept strings for UUID columns, and rewrite batched inserts as multi-row statements.
_POSTGRESQL_OPTIONS = {"stringtype": "unspecified", "reWriteBatchedInserts": "true"}


def build_uuid_predicates(num_partitions: int) -> list[str]:
    """Build SQL predicates on ``id`` that split the UUID space into ``num_partitions`` equal ranges."""
    boundaries = [
        f"'{i * 16**8 // num_partitions:08x}-0000-0000-0000-000000000000'"
        for i in range(1, num_partitions)
    ]
    lower_predicates = ["1 = 1", *(f"id >= {boundary}" for boundary in boundaries)]
    upper_predicates = [*(f"id < {boundary}" for boundary in boundaries), "1 = 1"]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_predicates, upper_predicates, strict=True)
    ]


@dataclass(frozen=True)
class JdbcTable:
    """A database table with primary key ``id``, read and written over parallel connections.

    Credentials come from environment variables to keep them off the command line.
    """

    spark: SparkSession
    url: str
    name: str
    schema: StructType
    connections: int = 16

    def create(self) -> None:
        """Create an empty table without constraints if it does not exist."""
        empty_dataframe(self.spark, self.schema).write.jdbc(
            self.url, self.name, "ignore", self._login()
        )

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by primary key range."""
        reader = self.spark.read
        credentials = self._login()
        if isinstance(self.schema["id"].dataType, StringType):
            partitioning = {"predicates": build_uuid_predicates(self.connections)}
        else:
            bounds_query = f"(SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {self.name}) bounds"
            min_id, max_id = self.spark.read.jdbc(
                self.url, bounds_query, properties=credentials
            ).first()
            partitioning = {
                "column": "id",
                "lowerBound": min_id or 0,
                "upperBound": max_id or 0,
                "numPartitions": self.connections,
            }
        return conform_to_schema(
            reader.jdbc(self.url, self.name, properties=credentials, **partitioning),
            self.schema,
        )

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Insert rows whose key is not yet in the table, so a retry completes an interrupted insert.

        Only keys at or above the minimum incoming id are fetched. For new serial ids, there are none.
        """
        df = materialize(conform_to_schema(df, self.schema))
        min_id = df.agg(F.min("id")).first()[0]
        if min_id is None:
            return
        existing_ids = self.read().where(col("id") >= min_id).select("id")
        new_df = materialize(df.join(existing_ids, "id", "left_anti"))
        properties = self._login() | (
            _POSTGRESQL_OPTIONS if self.url.startswith("jdbc:postgresql:") else {}
        )
        new_df.write.option("numPartitions", self.connections).jdbc(
            self.url, self.name, "append", properties
        )

    @staticmethod
    def _login() -> dict[str, str]:
        return {
            option: os.environ[name]
            for option, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
