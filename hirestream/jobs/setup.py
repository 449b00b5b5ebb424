"""Create the stored tables and add the default positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode,
    when,
)

from hirestream.operators.joins import with_exists_flag
from hirestream.sources.dataset import read_table
from hirestream.sources.store import Store

# Seed positions for every new installation.
DEFAULT_POSITIONS = (
    "Data Analyst",
    "Frontend Developer",
    "Backend Developer",
    "DevOps Engineer",
    "HR Executive",
    "Sales Associate",
    "Project Manager",
    "QA Engineer",
    "UI/UX Designer",
)


def create_tables(store: Store, positions: DataFrame | None = None) -> None:
    """Create the three tables if they do not exist, and load ``positions`` if the position table is empty."""
    for table in (store.candidates, store.positions, store.applications):
        table.create()
    if positions is not None and store.positions.read().isEmpty():
        store.positions.append(positions)


def add_default_positions(store: Store, batch_id: str | None = None) -> None:
    """Append any missing default positions, with ids starting after the highest stored id."""
    default_name = when(col("name").isin(*DEFAULT_POSITIONS), col("name"))
    existing = store.positions.read().agg(
        coalesce(F.max("id"), lit(0)).alias("last_id"),
        collect_set(default_name).alias("present"),
    )
    missing_names = array_except(lit(list(DEFAULT_POSITIONS)), "present")
    new_positions = existing.select(
        "last_id", posexplode(missing_names).alias("place", "name")
    )
    if not new_positions.isEmpty():
        store.positions.append(
            new_positions.withColumn("id", col("last_id") + col("place") + 1), batch_id
        )


def prepare_installation(store: Store) -> None:
    """Create the tables and seed an empty position table with the defaults, at most once per store."""
    create_tables(store)
    if store.positions.read().isEmpty():
        add_default_positions(store, "first-start")


def create_tables_and_default_positions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Set up a scratch store and return its positions, flagging those added during setup."""
    positions = read_table(spark, data_dir, "positions")
    store = Store.scratch(spark)
    create_tables(store, positions)
    add_default_positions(store)
    flagged = with_exists_flag(store.positions.read(), positions.select("id"), "given")
    return flagged.select("id", "name", (~col("given")).alias("added"))
