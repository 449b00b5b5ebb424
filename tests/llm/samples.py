"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.compare import physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "one",
    "1234 5678 !!!",
    "no break or\x1fsplit\x85here",
    "😀 astral 𝔘 marks é and \x00 nul İstanbul",
    "日本語の文には空白がありません。",
    "windows\r\nline ends\r\nwindows\r\n",
]

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "key",
    "SIZE",
    "score",
    "kept",
    "words",
    "rank",
    "place",
    "_salt",
    "a.b c",
)

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, as all operators do."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, count: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate a text of ``count`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and, optionally, ``lang`` and ``source``."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        _DOCUMENT_SCHEMA,
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumn("n_chars", length("text").cast("long"))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of the ``CONFLICTING_COLUMNS`` with the literal value "extra"."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def find_overwritten_columns(row) -> set[str]:
    """Return the ``CONFLICTING_COLUMNS`` that were overwritten or dropped in a result row."""
    return {name for name in CONFLICTING_COLUMNS if row.asDict().get(name) != "extra"}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows into a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains only native Spark operators."""
    assert not re.search("Python|Pandas|Arrow", physical_plan(df))
