"""Corpus table readers and helpers shared by all document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    isnull,
    lit,
    replace,
    split,
    struct,
    xxhash64,
)

from hirestream.plans.scratch import materialize
from hirestream.plans.sizing import list_input_files, repartition_for_decoding
from hirestream.sources.dataset import table_location

# Word separators: space and the five control characters from tab to carriage return.
WHITE_SPACE = " \t\n\v\f\r"

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_DOCUMENTS_PER_TASK = 500


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``conversations`` from a data folder."""
    return spark.read.parquet(table_location(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if there are too few input files to use all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_for_decoding(
        docs, list_input_files(docs), _MIN_DOCUMENTS_PER_TASK
    )


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def replace_whitespace(text: Column, keep: str = "") -> Column:
    """Replace each whitespace character not in ``keep`` with a space. Much cheaper than a regex."""
    for control_char in sorted(set(WHITE_SPACE) - {" ", *keep}):
        text = replace(text, lit(control_char), lit(" "))
    return text


def split_words(text: Column | str) -> Column:
    """Split text into words on whitespace. Null text gives an empty array."""
    return array_remove(split(replace_whitespace(or_empty(text)), " "), "")


def document_key() -> Column:
    """Build a non-null key that identifies and orders documents, even with null or duplicate ids.

    Keys sort by the integer ``doc_id`` (nulls last), then by a hash of the text. Rows with the same id and
    text have the same key.
    """
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    # Match the type the key has when read back from Parquet. A cast in a join would add a shuffle.
    return key.cast("struct<no_id: boolean, doc_id: long, text_hash: long>")


def join_by_document(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow ``annotations`` table that is unique on the join key ``doc``.

    Annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(annotations.hint("shuffle_hash"), "doc", how)


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into the struct ``row`` so that temporary columns cannot collide with them."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``pack_columns`` and add ``results``, overwriting any columns with the same names."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def save_step(df: DataFrame) -> DataFrame:
    """Call ``materialize`` on the DataFrame and have Spark clean up its shuffle files immediately.

    Otherwise the files remain until a later garbage collection, and a multi-step job needs disk
    space for all of its shuffles instead of only the largest one.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)
