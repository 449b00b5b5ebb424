"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All
but the last return only the ``documents`` columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hirestream.llm.corpus import read_documents, save_step
from hirestream.llm.jaccard_join import drop_near_duplicates
from hirestream.llm.language_id import keep_identified, train_language_filters
from hirestream.llm.line_dedup import dedup_lines
from hirestream.llm.mixing import repeat_copies
from hirestream.llm.queries import build_default_mix, with_token_digests
from hirestream.plans.scratch import scratch_scope
from hirestream.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents, predict ``lang``, and drop unidentified documents.

    Documents with null text or no letters are dropped. Unlabelled documents are classified too, and duplicate
    rows get the same result. If no document is labelled, all documents containing a letter pass through unchanged.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    filters = train_language_filters(docs)
    return (
        keep_identified(docs, filters)
        if filters.languages
        else docs.where(col("text").rlike(r"\p{L}"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines that differ by at most one word, keeping the first, and recompute ``n_chars``.

    Null and empty documents are dropped, as are those left with no words. Null ids sort last, and rows
    with the same id and text all keep the same lines.
    """
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS), drop_emptied=True)
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.8 and keep each cluster's lowest id, nulls last.

    Duplicate rows are reduced to one. Documents with null text or no words never match, so they are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Sample each document zero, one or two times so that the sources reach their target weights.

    An upsampled document appears as two identical rows. Null counts as its own source, duplicate rows get
    the same sampling decision, and documents with no words are dropped.
    """
    return repeat_copies(build_default_mix(docs.select(DOCUMENT_COLUMNS))).select(
        DOCUMENT_COLUMNS
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` and verification digests to every row, including duplicates. Null text has no tokens."""
    return with_token_digests(docs.select("doc_id", "lang", "source", "text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the data folder's ``documents``, saving each result as Parquet in the checkpoint folder."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised corpus")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
