"""Queries that run the LLM operators with default settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from hirestream.llm.byte_bpe import encode_texts, load_vocabulary
from hirestream.llm.chat_windows import format_chats
from hirestream.llm.corpus import read_corpus_table, read_documents
from hirestream.llm.jaccard_join import jaccard_join
from hirestream.llm.language_id import identify_languages, train_language_filters
from hirestream.llm.line_dedup import dedup_lines
from hirestream.llm.mixing import mix_sources, assign_cyclic_weights
from hirestream.llm.order_minhash import fingerprint_documents
from hirestream.llm.quality_rules import apply_quality_rules, train_quality_model
from hirestream.llm.secret_scan import DETECTORS, find_secrets
from hirestream.llm.text_statistics import COUNTS
from hirestream.llm.weak_labels import classify_quality, train_weak_classifier


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Order MinHash fingerprint."""
    return fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as 2,048-token windows with loss masks."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token ids."""
    return encode_texts(
        read_documents(spark, data_dir).select("doc_id", "text"), load_vocabulary()
    )


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count, and SHA-256 digests of the ids and decoded bytes."""
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        encode_texts(docs, load_vocabulary(), round_trip=True)
        .withColumns(digests)
        .drop("decoded")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the ids and the decoded bytes."""
    return with_token_digests(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("token_ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong findings (counts by kind and a digest) and all spans as ``kind:start:end``."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return concat_ws(",", spans)

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in DETECTORS if detector.strong),
        sha2(format_spans(F.filter("findings", lambda x: x["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicate lines (differing by one word) removed."""
    deduplicated = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_exact_removed", "n_near_removed", "text"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as ``held_out``."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_filters(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def weakly_labelled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a classifier trained only on heuristics."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return classify_quality(docs, train_weak_classifier(docs)).select(
        "doc_id", "score", "kept"
    )


def build_default_mix(docs: DataFrame) -> DataFrame:
    """Resample the corpus to 1.5x its size with cyclic source weights 3, 1, 2, preserving language proportions."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, (3, 1, 2)),
        scale=1.5,
        max_copies=2,
        keep_shares_of="lang",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) in the default mix, with its source's size and target."""
    mixed = build_default_mix(read_documents(spark, data_dir))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, base rule result, ``kept`` flag and supervised model probability."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, model).select(
        "doc_id", *COUNTS, "base_failed", "kept", "probability"
    )
