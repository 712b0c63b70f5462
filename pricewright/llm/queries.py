"""Predefined queries that apply each corpus operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import bpe
from pricewright.llm.chat import format_chats
from pricewright.llm.exact_dedup import find_duplicate_groups
from pricewright.llm.identifiers import IDENTIFIER_RULES
from pricewright.llm.jaccard_join import cluster_near_duplicates
from pricewright.llm.language_id import fit_language_id_model
from pricewright.llm.packing import pack_documents
from pricewright.llm.sanitise import TERM_KIND, sanitise
from pricewright.llm.substring_dedup import remove_duplicate_substrings
from pricewright.llm.tables import materialise, text_or_empty
from pricewright.llm.top_k import quantise, top_inner_products
from pricewright.llm.toxicity import fit_toxicity
from pricewright.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its identifier spans, and all identifier and term spans."""

    def format_pii_spans(spans: Column) -> Column:
        return _format_spans(spans, "kind", "start", "end")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(rule.name) for rule in IDENTIFIER_RULES],
        F.sha2(
            format_pii_spans(F.filter("spans", lambda span: span.kind != TERM_KIND)),
            256,
        ).alias("base_sha256"),
        format_pii_spans(F.col("spans")).alias("spans"),
        count_spans(TERM_KIND),
    )


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every 20th vector, after quantising in steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded bytes."""
    vocabulary = bpe.read_vocabulary(
        resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that are a prefix of a longer conversation."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn(
        "trained_spans", _format_spans(F.col("trained_spans"), "start", "end")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes; return per-document stats and a hash of the remaining text."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out one fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _assign_fold(5) == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", "toxic")
    )
    scored = fit_toxicity(docs.join(materialise(labels).join_side, "doc_id")).score(
        docs
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    spans = _format_spans(F.col("toxic_spans"), "start", "end").alias("toxic_spans")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, spans
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions = fit_language_id_model(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _format_spans(spans: Column, *fields: str) -> Column:
    """Serialise spans as a comma-separated string, joining each span's fields with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        ),
        ",",
    )
