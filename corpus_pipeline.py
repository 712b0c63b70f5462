"""Five-stage pipeline that turns raw documents into packed training sequences. Part of `pricewright.llm`.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve their input columns, including extra ones. Every stage accepts an empty DataFrame; see each stage's docstring
for how it handles other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.exact_dedup import drop_exact_duplicates
from pricewright.llm.jaccard_join import drop_near_duplicates
from pricewright.llm.language_id import fit_language_id_model
from pricewright.llm.packing import pack_documents
from pricewright.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from pricewright.llm.sanitise import sanitise
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import read_table

# Minimum probability of the top language. Low enough to keep documents with long quotations in two other languages.
MIN_LANGUAGE_SCORE = 1 / 3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the corpus and drop texts that are null, have no letters or match no known language.

    A null `lang` is filled with the prediction. If no row has a `lang`, every text containing a letter is kept.
    """
    return fit_language_id_model(docs).keep_recognised(docs, MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Null texts and identical rows are deduplicated too.

    Keeps the longest text, breaking ties by the smallest `doc_id`.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, using a Jaccard similarity threshold of 0.8 over five-word shingles.

    Keeps the smallest `doc_id` in each cluster. Rows with no words or no id are always kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that disclose them, updating `n_chars` to match. No rows are dropped."""
    masked = sanitise(docs.select("doc_id", "text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.size("spans") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return masked.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, treating null text as empty.

    Returns one row per chunk of each input row, with its ids and its position in the sequence.
    """
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
