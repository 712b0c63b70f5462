"""Language identification with a byte-level bidirectional recurrent network.

Texts are lowercased and split into fixed-size windows, so texts of any length can be batched together. The network
predicts language probabilities for every byte, which are then mean-pooled over the document.

Edge cases: a text that is null or has no letters is predicted as `und` with score 0. Such texts are excluded from
training, as are rows with a null `lang`. A model fitted on no usable data always predicts `und`. Ties go to the
language that sorts first. Rows are processed independently, so duplicates are preserved and empty input gives empty
output. Other columns pass through, but output columns overwrite existing columns of the same name.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import arrays, gru
from pricewright.llm.sampling import sample_balanced_passages
from pricewright.llm.tables import (
    limit_arrow_batch_size,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 64
# Sized so that the arrays for one step fit in the CPU cache.
WINDOWS_PER_BATCH = 512
# A byte bigram is common if its relative frequency exceeds this value in at least one language's sample.
MIN_BIGRAM_FREQUENCY = 1e-4
# A window is in-distribution if at least this fraction of its bigrams are common.
MIN_COMMON_BIGRAM_RATIO = 2 / 3


class LanguageIdModel(NamedTuple):
    """A fitted model: the sorted language labels, the classifier network and a mask of common byte bigrams."""

    languages: tuple[str, ...]
    network: gru.Network | None
    usual_pairs: np.ndarray | None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its probability `score`, both computed from `text` only."""
        return with_struct_fields(docs, self._prediction(docs.sparkSession, "score"))

    def keep_recognised(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Keep rows whose predicted language scores at least `min_score`, filling null `lang` with the prediction.

        Probabilities sum to 1, so even junk scores at least 1/n for the best of n languages. The fraction of the text
        in in-distribution windows must therefore also reach `min_score`.

        An untrained model has no basis for rejecting a text, so it keeps every row that contains a letter.
        """
        if not self.network:
            return docs.where(text_or_empty().rlike(LETTER_PATTERN))
        temp_col = temp_column_name(docs)
        language, score, familiarity = (
            F.col(temp_col)[name] for name in ("lang_pred", "score", "familiarity")
        )
        scored = docs.withColumn(
            temp_col, self._prediction(docs.sparkSession, "score", "familiarity")
        )
        recognised = scored.where(
            (score > 0) & (score >= min_score) & (familiarity >= min_score)
        )
        return recognised.withColumn("lang", F.coalesce("lang", language)).drop(
            temp_col
        )

    def _prediction(self, spark: SparkSession, *metrics: str) -> Column:
        limit_arrow_batch_size(spark)

        @F.arrow_udf(
            ", ".join(["lang_pred string", *[f"{name} double" for name in metrics]])
        )
        @arrays.releasing_memory
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in arrays.iter_text_chunks(batches):
                yield self._identify(texts).select(
                    ["lang_pred", *metrics]
                ).to_struct_array()

        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
        return identify.asNondeterministic()(text_or_empty())

    def _identify(self, texts: pa.Array) -> pa.RecordBatch:
        pooled = np.zeros((len(self.languages) + 1, len(texts)))
        unfamiliar_counts, bigram_counts = np.zeros((2, len(texts)))
        if self.network:
            windows, text_idx = _split_into_windows(texts)
            for start in range(0, len(text_idx), WINDOWS_PER_BATCH):
                batch = slice(start, start + WINDOWS_PER_BATCH)
                byte_probs = self.network.probabilities(windows[:, batch]) * (
                    windows[:, batch] != gru.PADDING
                )
                np.add.at(pooled[1:].T, text_idx[batch], byte_probs.sum(axis=1).T)
                bigrams, is_valid = _extract_byte_bigrams(windows[:, batch])
                n_common = (is_valid & self.usual_pairs[bigrams]).sum(axis=0)
                n_valid = is_valid.sum(axis=0)
                np.add.at(
                    unfamiliar_counts,
                    text_idx[batch],
                    n_valid * (n_common < MIN_COMMON_BIGRAM_RATIO * n_valid),
                )
                np.add.at(bigram_counts, text_idx[batch], n_valid)
        pooled *= pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            pooled.argmax(axis=0)
        )
        scores = pooled.max(axis=0) / np.maximum(pooled.sum(axis=0), 1e-30)
        familiarity = 1 - unfamiliar_counts / np.maximum(bigram_counts, 1)
        return pa.record_batch(
            {"lang_pred": predictions, "score": scores, "familiarity": familiarity}
        )


def fit_language_id_model(
    docs: DataFrame,
    max_passages: int = 20_000,
    passages_per_text: int = 8,
    hidden_size: int = 8,
    steps: int = 250,
) -> LanguageIdModel:
    """Train on `text` and `lang`, using at most `max_passages` passages split evenly across languages.

    Each text contributes up to `passages_per_text` evenly spaced passages of one window each. Passages are sampled by
    hash, so the model is independent of row order and partitioning. `hidden_size` is the state size per direction;
    many or closely related languages need a larger state and more training `steps`.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    length = F.length("text").cast("long")
    count = F.least(
        F.greatest(F.floor(length / WINDOW_BYTES), F.lit(1)), F.lit(passages_per_text)
    )
    starts = F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.floor(i * length / count).cast("int") + 1,
    )
    passages = F.transform(
        starts, lambda start: F.substring("text", start, F.lit(WINDOW_BYTES))
    )
    valid_passages = F.filter(passages, lambda passage: passage.rlike(LETTER_PATTERN))
    sample = sample_balanced_passages(
        labelled, "lang", valid_passages, F.xxhash64("text"), max_passages
    )
    if not sample.num_rows:
        return LanguageIdModel((), None, None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_idx = _split_into_windows(sample["text"].combine_chunks())
    network = gru.train(
        windows[:, arrays.mark_run_starts(text_idx)], labels, hidden_size, steps
    )
    common_bigrams = [
        _find_common_bigrams(windows[:, labels[text_idx] == label])
        for label in range(len(languages))
    ]
    return LanguageIdModel(tuple(languages), network, np.any(common_bigrams, axis=0))


def _find_common_bigrams(windows: np.ndarray) -> np.ndarray:
    """Return a mask over all possible byte bigrams that marks those common in `windows`."""
    bigrams, is_valid = _extract_byte_bigrams(windows)
    return (
        np.bincount(bigrams[is_valid], minlength=1 << 16)
        > MIN_BIGRAM_FREQUENCY * is_valid.sum()
    )


def _extract_byte_bigrams(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams as 16-bit integers, and a mask of those with a letter and no digit or padding."""
    is_letter = (windows - np.uint8(ord("a")) < 26) | (windows > 127)
    valid = (windows - np.uint8(ord("0")) > 9) & (windows != gru.PADDING)
    return (
        windows[:-1].astype(np.uint16) << 8 | windows[1:],
        (is_letter[:-1] | is_letter[1:]) & valid[:-1] & valid[1:],
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as a padded (position, window) byte matrix, and each window's text index."""
    data, bounds = arrays.flatten_to_bytes(pc.utf8_lower(texts))
    window_counts = -(-np.diff(bounds) // WINDOW_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    remaining_bytes = np.diff(bounds)[
        text_idx
    ] - WINDOW_BYTES * arrays.positions_within_runs(window_counts)
    windows = np.full((len(text_idx), WINDOW_BYTES), gru.PADDING, np.uint8)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return windows.T, text_idx
