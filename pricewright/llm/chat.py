"""Convert chat logs to training text, deduplicating conversations that were logged repeatedly as they grew.

Each turn adds a hash of its position and content to a 128-bit running sum. A conversation whose final sum matches a
proper prefix of another is an earlier snapshot of it and is removed by an anti join. Only Spark built-ins are used.

Edge cases: a null text is treated as empty, and a null role as `unknown`. Turns are ordered by `turn`, nulls last, with
ties broken by content hash; gaps in the numbering are ignored. Duplicate rows count once. Rows with a null `conv_id`
are dropped. Texts are never truncated. Empty input gives empty output. Other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.tables import attach, materialise, text_or_empty
from pricewright.operators.ordering import add_running_sums

_TURN_KEY = ["conv_id", "unnumbered", "turn", "digest"]
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and text. The defaults are the ChatML markers."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def defused(self, content: Column) -> Column:
        """Escape template markers in the content with a zero-width space to prevent turn injection."""
        for marker in sorted(
            {
                part.strip()
                for part in (self.before_role, self.after_role, self.after_text)
            }
        ):
            if len(marker) > 1:
                content = F.replace(
                    content,
                    F.lit(marker),
                    F.lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}"),
                )
        return content


def drop_prefix_conversations(turns_df: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of a longer one. Among exact duplicates, keep the smallest `conv_id`.

    Returns one row per turn: `conv_id`, zero-based `position`, `role`, `text`, and the number of identical
    conversations as `copies`.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    cleaned_df = turns_df.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        F.zeroifnull(F.col("turn").cast("long")).alias("turn"),
        F.unhex(
            F.sha2(F.concat_ws(":", F.length(role), role, text_or_empty()), 256)
        ).alias("digest"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )
    prefixes_df = materialise(
        _compute_prefix_hashes(cleaned_df.select(*_TURN_KEY).distinct())
    ).table
    by_final_hash = prefixes_df.where("last").groupBy(*_HASH_COLUMNS)
    deduped_df = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    proper_prefixes_df = (
        prefixes_df.where(~F.col("last")).select(*_HASH_COLUMNS).distinct()
    )
    maximal = materialise(
        deduped_df.join(proper_prefixes_df, _HASH_COLUMNS, "left_anti").select(
            "conv_id", "copies"
        )
    )
    result_df = attach(prefixes_df, maximal, ["conv_id"]).join(
        cleaned_df.dropDuplicates(_TURN_KEY), _TURN_KEY
    )
    return result_df.select("conv_id", "position", "role", "text", "copies")


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1000,
) -> DataFrame:
    """Deduplicate and render conversations as `conv_id`, `part`, `n_turns`, `copies`, `text` and `trained_spans`.

    `trained_spans` holds the code-point ranges (`start`, exclusive `end`) of the trained role's texts, including their
    closing markers, for loss masking. Conversations longer than `turns_per_row` turns are split into parts numbered
    from 0, so that no single row or task has to hold an unbounded conversation.
    """
    header = F.concat(
        F.lit(template.before_role),
        template.defused(F.col("role")),
        F.lit(template.after_role),
    )
    rendered_df = drop_prefix_conversations(turns_df).select(
        "conv_id",
        "copies",
        "position",
        F.floor(F.col("position") / turns_per_row).alias("part"),
        F.when(F.col("role") == template.trained_role, F.length(header)).alias(
            "trained_from"
        ),
        F.concat(
            header, template.defused(F.col("text")), F.lit(template.after_text)
        ).alias("text"),
    )
    end = F.sum(F.length("text")).over(
        Window.partitionBy("conv_id", "part").orderBy("position")
    )
    span = F.struct(
        (end - F.length("text") + F.col("trained_from")).alias("start"),
        end.alias("end"),
    )
    return (
        rendered_df.withColumn("span", F.when(F.col("trained_from").isNotNull(), span))
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.max("copies").alias("copies"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", "text")))["text"], ""
            ).alias("text"),
            F.sort_array(F.collect_list("span")).alias("trained_spans"),
        )
    )


def _compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute each turn's `position`, a `last` flag, and the two halves of the hash of the prefix ending at it."""
    numbered_df = add_running_sums(
        turns_df.withColumn("one", F.lit(1)), _TURN_KEY[:1], _TURN_KEY[1:], ["one"]
    )
    turn_hashes_df = numbered_df.select(
        *_TURN_KEY,
        F.col("one_before").alias("position"),
        (F.col("one_before") + 1 == F.col("one_total")).alias("last"),
        *[
            F.xxhash64(F.lit(half), "one_before", "digest")
            .cast("decimal(19)")
            .alias(half)
            for half in _HASH_COLUMNS
        ],
    )
    running_sums_df = add_running_sums(
        turn_hashes_df, ["conv_id"], ["position"], _HASH_COLUMNS
    )
    prefix_hashes = [
        (F.col(f"{half}_before") + F.col(half)).alias(half) for half in _HASH_COLUMNS
    ]
    return running_sums_df.select(*_TURN_KEY, "position", "last", *prefix_hashes)
