"""Reassemble multiline CSV records whose quoted fields contain line feeds.

Spark's built-in reader supports these only by reading each file in a single task. This module keeps files splittable.
Each line gets a quote-state transition: whether it ends inside quotes when it starts outside them (`_opens`) and when
it starts inside them (`_stays`). The transitions are composed within each split and then across the splits of a file.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricewright.functions.csv_fields import has_unclosed_quote, is_blank
from pricewright.operators.skew import lookup_join
from pricewright.sources.scratch import materialize

SPLIT_KEYS = ["_path", "_split"]


def assemble_records(lines_df: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Assemble lines into non-empty records, numbered from 1 within the split where each record starts.

    The input must contain every line, with an increasing `_place`.
    """
    line = F.col("_line")
    split_window = Window.partitionBy(*SPLIT_KEYS).orderBy("_place")
    stays_quoted = ~line.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), line))
    line_states_df = _accumulate_quote_state(
        lines_df.withColumns(
            {"_opens": has_unclosed_quote(line), "_stays": stays_quoted}
        ),
        split_window,
    )

    splits_df = line_states_df.groupBy(*SPLIT_KEYS).agg(
        *[F.max_by(name, "_place").alias(name) for name in ("_opens", "_stays")]
    )
    starts_in_quotes = (
        F.lag("_opens", default=False).over(file_window).alias("_begins_inside")
    )
    ends_in_quotes = F.when(F.col("_begins_inside"), F.col("_stays")).otherwise(
        F.col("_opens")
    )
    tagged_df = (
        lookup_join(
            line_states_df,
            _accumulate_quote_state(splits_df, file_window).select(
                *SPLIT_KEYS, starts_in_quotes
            ),
            SPLIT_KEYS,
        )
        .withColumn(
            "_continues",
            F.coalesce(F.lag(ends_in_quotes).over(split_window), "_begins_inside"),
        )
        .where(F.col("_continues") | ~is_blank(line))
        .withColumn("_record", F.count_if(~F.col("_continues")).over(split_window))
        .select(
            *SPLIT_KEYS,
            "_record",
            "_place",
            "_line",
            (F.col("_continues") | ends_in_quotes).alias("_is_part")
        )
    )
    tagged_df = materialize(tagged_df)
    single_line_df = tagged_df.where(~F.col("_is_part")).select(
        *SPLIT_KEYS, F.col("_record").alias("_place"), "_line"
    )
    return single_line_df.union(
        materialize(_merge_record_fragments(tagged_df, file_window))
    )


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace `_opens` and `_stays` with the cumulative transition up to and including the current row.

    Each row preserves, toggles or sets the quote state. The current state is therefore the last one set, flipped once
    for each subsequent toggle.
    """
    opens_quote = F.col("_opens")
    stays_quoted = F.col("_stays")
    toggle_count = F.col("_swaps")
    last_set_state = F.last(
        F.when(opens_quote == stays_quoted, opens_quote.cast("long") + toggle_count),
        ignorenulls=True,
    ).over(window)

    def ends_in_quotes(initial_state: int) -> Column:
        return (
            F.coalesce(last_set_state, F.lit(initial_state)) + toggle_count
        ) % 2 == 1

    toggle_counts_df = df.withColumn(
        "_swaps", F.count_if(opens_quote & ~stays_quoted).over(window)
    )
    return toggle_counts_df.withColumns(
        {"_opens": ends_in_quotes(0), "_stays": ends_in_quotes(1)}
    ).drop("_swaps")


def _merge_record_fragments(tagged_df: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Concatenate the lines of each multiline record.

    Lines before a split's first record belong to the last record of an earlier split.
    """
    record_key = F.when(F.col("_record") > 0, F.struct(*SPLIT_KEYS, "_record"))
    previous_key = F.last(record_key, ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_keys_df = (
        tagged_df.groupBy(*SPLIT_KEYS)
        .agg(F.max("_record").alias("_record"))
        .select(*SPLIT_KEYS, previous_key.alias("_earlier"))
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct(F.length("_path"), *SPLIT_KEYS, "_place", "_line"))
    )
    return (
        lookup_join(tagged_df.where("_is_part"), previous_keys_df, SPLIT_KEYS)
        .groupBy(F.coalesce(record_key, "_earlier").alias("_start"))
        .agg(F.array_join(sorted_fragments["_line"], "\n").alias("_line"))
        .select("_start.*", "_line")
    )
