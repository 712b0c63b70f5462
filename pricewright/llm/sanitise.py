"""Information-theoretic PII sanitisation (after Sánchez and Batet, 2016), using built-in Spark functions.

The protected entities are identifiers detected by pattern matching. Masking them is not enough when a nearby word, such
as a surname, allows re-identification. With probabilities estimated as fractions of all documents, a term t discloses
an entity c if

    PMI(c; t) = log(p(c, t) / (p(c) p(t)))  >=  -log(p(c)) / alpha,

that is, if it carries at least 1/alpha of the entity's information content. Here p(c, t) counts the documents in which
t occurs near c. Throughout those documents the term is replaced by its generalisation if that is below the threshold,
and redacted otherwise. Documents without identifiers are never modified.

Every such pair is scored, even if it occurs in only one document. PMI overestimates such rare pairs, so their counts
are smoothed; see `RedactionPolicy.min_documents`.

Edge cases: a null text has no spans and stays null. Texts of any length are scanned in full, in linear time. Rows are
keyed by both `doc_id` and text, so null or reused ids are safe, and duplicate rows count once and get the same result.
Spans with the same start are ordered by kind. Empty input gives empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.identifiers import (
    IDENTIFIER_RULES,
    find_identifiers,
    locate,
    extract_matches_with_gaps,
)
from pricewright.llm.tables import (
    Stored,
    attach,
    materialise,
    materialise_result,
    text_or_empty,
    temp_column_name,
)

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
TERM_KIND = "term"
REDACTION_MARKER = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def leading_letters(term: Column) -> Column:
    """Generalise a term to its first three characters plus `*`. Return null for terms of three characters or fewer."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for detecting and replacing disclosing terms."""

    # At 1, only terms that fully identify the entity are sanitised. Larger values are stricter.
    alpha: float = 1.25
    # Context window size, in words on each side of a mention. The window stops at any other identifier.
    context_words: int = 10
    # Co-occurrence in fewer documents may be chance, especially for frequent entities. Such pairs are smoothed by
    # adding this many to the term's document frequency for each document that contains the entity.
    min_documents: int = 2
    # Maps a lowercase term to its generalisation, or null. The result must not itself be a valid term.
    generalise: Callable[[Column], Column] = leading_letters


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Mask identifiers and disclosing terms in `text`, and add their `spans` in the original text.

    Each span has a `kind`, a `start` and an exclusive `end` in code points; spans of different kinds can overlap. An
    existing `spans` column is overwritten, and all other columns pass through.
    """
    texts = docs.select(
        _document_key().alias("document"), text_or_empty().alias("text")
    )
    all_edits = materialise_result(
        docs.sparkSession, lambda: _build_edits(texts, policy)
    )
    temp_col = temp_column_name(docs)
    edits_by_doc = all_edits.select(
        F.struct("document", "edits").alias(temp_col)
    ).join_side
    edits = F.col(temp_col)["edits"]
    spans = F.transform(
        edits, lambda edit: F.struct(edit["kind"], edit["start"], edit["end"])
    ).cast(_SPANS_SCHEMA)
    redacted = F.zip_with(
        _extract_unedited_segments(F.col("text"), edits),
        edits["replacement"],
        lambda gap, mask: F.concat_ws("", gap, mask),
    )
    updates = {
        "text": F.when(edits.isNull(), F.col("text")).otherwise(
            F.array_join(redacted, "")
        ),
        "spans": F.coalesce(spans, F.array().cast(_SPANS_SCHEMA)),
    }
    return (
        docs.join(edits_by_doc, _document_key() == F.col(temp_col)["document"], "left")
        .withColumns(updates)
        .drop(temp_col)
    )


def _document_key() -> Column:
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(text_or_empty()))
    )


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def _build_edits(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    mentions = materialise(find_identifiers(texts)).table
    identifier_edits = mentions.withColumn(
        "replacement", F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    )
    context = materialise(
        _find_context_terms(
            texts, materialise(_group_edits_by_document(identifier_edits)), policy
        )
    ).table
    cooccurrences = materialise(
        context.groupBy("entity", "term").agg(F.count("*").alias("joint"))
    )
    if cooccurrences.rows == 0:
        return _group_edits_by_document(identifier_edits)
    disclosing = materialise(
        _find_disclosing_terms(texts, mentions, cooccurrences, policy)
    )
    unsafe_terms = (
        attach(context, disclosing, ["entity", "term"])
        .groupBy("document", "term")
        .agg(F.bool_and("broader_is_safe"))
    )
    unsafe_terms = materialise(unsafe_terms.toDF("document", "term", "broader_is_safe"))

    affected_docs = texts.join(
        unsafe_terms.select("document").join_side, "document", "left_semi"
    )
    words = locate(
        affected_docs,
        ["document"],
        extract_matches_with_gaps(F.col("text"), TERM_PATTERN),
    ).withColumn("term", F.lower("match"))
    replacement = F.when(
        F.col("broader_is_safe"), policy.generalise(F.col("term"))
    ).otherwise(REDACTION_MARKER)
    term_edits = words.join(unsafe_terms.join_side, ["document", "term"]).select(
        "document",
        F.lit(TERM_KIND).alias("kind"),
        "start",
        "end",
        replacement.alias("replacement"),
    )
    return _group_edits_by_document(
        identifier_edits.unionByName(term_edits, allowMissingColumns=True)
    )


def _group_edits_by_document(spans: DataFrame) -> DataFrame:
    """Collect sorted `edits` per document. The text resumes at offset `reach`; nested spans get a null replacement."""
    priority = F.array_position(
        F.lit([*[rule.name for rule in IDENTIFIER_RULES], TERM_KIND]), F.col("kind")
    )
    preceding = (
        Window.partitionBy("document")
        .orderBy("start", priority)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("covered", F.zeroifnull(F.max("end").over(preceding)))
    extends_coverage = F.col("end") > F.col("covered")
    edit = F.struct(
        "start",
        priority.alias("order"),
        "kind",
        "end",
        "entity",
        F.greatest("end", "covered").alias("reach"),
        F.when(extends_coverage, F.col("replacement")).alias("replacement"),
    )
    filtered_spans = spans.where(extends_coverage | (F.col("kind") != TERM_KIND))
    return filtered_spans.groupBy("document").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )


def _extract_unedited_segments(text: Column, edits: Column) -> Column:
    """Return the unedited text segments before each edit and after the last one.

    UTF-32 is fixed-width, so code points can be indexed without scanning and any number of edits costs a single pass.
    Each segment is prefixed with a byte-order mark because the decoder strips one.
    """
    starts = F.array_prepend(edits["reach"], 0)
    ends = F.array_append(edits["start"], F.length(text).cast("long"))

    def decode_segment(utf32: Column, start: Column, end: Column) -> Column:
        segment = F.substring(
            utf32,
            (4 * start + 1).cast("int"),
            (4 * F.greatest(end - start, F.lit(0))).cast("int"),
        )
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

    encoded_once = F.array(F.encode(text, "UTF-32"))
    segments = F.transform(
        encoded_once,
        lambda utf32: F.zip_with(
            starts, ends, lambda start, end: decode_segment(utf32, start, end)
        ),
    )
    return segments[0]


def _find_context_terms(
    texts: DataFrame, mentions_by_doc: Stored, policy: RedactionPolicy
) -> DataFrame:
    """Return distinct (`document`, `entity`, `term`) rows for the terms near each mention and their generalisations."""
    entities = F.col("edits.entity")
    null_padding = F.array(F.lit(None).cast("string"))
    gaps_with_entities = F.arrays_zip(
        _extract_unedited_segments(F.col("text"), F.col("edits")).alias("gap"),
        F.concat(null_padding, entities).alias("preceding"),
        entities.alias("following"),
    )
    gaps = texts.join(mentions_by_doc.join_side, "document").select(
        "document", F.inline(gaps_with_entities)
    )
    words = F.col("words")
    context_windows = F.array(
        *[
            F.struct(
                F.col(side).alias("entity"),
                F.slice(words_by_distance, 1, policy.context_words).alias("words"),
            )
            for side, words_by_distance in (
                ("preceding", words),
                ("following", F.reverse(words)),
            )
        ]
    )
    contexts = gaps.withColumn("words", _terms(F.col("gap"))).select(
        "document", F.inline(context_windows)
    )
    term = F.lower("word")
    return (
        contexts.select("document", "entity", F.explode(words).alias("word"))
        .select(
            "document",
            "entity",
            F.explode(F.array(term, policy.generalise(term))).alias("term"),
        )
        .dropna()
        .distinct()
    )


def _find_disclosing_terms(
    texts: DataFrame,
    mentions: DataFrame,
    cooccurrences: Stored,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return (`entity`, `term`) pairs at or above the PMI threshold, flagging those with a generalisation below it."""
    entity_counts = materialise(
        mentions.groupBy("entity").agg(
            F.count_distinct("document").alias("with_entity")
        )
    )
    doc_counts = materialise(
        texts.groupBy("document").count(), repeated=(F.col("count") > 1).cast("long")
    )
    duplicates = doc_counts.where(F.col("count") > 1, doc_counts.totals["repeated"])
    candidate_terms = materialise(cooccurrences.table.select("term").distinct())
    term_counts = materialise(
        _compute_document_frequencies(texts, duplicates, candidate_terms, policy)
    )

    information_content = F.log(float(doc_counts.rows) / F.col("with_entity"))
    smoothing = F.when(
        F.col("joint") < policy.min_documents,
        policy.min_documents * F.col("with_entity"),
    ).otherwise(0)
    pmi = information_content + F.log(F.col("joint") / (F.col("with_term") + smoothing))
    scored = attach(
        attach(cooccurrences.table, entity_counts, ["entity"]), term_counts, ["term"]
    )
    scored = materialise(
        scored.select(
            "entity", "term", (pmi < information_content / policy.alpha).alias("safe")
        )
    )
    generalisations = scored.select(
        "entity", F.col("term").alias("broader"), F.col("safe").alias("broader_is_safe")
    )
    unsafe_terms = scored.table.where(~F.col("safe")).withColumn(
        "broader", policy.generalise(F.col("term"))
    )
    return (
        attach(unsafe_terms, generalisations, ["entity", "broader"], "left")
        .drop("safe", "broader")
        .fillna(False)
    )


def _compute_document_frequencies(
    texts: DataFrame,
    duplicates: Stored,
    candidate_terms: Stored,
    policy: RedactionPolicy,
) -> DataFrame:
    """Count the documents that contain each candidate term, or a term that generalises to it.

    Terms are deduplicated within each row, and the rows of a document in `duplicates` share a total weight of 1, so
    only per-task partial sums are shuffled.
    """
    weighted = attach(texts, duplicates, ["document"], "left").select(
        (1 / F.coalesce("count", F.lit(1))).alias("weight"),
        F.array_distinct(_terms(F.lower("text"))).alias("terms"),
    )
    all_terms = F.concat(
        "terms",
        F.array_distinct(F.transform("terms", lambda term: policy.generalise(term))),
    )
    occurrences = weighted.select("weight", F.explode(all_terms).alias("term"))
    if candidate_terms.fits_broadcast:
        occurrences = occurrences.join(candidate_terms.join_side, "term", "left_semi")
    return occurrences.groupBy("term").agg(F.round(F.sum("weight")).alias("with_term"))
