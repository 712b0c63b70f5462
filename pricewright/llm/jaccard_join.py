"""Exact Jaccard self-join over word shingles, with adaptive multi-match prefixes (Wang, Li and Feng, 2012).

Sets are ordered rarest shingle first. Two sets that must overlap in `o` shingles share at least `m` among their first
`size - o + m`. Each document chooses its own `m` by estimated cost: a longer prefix reads longer lists, but sends
fewer pairs to verification. Links are never listed in full. Copies are folded beforehand, and documents already known
to be connected are not paired, so a large group of near copies costs about one verification per member.

Odd input: a null text is empty. A text without words links with nothing, not even its copies. Texts of any length
count whole. A similarity exactly at the threshold links. Rows that share a `doc_id` are taken for copies of one
document. Rows without a `doc_id` are linked with nothing and have no result row. An empty table gives an empty result.
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm import shingles
from pricewright.llm.components import connected_components
from pricewright.llm.selection import prefilter_by_ids, filter_by_ids, exclude_ids
from pricewright.llm.tables import (
    Stored,
    attach,
    select_texts_with_id,
    materialise,
    materialise_result,
)

# A document requires at most this many shared prefix shingles.
MAX_MATCHES = 8
# What verification costs per shingle of a set, relative to one row of the prefix join.
VERIFY_COST = 0.1
# A list with more documents than this outside its largest component is crowded.
CROWD = 32
# While crowded lists hold more pairs than this, their documents are first compared with a leader each.
CROWDED_PAIRS = 200_000
# One task pairs at most about this many entries of a list with its documents outside the largest component.
ENTRIES_PER_BLOCK = 256

# A shingle's place in the global order is one number: its frequency in quarter octaves, then 56 bits of its hash.
_HASH_BITS = 56


def cluster_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Per document: `doc_id`, `n_shingles` and `component_id`, the smallest id that its links reach.

    Two documents link if the Jaccard similarity of their sets of `words`-word shingles is at least `threshold`.
    Other columns are ignored.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    exact = Fraction(threshold).limit_denominator(1_000_000)
    return materialise_result(
        docs.sparkSession, lambda: _classes(select_texts_with_id(docs), words, exact)
    ).table


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The rows of the document with the smallest id in each class, and rows without an id, with all their columns."""
    later = cluster_near_duplicates(docs, words, threshold).where(
        F.col("doc_id") != F.col("component_id")
    )
    return exclude_ids(docs, materialise(later.select("doc_id")))


def _ceil_multiply(share: Fraction, amount: Column) -> Column:
    """ceil(share * amount), in integers."""
    return F.call_function(
        "div",
        amount * share.numerator + share.denominator - 1,
        F.lit(share.denominator),
    )


def _approx_document_frequency(shingle: Column) -> Column:
    """About how many sets hold the shingle with this place in the global order."""
    return F.pow(2, F.shiftright(shingle, _HASH_BITS) / 4)


def _classes(texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    prints = materialise(
        texts.select("doc_id", digest, F.octet_length("text").alias("length")),
        text=F.col("length"),
    )
    groups = prints.table.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    groups = materialise(groups.where(F.col("original") < F.col("last")).drop("last"))
    copies = attach(prints.table, groups, ["digest"]).where(
        F.col("doc_id") != F.col("original")
    )
    copies = materialise(copies.select("doc_id", "original").distinct())

    # In all other sets, even the shortest prefix holds only shingles that no other document has.
    can_link = (F.col("size") > 0) & (
        F.col("shared") >= _ceil_multiply(threshold, F.col("size"))
    )
    sizes = shingles.estimate_shared_shingles(
        exclude_ids(texts, copies), words, prints.totals["text"]
    )
    sizes = materialise(sizes, linkable=can_link.cast("long"))
    linkable = filter_by_ids(texts, sizes.where(can_link, sizes.totals["linkable"]))
    components = _PrefixJoin(
        _sort_shingles_by_frequency(
            shingles.build_shingle_sets(linkable, words), threshold
        ),
        threshold,
    ).components()

    originals = sizes.select(
        F.col("doc_id").alias("original"), F.col("size").alias("n_shingles")
    )
    everyone = originals.table.withColumn("doc_id", F.col("original"))
    everyone = everyone.unionByName(
        attach(copies.table, originals, ["original"], rows_per_key=copies.rows)
    )
    linked = components.select(F.col("doc_id").alias("original"), "component_id")
    component = F.when(
        F.col("n_shingles") > 0, F.coalesce("component_id", "original")
    ).otherwise(F.col("doc_id"))
    labelled = attach(
        everyone, linked, ["original"], "left", rows_per_key=copies.rows + 1
    )
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"))


def _sort_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> Stored:
    """Each set's `size`, its `shared` shingles in the global order, and the number of `matches` that it requires.

    The shingles that only this set has come first in that order. They can match nothing, so they are left out.
    """
    sets = materialise(sets.dropDuplicates(["doc_id"]))
    size = F.size("shingles").cast("long")
    entries = sets.table.select(
        "doc_id", size.alias("size"), F.explode("shingles").alias("shingle")
    )
    frequencies = materialise(
        entries.groupBy("shingle").count().where(F.col("count") > 1)
    )
    frequency = F.least(F.round(4 * F.log2("count")), F.lit(127)).cast("long")
    place = F.shiftleft(frequency, _HASH_BITS) + F.shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    ordered = (
        attach(entries, frequencies, ["shingle"], rows_per_key=sets.rows)
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(place)).alias("shared"))
    )
    least_overlap = _ceil_multiply(threshold, F.col("size"))
    # Costs are estimated for partners of equal size, against which the prefix has `spare + matches` shared shingles.
    spare = (
        F.size("shared")
        - _ceil_multiply(threshold / (1 + threshold), 2 * F.col("size"))
    ).cast("int")
    in_every_prefix = F.greatest(spare, F.lit(0))

    def partners(places: Column) -> Column:
        """About how many other documents the lists of these shingles hold."""
        return F.aggregate(
            places,
            F.lit(0.0),
            lambda total, each: total + _approx_document_frequency(each) - 1,
        )

    def cost(matches: Column) -> Column:
        """The partners in the prefix's lists are all joined, and at most one in `matches` becomes a candidate."""
        further = F.slice(
            "shared",
            in_every_prefix + 1,
            F.greatest(spare + matches - in_every_prefix, F.lit(0)),
        )
        estimate = (F.col("always") + partners(further)) * (
            1 + VERIFY_COST * F.col("size") / matches
        )
        return F.struct((-estimate).alias("saving"), matches.alias("matches"))

    choices = F.sequence(
        F.lit(1), F.least(least_overlap, F.lit(MAX_MATCHES)).cast("int")
    )
    cheapest = F.array_max(F.transform(choices, cost))["matches"].alias("matches")
    # As a generator, the part that all choices share is summed once and not for each of them.
    always = F.explode(F.array(partners(F.slice("shared", 1, in_every_prefix))))
    linkable = ordered.where(F.size("shared") >= least_overlap).withColumn(
        "always", always
    )
    return materialise(linkable.select("doc_id", "size", "shared", cheapest))


class _PrefixJoin:
    """Finds enough links among ordered sets to connect what all links would connect.

    Of two documents, the later by (size, id) probes and the other is indexed. An indexed document meets only sets at
    least as large, so its prefix is shorter, but it must serve the most matches that any prober may require.
    """

    def __init__(self, sets: Stored, threshold: Fraction):
        self._sets = sets
        # A linked pair overlaps in at least this share of the sum of its sizes.
        self._pair_share = threshold / (1 + threshold)
        size = F.col("size")
        place = F.col("place")
        most_overlap = F.col("most_overlap")
        with_equal = _ceil_multiply(self._pair_share, 2 * size)
        prefix = F.slice(
            "shared",
            1,
            (F.size("shared") - _ceil_multiply(threshold, size) + MAX_MATCHES).cast(
                "int"
            ),
        )
        entries = (
            sets.table.select(
                "doc_id",
                "size",
                "matches",
                F.size("shared").alias("most_overlap"),
                F.posexplode(prefix),
            )
            .withColumnsRenamed({"col": "shingle", "pos": "place"})
            .withColumn("place", place + size - most_overlap)
            .withColumn(
                "probes",
                place < size - _ceil_multiply(threshold, size) + F.col("matches"),
            )
            .withColumn(
                "indexed",
                (most_overlap >= with_equal)
                & (place < size - with_equal + MAX_MATCHES),
            )
            .where(F.col("probes") | F.col("indexed"))
        )
        frequency = _approx_document_frequency(F.col("shingle"))
        entries = materialise(
            entries, crowded_pairs=F.when(frequency > CROWD, frequency)
        )
        self._entries = entries.table
        self._frequent = entries.table.where(frequency > CROWD)
        self._is_crowded = entries.totals["crowded_pairs"] > CROWDED_PAIRS
        self._known: Stored | None = None

    def components(self) -> Stored:
        """Thin out crowded lists, then pair exactly what is still apart."""
        if self._is_crowded:
            self._follow_leaders()
        self._link(
            self._prefix_pairs(
                materialise(self._open_lists(self._entries).drop("leader"))
            )
        )
        return self._known

    def _follow_leaders(self) -> None:
        """Compare each document with the leader of its most crowded list, until two rounds in a row gain little."""
        frequent = self._frequent
        crowded_pairs = F.col("strays").cast("double") * F.col("entries")
        history = [math.inf, math.inf]
        for attempt in itertools.count():
            crowded = materialise(
                self._open_lists(frequent, attempt).where(F.col("strays") > CROWD),
                pairs=crowded_pairs,
            )
            history.append(crowded.totals["pairs"])
            if history[-1] <= CROWDED_PAIRS or history[-1] > 0.9 * history[-3]:
                break
            apart = self._in_lists(frequent, crowded).where(
                F.col("component_id") != F.col("leader.component_id")
            )
            self._link(
                apart.groupBy("doc_id")
                .agg(F.max_by("leader.doc_id", "strays"))
                .toDF("left", "right")
            )

    def _labelled(self, entries: DataFrame) -> DataFrame:
        """Prefix entries with the component that each is known to be in."""
        if self._known is None:
            return entries.withColumn("component_id", F.col("doc_id"))
        known = entries.join(self._known.join_side, "doc_id", "left")
        return known.withColumn("component_id", F.coalesce("component_id", "doc_id"))

    def _in_lists(self, entries: DataFrame, lists: Stored) -> DataFrame:
        return attach(
            self._labelled(entries), lists, ["shingle"], rows_per_key=self._sets.rows
        )

    def _open_lists(self, entries: DataFrame, attempt: int = 0) -> DataFrame:
        """The shingles whose lists can still give a new link, with their `main` component and the `strays` outside.

        A list's `leader` is from one of its smallest components. At the first attempt it is the most typical document,
        which has the fewest rarer shingles; later it is drawn.
        """
        rank = F.shiftleft("place", 32) * int(attempt == 0) + F.hash(
            "doc_id", F.lit(attempt)
        )
        parts = (
            self._labelled(entries)
            .groupBy("shingle", "component_id")
            .agg(
                F.count("*").alias("count"),
                F.min(F.when(F.col("indexed"), F.col("size"))).alias(
                    "smallest_indexed"
                ),
                F.min(rank).alias("rank"),
                F.min_by("doc_id", rank).alias("doc_id"),
            )
        )
        precedence = F.shiftleft(F.least("count", F.lit(255)), 55) + F.col("rank")
        lists = parts.groupBy("shingle").agg(
            F.sum("count").alias("entries"),
            (F.sum("count") - F.max("count")).alias("strays"),
            F.max_by("component_id", "count").alias("main"),
            F.struct(
                *[
                    F.min_by(name, precedence).alias(name)
                    for name in ("doc_id", "component_id")
                ]
            ).alias("leader"),
            F.min("smallest_indexed").alias("smallest_indexed"),
        )
        return lists.where(
            F.col("smallest_indexed").isNotNull() & (F.col("strays") > 0)
        )

    def _prefix_pairs(self, lists: Stored) -> DataFrame:
        """The pairs from different components that share as many prefix shingles as the probing document requires."""
        # An entry does not probe a list if it could not serve even the list's smallest set.
        easiest = _ceil_multiply(
            self._pair_share, F.col("size") + F.col("smallest_indexed")
        )
        serves = (F.col("most_overlap") >= easiest) & (
            F.col("place") < F.col("size") - easiest + F.col("matches")
        )
        entries = materialise(
            self._in_lists(self._entries, lists).withColumn(
                "probes", F.col("probes") & serves
            )
        ).table
        stray = F.col("component_id") != F.col("main")
        blocks = F.ceil(F.col("entries") / ENTRIES_PER_BLOCK)
        one_block = F.pmod(F.xxhash64("doc_id"), blocks)
        all_blocks = F.explode(F.sequence(F.lit(0), blocks - 1))

        def side(role: str, chosen: Column, block: Column) -> DataFrame:
            entry = F.struct(
                "size", "doc_id", "place", "matches", "most_overlap", "component_id"
            )
            return entries.where(F.col(role) & chosen).select(
                "shingle", block.alias("block"), entry.alias(role)
            )

        # One of each pair is a stray, so the members of a list's main component never meet each other.
        keys = ["shingle", "block"]
        met = side("probes", F.lit(True), one_block).join(
            side("indexed", stray, all_blocks), keys
        )
        met = met.unionByName(
            side("probes", stray, all_blocks).join(
                side("indexed", ~stray, one_block), keys
            )
        )

        probe, other = F.col("probes"), F.col("indexed")
        needed = _ceil_multiply(self._pair_share, probe["size"] + other["size"])
        beyond_prefix = needed - probe["matches"]
        in_prefixes = met.where(
            (probe["component_id"] != other["component_id"])
            & (probe > other)
            & (F.least(probe["most_overlap"], other["most_overlap"]) >= needed)
            & (probe["place"] < probe["size"] - beyond_prefix)
            & (other["place"] < other["size"] - beyond_prefix)
        )
        pair = [
            probe["doc_id"].alias("left"),
            other["doc_id"].alias("right"),
            probe["matches"].alias("matches"),
        ]
        return (
            in_prefixes.groupBy(*pair)
            .count()
            .where(F.col("count") >= F.col("matches"))
            .select("left", "right")
        )

    def _sets_of(self, ids: Stored) -> Stored:
        """At least the sets of these documents. If sets must be shuffled, the others are left behind."""
        if self._sets.fits_broadcast or not ids.rows:
            return self._sets
        return self._sets._replace(table=prefilter_by_ids(self._sets.table, ids))

    def _link(self, pairs: DataFrame) -> None:
        """Verify the pairs on their whole sets, and merge the components that they connect."""
        listed = materialise(pairs)
        pairs = listed.table
        for end in ("right", "left"):
            sets = self._sets_of(listed.select(F.col(end).alias("doc_id")))
            whole_set = sets.select(
                F.col("doc_id").alias(end),
                F.struct("size", "shared").alias(f"{end}_set"),
            )
            pairs = attach(pairs, whole_set, [end], rows_per_key=self._sets.rows)
        overlap = F.size(F.array_intersect("left_set.shared", "right_set.shared"))
        needed = _ceil_multiply(
            self._pair_share, F.col("left_set.size") + F.col("right_set.size")
        )
        found = materialise(pairs.where(overlap >= needed).select("left", "right"))
        if self._known is None:
            self._known = connected_components(found.table, found.rows)
        elif found.rows:
            self._known = connected_components(
                found.table.union(self._known.table), found.rows + self._known.rows
            )
