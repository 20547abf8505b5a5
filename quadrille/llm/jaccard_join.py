"""Near-duplicate grouping using an exact, size-aware Jaccard similarity join on word shingles.

With shingles sorted rarest first, two similar sets share at least two tokens in their prefixes.
Small sets generate candidates by enumerating every two-element subset of the prefix. Large sets,
which would have too many subsets, scan the posting lists of their prefix tokens instead. The size
boundary between the two is chosen to minimize estimated cost (Deng, Tao and Li, "Overlap set similarity
joins with theoretical guarantees", 2018). Candidate pairs that pass the positional filter are verified
on their prefixes, and then on their full sets.

Two optimizations avoid quadratic cost on large groups. First, identical sets are deduplicated. Second,
the members of a long posting list are verified against a single center; sets already connected after
that are never paired with each other, since another link would not change the groups.
:func:`find_all_links` needs every link, so it applies only the first optimization.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quadrille.llm.corpus import select_rows_by_key, stored
from quadrille.llm.corpus_counts import MAX_COUNT
from quadrille.llm.shingles import build_ordered_shingle_sets
from quadrille.operators.graph.components import connected_components_by_id
from quadrille.operators.skew import (
    LookupTable,
    join_lookup,
    join_lookups,
    find_hot_keys,
)
from quadrille.operators.stacking import union_all
from quadrille.tuning import IntSetting

# Posting lists with more sets than this are first verified against a single center.
LONG_POSTING_LIST_THRESHOLD = IntSetting("spark.quadrille.llm.crowdedList", 8)
# Number of entries of one posting list that a task scans; longer lists are split across tasks.
POSTING_LIST_SLICE_SIZE = IntSetting("spark.quadrille.llm.listSlice", 256)

_SUBSET_SIZE = 2
_IS_LINKABLE = "id IS NOT NULL AND digest IS NOT NULL"
# Approximate cost of shuffling one index entry, measured in posting list scan steps.
_INDEX_ENTRY_COST = 20


def find_similar_groups(
    docs: DataFrame,
    n_words: int = 5,
    min_percent: int = 80,
    *,
    boundary: int | None = None,
) -> DataFrame:
    """Group texts by linking those whose shingle sets have at least ``min_percent`` Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    connected component) and ``row_key``. Words are split on ASCII whitespace and A to Z are lowercased;
    a text shorter than ``n_words`` is one shingle. Shingles are compared by 64-bit hashes. ``boundary``
    overrides the size at which a set counts as large, which affects the cost but never the result.

    Null texts and texts without words have no links. Links connect ids, so rows with the same id share a
    component, and a row with a null id has none. Other columns are ignored; empty input gives empty output.
    """
    shingle_sets, links = _run_similarity_join(docs, n_words, min_percent, boundary)
    return join_lookup(
        shingle_sets, connected_components_by_id(links), ["id"], "left"
    ).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
        "row_key",
    )


def find_similar_pairs(
    docs: DataFrame, n_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return enough links ``src < dst`` to connect every group of :func:`find_similar_groups`."""
    _, links = _run_similarity_join(docs, n_words, min_percent, None)
    ordered = links.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return ordered.filter("src < dst").distinct()


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_similar_groups` group, with all columns."""
    groups = find_similar_groups(docs, n_words, min_percent)
    return select_rows_by_key(docs, groups.filter("doc_id <=> component_id"))


class SimilarityLinks(NamedTuple):
    members: DataFrame
    pairs: DataFrame


def find_all_links(
    docs: DataFrame,
    n_words: int = 5,
    min_percent: int = 80,
    *,
    boundary: int | None = None,
) -> SimilarityLinks:
    """Return every similarity link. Identical sets form one class, identified by its smallest id.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles``, ``class_id``, ``n_links`` (the
    number of other similar rows, including duplicates) and ``row_key``. ``pairs`` has one row per pair
    of similar classes: ``src <= dst``, ``n_common`` and ``n_union``. Distinct texts that are all
    similar produce a quadratic number of pairs, which :func:`find_similar_groups` avoids.

    A row without words or without an id has no links, and one without an id has no class. Repeated rows
    count as duplicates, while different texts with the same id are separate classes with the same
    ``class_id``. Other columns are ignored; empty input gives empty output.
    """
    shingle_sets = _build_shingle_sets(docs, n_words, min_percent)
    unique_sets = _deduplicate_sets(
        shingle_sets.filter(_IS_LINKABLE)
    ).withColumnRenamed("id", "class_id")
    classes = stored(unique_sets.withColumn("id", monotonically_increasing_id()))
    sets = classes.filter("tokens IS NOT NULL")
    probes = stored(
        _build_probe_prefixes(_build_postings(sets).withColumn("group", col("id")))
    )
    boundary = choose_size_boundary(probes) if boundary is None else boundary
    set_lookup = LookupTable.unbounded(sets.drop("digest", "prefix"))
    links = stored(
        _add_overlap(
            _generate_candidate_pairs(probes, boundary, min_percent), set_lookup
        )
        .filter(
            col("n_common") >= _required_overlap("src_size + dst_size", min_percent)
        )
        .drop("src_tokens", "dst_tokens")
    )
    pairs = links.selectExpr(
        "least(src_class_id, dst_class_id) AS src",
        "greatest(src_class_id, dst_class_id) AS dst",
        "CAST(n_common AS BIGINT) AS n_common",
        "src_size + dst_size - n_common AS n_union",
    )
    return SimilarityLinks(_build_members(shingle_sets, classes, links), pairs)


def _build_members(
    shingle_sets: DataFrame, classes: DataFrame, links: DataFrame
) -> DataFrame:
    link_counts = union_all(
        [
            classes.selectExpr("id", "n_rows - 1 AS n_links"),
            links.selectExpr("src AS id", "dst_n_rows AS n_links"),
            links.selectExpr("dst AS id", "src_n_rows AS n_links"),
        ]
    )
    class_totals = classes.join(
        link_counts.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id"
    )
    rows = shingle_sets.select("id", "size", "digest", "row_key")
    linkable = LookupTable.unbounded(
        class_totals.select("digest", "class_id", "n_links")
    ).attach_to(
        rows.filter(_IS_LINKABLE),
        ["digest"],
        hot=find_hot_keys(classes, ["digest"], "n_rows"),
    )
    unlinkable = rows.filter(f"NOT ({_IS_LINKABLE})").selectExpr(
        "*", "id AS class_id", "0L AS n_links"
    )
    return linkable.unionByName(unlinkable).selectExpr(
        "id AS doc_id", "size AS n_shingles", "class_id", "n_links", "row_key"
    )


def _build_shingle_sets(docs: DataFrame, n_words: int, min_percent: int) -> DataFrame:
    if n_words < 1 or not 50 < min_percent <= 100:
        raise ValueError(
            "n_words must be positive, and min_percent above 50 and at most 100"
        )
    shingle_sets = stored(
        build_ordered_shingle_sets(docs, n_words, min_percent, _SUBSET_SIZE)
    )
    return shingle_sets.withColumn("id", col("row_key.doc_id"))


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.select("id", "size", inline("prefix"))


def _run_similarity_join(
    docs: DataFrame, n_words: int, min_percent: int, boundary: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id, size, row_key``, and the links between ids."""
    shingle_sets = _build_shingle_sets(docs, n_words, min_percent)
    linkable = shingle_sets.filter(_IS_LINKABLE)
    unique_sets = stored(_deduplicate_sets(linkable).drop("n_rows"))
    canonical_ids = LookupTable.unbounded(
        unique_sets.select("digest", col("id").alias("src"))
    )
    exact_links = canonical_ids.attach_to(
        linkable.select("digest", col("id").alias("dst")), ["digest"]
    )

    sets = unique_sets.filter("tokens IS NOT NULL")
    verifier = _PairVerifier(
        LookupTable.unbounded(sets.select("id", "size", "tokens")), min_percent
    )
    center_links = verifier.links(_pair_with_list_centers(_build_postings(sets)))
    postings = join_lookup(
        _build_postings(sets), connected_components_by_id(center_links), ["id"], "left"
    )
    probes = stored(
        _build_probe_prefixes(postings.withColumn("group", coalesce("component", "id")))
    )
    boundary = choose_size_boundary(probes) if boundary is None else boundary
    links = verifier.links(_generate_candidate_pairs(probes, boundary, min_percent))
    return shingle_sets.select("id", "size", "row_key"), union_all(
        [exact_links.drop("digest"), center_links, links]
    )


def choose_size_boundary(probes: DataFrame) -> int:
    """Choose the size at which sets switch to list scans, given their ``size, group, open, scan_cost``.

    With either strategy, a set's cost is that of its index entries plus one step for each matching entry
    from another group. For subsets, matches are estimated from one sampled subset per set. Sizes are rounded
    up to log-scale buckets (four per doubling), so at most a hundred or so rows are collected.
    """
    n_tokens = size("open").cast("double")
    n_sets = F.sum("n")
    size_bucket = ceil(F.pow(2.0, ceil(4 * log2("size")) / 4)).alias("up_to")
    sample = F.slice("open.token", 1, _SUBSET_SIZE).alias("sample")
    by_group = probes.groupBy(size_bucket, sample, "group").agg(
        F.count("*").cast("double").alias("n"),
        F.sum(n_tokens * (n_tokens - 1) / 2).alias("n_subsets"),
        F.sum(n_tokens * _INDEX_ENTRY_COST + col("scan_cost")).alias("scan_cost"),
    )
    # Two sets sample from the subsets of their union, which can have four times as many as either set.
    subset_cost = F.sum("n_subsets") * (
        _INDEX_ENTRY_COST + 4 * (n_sets - F.sum(F.pow("n", 2)) / n_sets)
    )
    by_sample = by_group.groupBy("up_to", "sample").agg(
        (F.sum("scan_cost") - subset_cost).alias("saving")
    )
    savings = sorted(by_sample.groupBy("up_to").agg(F.sum("saving")).collect())
    boundaries = [0, *[max_size + 1 for max_size, _ in savings]]
    cumulative_savings = list(
        accumulate([saving for _, saving in savings], initial=0.0)
    )
    return boundaries[cumulative_savings.index(max(cumulative_savings))]


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies the similarity of candidate pairs using a lookup of each set's ``id, size, tokens``."""

    sets: LookupTable
    min_percent: int

    def links(self, candidates: DataFrame) -> DataFrame:
        min_overlap = _required_overlap("src_size + dst_size", self.min_percent)
        return stored(_having_in_common(candidates, self.sets, min_overlap))


def _having_in_common(pairs: DataFrame, sets: LookupTable, needed: Column) -> DataFrame:
    """Keep pairs sharing at least ``needed`` tokens, an expression over ``src_size`` and ``dst_size``."""
    return (
        _add_overlap(pairs, sets).filter(col("n_common") >= needed).select("src", "dst")
    )


def _add_overlap(pairs: DataFrame, sets: LookupTable) -> DataFrame:
    """Add both sets' columns, prefixed ``src_`` and ``dst_``, and their shared token count ``n_common``."""
    lookups = {
        side: sets.renamed(
            {name: f"{side}_{name}" for name in sets.rows.columns} | {"id": side}
        )
        for side in ("src", "dst")
    }
    overlap = size(array_intersect("src_tokens", "dst_tokens"))
    return join_lookups(stored(pairs), lookups).withColumn("n_common", overlap)


def _required_overlap(size_sum_expr: str, min_percent: int) -> Column:
    return expr(
        f"(({size_sum_expr}) * {min_percent} + {99 + min_percent}) DIV {100 + min_percent}"
    )


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Keep each distinct set under its smallest id. Sets that can only match exactly get null ``tokens``."""
    sets = shingle_sets.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count("*").alias("n_rows"),
        least(F.count("*"), lit(MAX_COUNT - 1)).alias("n_copies"),
        *[F.first(name).alias(name) for name in ("size", "tokens", "counts")],
    )

    def build_posting(count: Column, index: Column) -> Column:
        position = (col("size") - size("tokens") + index).alias("position")
        return when(
            count > col("n_copies"),
            struct(get("tokens", index).alias("token"), position),
        )

    return (
        sets.withColumn("prefix", array_compact(transform("counts", build_posting)))
        .withColumn("tokens", when(size("prefix") >= _SUBSET_SIZE, col("tokens")))
        .drop("n_copies", "counts")
    )


def _pair_with_list_centers(postings: DataFrame) -> DataFrame:
    """Pair each set in a long posting list with its center, the set where the token comes earliest."""
    centers = (
        postings.groupBy("token")
        .agg(
            F.count("*").alias("length"),
            F.min(struct("position", "id"))["id"].alias("src"),
        )
        .filter(col("length") > LONG_POSTING_LIST_THRESHOLD.get(postings.sparkSession))
    )
    pairs = join_lookup(postings, centers.drop("length"), ["token"]).select(
        "src", col("id").alias("dst")
    )
    return pairs.filter("src <> dst").distinct()


def _filter_multi_group_lists(entries: DataFrame, key: str) -> DataFrame:
    """Keep entries of lists that span multiple groups, adding each list's ``length`` and largest group."""
    list_stats = stored(
        entries.groupBy(key, "group")
        .count()
        .groupBy(key)
        .agg(
            F.sum("count").alias("length"),
            F.max("count").alias("majority_size"),
            max_by("group", "count").alias("majority"),
        )
        .filter("majority_size < length")
    )
    return LookupTable.unbounded(list_stats).attach_to(
        entries, [key], hot=find_hot_keys(list_stats, [key], "length")
    )


def _build_probe_prefixes(postings: DataFrame) -> DataFrame:
    """Collect each set's prefix tokens that are shared with other groups into ``open``.

    Each token's ``room`` is the maximum possible overlap if no rarer shingle matches.
    """
    scan_cost = expr("if(group = majority, length - majority_size + 1, length)")
    posting = struct("token", expr("size - position AS room"))
    return (
        _filter_multi_group_lists(postings, "token")
        .groupBy("id", "size", "group")
        .agg(
            sort_array(collect_set(posting)).alias("open"),
            F.sum(scan_cost).alias("scan_cost"),
        )
        .filter(size("open") >= _SUBSET_SIZE)
    )


def _build_index_entries(
    probes: DataFrame, boundary: int, min_percent: int
) -> DataFrame:
    """Index small sets by subset, and large sets and any set that could match them by token."""

    def explode_entries(
        sets: DataFrame, postings: Column, is_subset: bool
    ) -> DataFrame:
        exploded = inline(postings).alias("key", "room")
        return sets.select(
            "id", "size", "group", lit(is_subset).alias("is_subset"), exploded
        )

    def build_subset(left: Column, right: Column) -> Column:
        return struct(
            xxhash64(left["token"], right["token"]),
            least(left["room"], right["room"]) + 1,
        )

    def build_subsets_ending_at(last: Column, index: Column) -> Column:
        return transform(
            F.slice("open", 1, index), lambda first: build_subset(first, last)
        )

    small_sets = probes.filter(col("size") < boundary)
    scan_sets = probes.filter(col("size") * 100 >= boundary * min_percent)
    subsets = flatten(transform("open", build_subsets_ending_at))
    return explode_entries(small_sets, subsets, True).unionByName(
        explode_entries(scan_sets, col("open"), False)
    )


def _generate_candidate_pairs(
    probes: DataFrame, boundary: int, min_percent: int
) -> DataFrame:
    """Return pairs from different groups that pass the positional and prefix overlap filters."""
    entries = stored(
        _filter_multi_group_lists(
            _build_index_entries(probes, boundary, min_percent), "key"
        )
    )
    probe_side, index_side = _slice_posting_lists(entries, min_percent)
    candidates = (
        probe_side.alias("a")
        .join(index_side.alias("b"), ["key", "is_subset", "band", "slice"])
        .filter("b.group = b.majority OR a.group < b.group")
        .filter(col("is_subset") | (greatest("a.size", "b.size") >= boundary))
        .filter(
            least("a.room", "b.room")
            >= _required_overlap("a.size + b.size", min_percent)
        )
        .select(
            least("a.id", "b.id").alias("src"), greatest("a.id", "b.id").alias("dst")
        )
    )
    suffix_length = (
        expr(f"(greatest(src_size, dst_size) * {min_percent} + 99) DIV 100")
        - _SUBSET_SIZE
    )
    min_prefix_overlap = (
        _required_overlap("src_size + dst_size", min_percent) - suffix_length
    )
    prefixes = LookupTable.unbounded(
        probes.select("id", "size", col("open.token").alias("tokens"))
    )
    return _having_in_common(candidates.distinct(), prefixes, min_prefix_overlap)


def _slice_posting_lists(
    entries: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probe side of the join, replicated per ``band`` and ``slice``, and the index side.

    Long lists are split into bands by set size and each band into slices. An entry only probes bands whose
    required overlap fits its ``room``. The largest group never probes, so its members never pair up.
    """
    slice_size = POSTING_LIST_SLICE_SIZE.get(entries.sparkSession)
    is_long = col("length") > slice_size
    banded = entries.withColumn(
        "band", when(is_long, floor(100 * log("size"))).otherwise(0)
    )
    bands = stored(
        banded.filter(is_long)
        .groupBy("key", "band")
        .agg(
            F.min("size").alias("smallest"),
            ceil(F.count("*") / slice_size).alias("n_slices"),
        )
    )
    index_side = join_lookup(
        banded, bands.drop("smallest"), ["key", "band"], "left"
    ).fillna({"n_slices": 1})
    bands_by_key = bands.groupBy("key").agg(
        collect_list(struct("band", "smallest", "n_slices")).alias("bands")
    )
    probe_side = (
        join_lookup(entries.filter("group <> majority"), bands_by_key, ["key"], "left")
        .select(*entries.columns, inline_outer("bands"))
        .fillna({"band": 0, "smallest": 0, "n_slices": 1})
        .filter(col("room") >= _required_overlap("size + smallest", min_percent))
    )
    return (
        probe_side.withColumn("slice", expr("explode(sequence(0, n_slices - 1))")),
        index_side.withColumn("slice", pmod(xxhash64("id"), "n_slices")),
    )
