"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Spark partitions the corpus into tiles of bounded size so that every similar pair shares at least one tile,
and each tile is searched with DivideSkip. None of the steps introduces false negatives:

1. Documents with too many shingles unique to them cannot match and are pruned. Counting shingles in a fixed
   fraction of the hash range across all documents prunes most of a corpus, so those sets are never stored.
2. Identical sets are deduplicated before the search.
3. Prefix filtering: with shingles ordered from rarest to most frequent, two similar sets share one of their
   first few. Both are assigned to the *block* keyed by the minimum id of the sets containing that shingle.
4. Large blocks are split into slices. A *tile* pairs one slice's queries with another slice's indexed sets.

Grouping does not need links between sets that are already connected. It first searches within each slice, so
a large cluster of near-duplicates takes linear work, then checks only the pairs that remain disconnected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.arrays import stack_rows
from fundlake.llm.columns import null_to_empty, make_temp_column_name
from fundlake.llm.divide_skip import InvertedIndex
from fundlake.llm.shingles import sample_shingles, build_shingle_set
from fundlake.llm.staging import lean_scratch
from fundlake.llm.words import get_text_bytes
from fundlake.operators.components import find_connected_components
from fundlake.operators.groups import attach_by_salted_join, salted_join
from fundlake.partitioning import prepare_for_skew_join
from fundlake.storage import Scratch, materialize

SLICE_SHINGLES = 100_000

# Fixed per-set overhead added to its shingle count, so that slices of tiny sets are also bounded.
_SET_WEIGHT = 100

# Sampled fraction of the hash range, as a multiple of the maximum fraction of unshared shingles in a matching set.
_COUNTED_MARGIN = 1.5

_LINKS_SCHEMA = "set_id long, other long, overlap long"


@dataclass(frozen=True)
class SimilarityThreshold:
    """Sets of ``words``-word shingles match if their Jaccard similarity is at least ``percent`` percent.

    The bound methods accept integers or integer columns.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def least_partner(self, size):
        """Return the minimum size of a set that can match one of ``size``, which is also the minimum overlap."""
        return _ceil_div(size * self.percent, 100)

    def required_overlap(self, size, other_size):
        """Return the minimum overlap for sets of these sizes to match."""
        return _ceil_div((size + other_size) * self.percent, 100 + self.percent)


NEAR_DUPLICATE_THRESHOLD = SimilarityThreshold()


def _ceil_div(numerator: int | Column, denominator: int) -> int | Column:
    return (
        F.ceil(numerator / denominator)
        if isinstance(numerator, Column)
        else -(-numerator // denominator)
    )


def _row_key(doc_id: str, text: str) -> Column:
    """Build a join key from the id and text hash to distinguish duplicate ids. The struct makes joins null-safe."""
    return F.struct(
        F.col(doc_id).alias("doc_id"), F.xxhash64(null_to_empty(text)).alias("checksum")
    )


def _search_tile(
    tile: pa.Table, similarity: SimilarityThreshold, spanning: bool
) -> Iterator[tuple[int, int, int]]:
    """Match each ``probes`` set against the preceding ``listed`` sets, at most once per ``root`` if ``spanning``."""
    tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
    ids, sizes, is_indexed, roots = (
        tile[name].to_numpy().copy() for name in ("set_id", "size", "listed", "root")
    )
    index = InvertedIndex(
        get_text_bytes(tile["shingles"].combine_chunks())[0].view(np.int64), sizes
    )
    for query in np.flatnonzero(tile["probes"].to_numpy()).tolist():
        size = int(sizes[query])
        candidate_flags = bytearray(
            is_indexed[:query] & (sizes[:query] >= similarity.least_partner(size))
        )
        candidate_mask = np.frombuffer(candidate_flags, bool)
        candidate_mask &= roots[:query] != roots[query]

        def next_candidate(
            start: int, flags: bytearray = candidate_flags
        ) -> int | None:
            return position if (position := flags.find(1, start)) >= 0 else None

        if (smallest := next_candidate(0)) is None:
            continue
        for candidate, overlap in index.search(
            query,
            similarity.required_overlap(size, int(sizes[smallest])),
            next_candidate,
        ):
            if overlap >= similarity.required_overlap(size, int(sizes[candidate])):
                yield ids[query], ids[candidate], overlap
                if spanning:
                    candidate_mask &= roots[:query] != roots[candidate]
                    roots[roots == roots[query]] = roots[candidate]


def _count_slices(condition: Column, slice_shingles: int) -> Column:
    """Return an aggregate expression for the number of slices needed by a block's sets that satisfy ``condition``."""
    return F.ceil(
        F.sum(F.when(condition, F.col("size") + _SET_WEIGHT).otherwise(0))
        / slice_shingles
    )


def _assign_slice(num_slices_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("set_id", F.lit(seed)), num_slices_col)


def _build_intra_slice_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile per slice. Each set is hashed to up to two slices so that components connect across slices."""
    tile = F.explode(
        F.array_distinct(
            F.array(_assign_slice("slices", 0), _assign_slice("slices", 1))
        )
    )
    roles = F.lit(True).alias("probes"), F.col("indexed").alias("listed")
    return blocks.select(
        "block", tile.alias("tile"), "set_id", F.col("set_id").alias("root"), *roles
    )


def _build_cross_slice_tiles(
    blocks: DataFrame,
    is_probe: Column,
    is_indexed: Column,
    slice_shingles: int,
    part: int = 0,
) -> DataFrame:
    """Build a grid of tiles that pairs every probe set in a block with every indexed set in that block."""
    height = _count_slices(is_probe, slice_shingles)
    width = _count_slices(is_indexed, slice_shingles)
    with_grid = attach_by_salted_join(
        blocks, ["block"], height=height, width=width
    ).filter("height > 0 AND width > 0")
    row = _assign_slice("height")
    column = _assign_slice("width")

    def list_tiles(
        has_role: Column,
        length_col: str,
        to_coords: Callable[[Column], tuple[Column, Column]],
    ) -> Column:
        tiles = F.transform(
            F.sequence(F.lit(0), F.col(length_col) - 1),
            lambda i: F.array(*to_coords(i), F.lit(part)),
        )
        return F.when(has_role, tiles).otherwise(F.array())

    tiles = F.array_union(
        list_tiles(is_probe, "width", lambda i: (row, i)),
        list_tiles(is_indexed, "height", lambda i: (i, column)),
    )
    roles = {
        "probes": is_probe & (F.col("tile")[0] == row),
        "listed": is_indexed & (F.col("tile")[1] == column),
    }
    assignments = with_grid.withColumn("tile", F.explode(tiles)).withColumns(roles)
    return assignments.select("block", "tile", "set_id", "root", *roles)


class _SimilarityJoin:
    """Staged tables for a join: ``members`` (one row per document), distinct ``sets``, and their ``blocks``."""

    def __init__(
        self,
        docs: DataFrame,
        scratch: Scratch,
        similarity: SimilarityThreshold,
        doc_id: str,
        text: str,
        slice_shingles: int,
    ):
        self._scratch = scratch
        self._similarity = similarity
        self._slice_shingles = slice_shingles
        keyed_docs = docs.select(
            _row_key(doc_id, text).alias("key"), F.col(text).alias("text")
        )
        self.members = scratch.stage(self._members(keyed_docs))
        candidates = self.members.filter(F.col("shingles").isNotNull()).groupBy(
            "digest", "size"
        )
        self.sets = scratch.stage(
            candidates.agg(
                F.min("set_id").alias("set_id"), F.first("shingles").alias("shingles")
            )
        )
        self.blocks = scratch.stage(self._blocks())

    def _members(self, docs: DataFrame) -> DataFrame:
        shingle_size = self._similarity.words
        sample_fraction = _COUNTED_MARGIN * (1 - self._similarity.percent / 100)
        postings = docs.select(
            "key.doc_id",
            F.explode(sample_shingles("text", shingle_size, sample_fraction)).alias(
                "shingle"
            ),
        )
        doc_freqs = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        unshared_by_id = (
            doc_freqs.filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("private"))
        )
        # Per-id counts do not apply to rows with a null or duplicate id, so those rows are never pruned.
        id_counts = docs.groupBy("key.doc_id").agg(
            F.count("*").alias("uses"), F.min("key.checksum").alias("checksum")
        )
        unshared_by_row = unshared_by_id.join(id_counts.filter("uses = 1"), "doc_id")
        unshared = self._scratch.stage(
            unshared_by_row.select(
                F.struct("doc_id", "checksum").alias("key"), "private"
            )
        )

        sets = docs.join(unshared, "key", "left").select(
            "key", "private", build_shingle_set("text", shingle_size).alias("set")
        )
        size = F.col("set.size")
        can_match = (size > 0) & (
            size - F.coalesce("private", F.lit(0))
            >= self._similarity.least_partner(size)
        )
        shingles = F.when(can_match, F.col("set.shingles")).alias("shingles")
        return sets.select(
            "key",
            "set.size",
            "set.digest",
            shingles,
            F.monotonically_increasing_id().alias("set_id"),
        )

    def _blocks(self) -> DataFrame:
        """Assign sets to blocks. A set is ``indexed`` in blocks where it can be the smaller set of a pair."""

        def unpack(packed: pa.Array) -> pa.Array:
            data, bounds = get_text_bytes(packed)
            return pa.ListArray.from_arrays(bounds // 8, data.view(np.int64))

        exploded_shingles = F.explode(F.arrow_udf(unpack, "array<long>")("shingles"))
        postings = self.sets.select("set_id", exploded_shingles.alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("length"), F.min("set_id").alias("block")
        )
        shingle_stats = self._scratch.stage(shingle_stats.filter("length > 1"))
        frequencies = shingle_stats.select("shingle", F.col("length").alias("count"))
        shared_counts = (
            salted_join(postings, shingle_stats, ["shingle"], sizes=frequencies)
            .groupBy("set_id", "length", "block")
            .count()
        )

        # If these are a pair's rarest shared shingles, its overlap is limited to them and the more frequent ones.
        frequency_window = Window.partitionBy("set_id").orderBy(
            F.desc("length"), F.desc("block")
        )
        max_overlap = F.col("most_overlap")
        size = F.col("size")
        assignments = (
            shared_counts.withColumn(
                "most_overlap", F.sum("count").over(frequency_window)
            )
            .join(self.sets.select("set_id", "size"), "set_id")
            .filter(max_overlap >= self._similarity.least_partner(size))
            .groupBy("set_id", "block", "size")
            .agg(
                F.max(
                    max_overlap >= self._similarity.required_overlap(size, size)
                ).alias("indexed")
            )
        )
        num_slices = F.when(
            F.max("indexed") & (F.count("*") > 1),
            _count_slices(F.lit(True), self._slice_shingles),
        )
        return attach_by_salted_join(
            self._scratch.stage(assignments), ["block"], slices=num_slices
        ).filter("slices > 0")

    def _search(self, tiles: DataFrame, *, spanning: bool) -> DataFrame:
        similarity = self._similarity

        def divide_skip(tile: pa.Table) -> pa.Table:
            links = np.fromiter(
                _search_tile(tile, similarity, spanning), np.dtype((np.int64, 3))
            )
            return pa.table(list(links.T), names=["set_id", "other", "overlap"])

        with_shingles = prepare_for_skew_join(tiles).join(
            self.sets.drop("digest"), "set_id"
        )
        return with_shingles.groupBy("block", "tile").applyInArrow(
            divide_skip, _LINKS_SCHEMA
        )

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets exactly once."""
        singletons = self.blocks.withColumn("root", F.col("set_id"))
        tiles = _build_cross_slice_tiles(
            singletons, F.lit(True), F.col("indexed"), self._slice_shingles
        )
        return self._search(tiles, spanning=False).distinct()

    def roots(self) -> DataFrame:
        """Return the component ``root`` of each ``set_id`` that is connected to a lower id."""

        def find_edges(tiles: DataFrame) -> DataFrame:
            return (
                self._search(tiles, spanning=True).drop("overlap").toDF("node", "root")
            )

        roots = find_connected_components(
            find_edges(_build_intra_slice_tiles(self.blocks)), [], self._scratch
        )
        if not (split_blocks := self.blocks.filter("slices > 1")).isEmpty():
            new_edges = self._scratch.stage(
                find_edges(
                    self._still_apart(split_blocks, roots.toDF("set_id", "root"))
                )
            )
            if not new_edges.isEmpty():
                roots = find_connected_components(
                    roots.union(new_edges), [], self._scratch
                )
        return roots.toDF("set_id", "root")

    def _still_apart(self, blocks: DataFrame, roots: DataFrame) -> DataFrame:
        """Build tiles for all pairs in each block, except those within its largest component."""
        with_roots = blocks.join(roots, "set_id", "left").withColumn(
            "root", F.coalesce("root", "set_id")
        )
        with_counts = self._scratch.stage(
            attach_by_salted_join(with_roots, ["block", "root"], together=F.count("*"))
        )
        largest_component = F.max_by("root", F.struct("together", "root"))
        sets = self._scratch.stage(
            attach_by_salted_join(with_counts, ["block"], largest=largest_component)
        )
        outside_largest = F.col("root") != F.col("largest")
        is_indexed = F.col("indexed")
        outside_tiles = _build_cross_slice_tiles(
            sets, outside_largest, is_indexed, self._slice_shingles, part=0
        )
        return outside_tiles.union(
            _build_cross_slice_tiles(
                sets,
                ~outside_largest,
                outside_largest & is_indexed,
                self._slice_shingles,
                part=1,
            )
        )

    def attach_to_members(self, set_attributes: DataFrame) -> DataFrame:
        """Return each document's ``key``, ``size`` and ``set_id``, joined to its set's row in ``set_attributes``."""
        extra_cols = [name for name in set_attributes.columns if name != "set_id"]
        members = self.members.select("key", "size", "digest", "set_id").join(
            set_attributes, "set_id", "left"
        )
        # Documents without words all have the same empty set, but must not be treated as duplicates.
        members = members.withColumn(
            "alone", F.when(F.col("size") == 0, F.col("set_id"))
        )
        aggregations = {
            f"shared_{name}": F.min(name) for name in ["set_id", *extra_cols]
        }
        members = attach_by_salted_join(members, ["digest", "alone"], **aggregations)
        return members.select(
            "key",
            "size",
            *[F.col(f"shared_{name}").alias(name) for name in ["set_id", *extra_cols]],
        )


def _assign_groups(
    docs: DataFrame,
    similarity: SimilarityThreshold,
    doc_id: str,
    text: str,
    slice_shingles: int,
) -> DataFrame:
    """Return each document's ``key`` and ``size`` with its group's size and first key (ordered by id, nulls last)."""
    with lean_scratch(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, scratch, similarity, doc_id, text, slice_shingles)
        members = scratch.stage(join.attach_to_members(join.roots()))
        with_roots = members.select(
            "key", "key.*", "size", F.coalesce("root", "set_id").alias("root")
        )
        first_key = F.min(F.struct(F.isnull("doc_id"), "key"))["key"]
        grouped = attach_by_salted_join(
            with_roots, ["root"], first=first_key, group_size=F.count("*")
        )
        return materialize(
            grouped.select("key", "size", "first", "group_size"), "similar-groups"
        )


def similar_groups(
    docs: DataFrame,
    similarity: SimilarityThreshold = NEAR_DUPLICATE_THRESHOLD,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Group similar documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.
    The component id is the minimum ``doc_id`` in the component, and is null only if all its ids are null.
    A text without words matches nothing, not even an identical text. Rows are matched on text alone, so
    repeated rows count as duplicates, and rows that share only an id are not grouped.
    ``slice_shingles`` bounds per-task memory and does not affect the result.
    """
    return _assign_groups(docs, similarity, doc_id, text, slice_shingles).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("group_size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityThreshold = NEAR_DUPLICATE_THRESHOLD,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the lowest id in each :func:`similar_groups` component.

    Rows with the same id and text are always deduplicated, even if the text has no words.
    """
    key_col = make_temp_column_name()
    first_keys = (
        _assign_groups(docs, similarity, doc_id, text, slice_shingles)
        .select(F.col("first").alias(key_col))
        .distinct()
    )
    distinct_docs = docs.withColumn(key_col, _row_key(doc_id, text)).dropDuplicates(
        [key_col]
    )
    return distinct_docs.join(first_keys, key_col, "left_semi").drop(key_col)


class SimilarPairsResult(NamedTuple):
    """The result of :func:`similar_pairs`."""

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityThreshold = NEAR_DUPLICATE_THRESHOLD,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    slice_shingles: int = SLICE_SHINGLES,
) -> SimilarPairsResult:
    """Find all similar pairs, representing documents with identical shingle sets by their lowest id.

    ``members`` holds each row's ``doc_id``, ``n_shingles``, ``representative`` and ``n_links`` (the number of
    other rows it matches, including duplicates). ``pairs`` holds the matching representatives as ``left_id``
    and ``right_id``, lower id first, with their ``overlap`` and ``jaccard``. Texts without words and null or
    duplicate ids are handled as in :func:`similar_groups`. A cluster of near-duplicates produces a quadratic
    number of pairs, so prefer that function unless the pairs themselves are needed.
    """
    with lean_scratch(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, scratch, similarity, doc_id, text, slice_shingles)
        links = scratch.stage(join.links())
        distinct_sets = join.members.filter("size > 0").groupBy("digest", "size")
        min_ids = F.min("set_id").alias("set_id"), F.min("key.doc_id").alias("id")
        distinct_sets = distinct_sets.agg(*min_ids, F.count("*").alias("copies"))
        distinct_sets = scratch.stage(
            distinct_sets.select("set_id", "id", "size", "copies")
        )
        other_sets = distinct_sets.toDF(
            "other", "other_id", "other_size", "other_copies"
        )
        enriched_links = scratch.stage(
            links.join(distinct_sets, "set_id").join(other_sets, "other")
        )
        pairs = enriched_links.select(
            F.least("id", "other_id").alias("left_id"),
            F.when(
                F.isnotnull("id") & F.isnotnull("other_id"),
                F.greatest("id", "other_id"),
            ).alias("right_id"),
            "overlap",
            (
                F.col("overlap")
                / (F.col("size") + F.col("other_size") - F.col("overlap"))
            ).alias("jaccard"),
        )
        match_counts = enriched_links.select(
            stack_rows([("set_id", "other_copies"), ("other", "copies")]).alias(
                "set_id", "n"
            )
        )
        match_counts = match_counts.union(
            distinct_sets.select("set_id", F.col("copies") - 1)
        )
        degrees = match_counts.groupBy("set_id").agg(F.sum("n").alias("n"))
        members = join.attach_to_members(
            distinct_sets.select("set_id", "id").join(degrees, "set_id")
        ).select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("id", "key.doc_id").alias("representative"),
            F.coalesce("n", F.lit(0)).alias("n_links"),
        )
        return SimilarPairsResult(
            materialize(pairs, "similar-pairs"), materialize(members, "similar-members")
        )
