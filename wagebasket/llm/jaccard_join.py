"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Compute each shingle's document frequency. A shingle unique to one document only contributes to
   its set size, and a document with too many of those is pruned early.
2. Collapse documents with identical sets into one node and compute its prefix signatures.
3. For each signature, pick the node with the lowest rarity as its *hub*. All nodes that share a
   signature with a hub form its candidate group, so any two similar nodes share at least one group.
4. Split groups into slices. Each *tile* of one or two slices is verified in a single task by matrix
   multiplication, so candidate pairs are never materialised.

To find connected components, each slice is first verified together with its hub. A component that
then fills more than one slice of a group is a *large component*. Only nodes outside all large
components are compared with the other slices, and two large components are compared only on the
members that pass an overlap bound. Runtime is therefore linear in the size of even very large
near-duplicate clusters.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    col,
    count,
    create_map,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wagebasket.llm.blocks import Blocks
from wagebasket.llm.components import connected_components, follow
from wagebasket.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_results,
    select_keyed_rows,
    select_keyed_texts,
)
from wagebasket.llm.overlap_bound import filter_by_overlap_bound
from wagebasket.llm.prefix_signatures import min_overlap, signatures
from wagebasket.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    arrow_schema,
    checkpoint_and_free_shuffles,
    count_values,
)
from wagebasket.llm.tiles import Tiler
from wagebasket.llm.words import LOWER_CASE, Words, sliding_reduce
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits, fits_broadcast

_PROFILES_SCHEMA = (
    f"{KEY_SCHEMA}, n_shingles bigint, digest binary, shared binary, rarity double, "
    "signatures array<bigint>"
)
_LINKS_SCHEMA = "low bigint, high bigint, similarity double"

# Minimum slice capacity used by a set, which bounds the number of nodes in a tile.
_MIN_WEIGHT = 1024
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, and the minimum Jaccard similarity (`percent`) to link documents."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )


@dataclass(frozen=True)
class TuningConfig:
    """Performance settings that never affect results.

    `class_limits` are the maximum document frequencies for shingles used in single-shingle and
    shingle-pair signatures, respectively.
    """

    class_limits: tuple[int, ...] = (16, 1024)
    slice_shingles: int = 2**18
    block_bytes: int = CHUNK_BYTES
    limits: Limits = DEFAULT_LIMITS


DEFAULT_SIMILARITY = SimilarityConfig()
DEFAULT_TUNING = TuningConfig()


class JaccardJoin:
    """Builds candidate groups for a corpus and verifies them to find components or links.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle size is a single shingle. Null, empty and blank texts have no
    shingles and no links. Each row is a separate document: duplicate rows link to each other, but
    sharing an id does not create a link. Null ids sort last. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = DEFAULT_SIMILARITY,
        tuning: TuningConfig = DEFAULT_TUNING,
    ):
        self._docs = docs
        self._similarity = similarity
        self._tuning = tuning
        self._join = partial(join_skewed, limits=tuning.limits)
        self._tiler = Tiler(tuning.slice_shingles, tuning.limits)

        blocks = Blocks.of(select_keyed_texts(docs), tuning.block_bytes)
        frequencies = blocks.totals(partial(_count_shingles, similarity.shingle_words))
        profile_block = partial(_profile_block, similarity, tuning.class_limits)
        profiles = checkpoint_and_free_shuffles(
            blocks.apply([frequencies], profile_block, _PROFILES_SCHEMA)
        )

        distinct_sets = (
            profiles.drop(*KEY).dropna(subset=["digest"]).dropDuplicates(["digest"])
        )
        self._nodes = checkpoint_and_free_shuffles(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        rows = profiles.select(*KEY, "n_shingles", "digest")
        rows_with_node = self._join(
            rows.dropna(subset=["digest"]),
            self._nodes.select("digest", "node"),
            ["digest"],
        )
        all_rows = rows_with_node.unionByName(
            rows.filter("digest IS NULL"), allowMissingColumns=True
        )
        self._rows = checkpoint_and_free_shuffles(all_rows.drop("digest"))
        self._members = checkpoint_and_free_shuffles(self._group_members())

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row.

        `component_id` is the smallest `doc_id` in the connected component.
        """
        return self._with_firsts(self._roots()).selectExpr(
            "doc_id",
            "n_shingles",
            "first_id AS component_id",
            "class_size AS component_size",
        )

    def deduplicated(self) -> DataFrame:
        """Keep one row per component, the one with the smallest id, preserving all columns."""
        rows = self._with_firsts(self._roots()).filter("class_size > 1")
        is_first = expr("doc_id <=> first_id AND text_key = first_key").alias(
            "is_first"
        )
        keep_flags = checkpoint_and_free_shuffles(
            rows.select(*KEY, is_first).groupBy(*KEY, "is_first").count()
        )
        flagged = join_results(
            select_keyed_rows(self._docs), keep_flags, "left", self._tuning.limits
        )
        unique_rows = flagged.filter("is_first IS NULL OR is_first AND count = 1")
        deduplicated_rows = flagged.filter("is_first AND count > 1").dropDuplicates(
            list(KEY)
        )
        return unique_rows.union(deduplicated_rows).select("row.*")

    def membership(self) -> DataFrame:
        """Return each row's `doc_id` and `class_id`, the smallest id with the same shingle set."""
        return self._with_firsts(None).selectExpr("doc_id", "first_id AS class_id")

    def links(self) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` for each link between `membership` classes.

        Unlike `components`, the output is quadratic in the size of a near-duplicate cluster.
        """
        edges = self._node_links()
        class_ids = checkpoint_and_free_shuffles(
            self._rows.dropna(subset=["node"]).groupBy("node").agg(F.min("doc_id"))
        )
        for node_col, id_col in (("low", "one"), ("high", "other")):
            edges = self._join(
                checkpoint_and_free_shuffles(edges),
                class_ids.toDF(node_col, id_col),
                [node_col],
            )
        endpoints = array_sort(array("one", "other"))
        return edges.select(
            endpoints[0].alias("left_id"), endpoints[1].alias("right_id"), "similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows it links to.

        Exact duplicates are counted without generating pairs. Near-duplicates cost the same as in
        `links`.
        """
        candidates = self._rows.filter("node IS NOT NULL")
        singletons = self._rows.filter("node IS NULL")
        sizes = checkpoint_and_free_shuffles(candidates.groupBy("node").count())
        both_directions = explode(create_map("low", "high", "high", "low")).alias(
            "node", "partner"
        )
        edges = checkpoint_and_free_shuffles(self._node_links().select(both_directions))
        neighbours = self._join(edges, sizes.toDF("partner", "count"), ["partner"])
        partial_counts = neighbours.select("node", "count").union(
            sizes.selectExpr("node", "count - 1")
        )
        totals = checkpoint_and_free_shuffles(
            partial_counts.groupBy("node").agg(F.sum("count").alias("n_links"))
        )
        doc_link_counts = self._join(candidates, totals, ["node"]).select(
            "doc_id", "n_links"
        )
        return doc_link_counts.union(singletons.select("doc_id", lit(0)))

    def _node_links(self) -> DataFrame:
        hubs = self._members.selectExpr("hub", "hub AS node", "0 AS weight").distinct()
        all_members = self._members.union(hubs).withColumn("is_apart", lit(True))
        return self._verify(
            self._tiler.crossing(all_members), spanning=False
        ).distinct()

    def _group_members(self) -> DataFrame:
        """Return one (`hub`, `node`, `weight`) row per group member, excluding the hub itself."""
        weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
        signature = explode("signatures").alias("signature")
        postings = self._nodes.select("node", "rarity", weight, signature)
        hubs = (
            postings.groupBy("signature")
            .agg(
                F.min(struct("rarity", "node")).node.alias("hub"),
                count("*").alias("nodes"),
            )
            .filter("nodes > 1")
        )
        members = self._join(
            postings,
            checkpoint_and_free_shuffles(hubs.select("signature", "hub")),
            ["signature"],
        )
        return members.filter("node != hub").select("hub", "node", "weight").distinct()

    def _roots(self) -> DataFrame:
        limits = self._tuning.limits
        slice_count = self._tiler.slice_count().alias("slices")
        groups = checkpoint_and_free_shuffles(
            self._members.groupBy("hub").agg(slice_count)
        )
        tiles = self._tiler.with_hubs(self._members, groups)
        roots = connected_components(self._verify(tiles, spanning=True), limits=limits)

        split_groups = groups.filter("slices > 1").select("hub")
        if split_groups.isEmpty():
            return roots
        members = self._join(self._members, split_groups, ["hub"]).withColumn(
            "root", col("node")
        )
        tiles = self._tiles_between_components(
            checkpoint_and_free_shuffles(follow(members, ["root"], roots, limits))
        )
        return connected_components(self._verify(tiles, spanning=True), roots, limits)

    def _tiles_between_components(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every link between group members with different `root` values."""
        sizes = members.groupBy("hub", "root").agg(
            self._tiler.slice_count().alias("slices")
        )
        large_components = checkpoint_and_free_shuffles(sizes.filter("slices > 1"))
        members_with_size = self._join(
            members, large_components, ["hub", "root"], "left"
        )
        tiles = self._tiler.crossing(
            members_with_size.withColumn("is_apart", isnull("slices"))
        )

        if large_components.groupBy("hub").count().filter("count > 1").isEmpty():
            return tiles
        return tiles.union(
            self._tiler.crossing(
                self._rivals(members, large_components), among_apart=False
            )
        )

    def _rivals(self, members: DataFrame, large_components: DataFrame) -> DataFrame:
        """For each pair of large components sharing a hub, group the members that may link them."""
        component_pairs = self._join(
            large_components,
            large_components.selectExpr("hub", "root AS rival"),
            ["hub"],
        )
        pair_sides = component_pairs.filter("root < rival").select(
            xxhash64("root", "rival").alias("hub"),
            explode(create_map(lit(True), "root", lit(False), "rival")),
        )
        pair_sides = checkpoint_and_free_shuffles(
            pair_sides.toDF("hub", "is_apart", "root").distinct()
        )
        candidates = self._join(
            members.select("root", "node", "weight").distinct(), pair_sides, ["root"]
        )
        return filter_by_overlap_bound(
            self._with_sets(candidates), self._similarity.percent, self._tuning.limits
        )

    def _with_sets(self, members: DataFrame) -> DataFrame:
        """Join each row to its node's shingle set. A hub has one row per slice of its group."""
        members = checkpoint_and_free_shuffles(members)
        shingle_sets = self._nodes.select("node", "n_shingles", "shared")
        if fits_broadcast(members, self._tuning.limits):
            return shingle_sets.join(broadcast(members), "node")
        return self._join(members, shingle_sets, ["node"])

    def _verify(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        min_percent = self._similarity.percent
        schema = arrow_schema(_LINKS_SCHEMA)
        by_tile = self._with_sets(tiles).groupBy("hub", "tile")
        return by_tile.applyInArrow(
            lambda tile: pa.table(_verify_tile(tile, min_percent, spanning), schema),
            _LINKS_SCHEMA,
        )

    def _with_firsts(self, roots: DataFrame | None) -> DataFrame:
        """Add the size of each row's node or component, and the key of its canonical row."""
        candidates = self._rows.filter("node IS NOT NULL")
        singletons = self._rows.filter("node IS NULL")
        if roots is not None:
            candidates = checkpoint_and_free_shuffles(
                follow(candidates, ["node"], roots, self._tuning.limits)
            )
        canonical_key = F.min(struct(isnull("doc_id"), *KEY))
        classes = candidates.groupBy("node").agg(
            canonical_key.doc_id.alias("first_id"),
            canonical_key.text_key.alias("first_key"),
            count("*").alias("class_size"),
        )
        singleton_exprs = (
            "doc_id AS first_id",
            "text_key AS first_key",
            "1 AS class_size",
        )
        return self._join(
            candidates, checkpoint_and_free_shuffles(classes), ["node"]
        ).unionByName(singletons.selectExpr("*", *singleton_exprs))


def _build_shingle_sets(rows: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = Words(rows["text"], LOWER_CASE)
    hashes = words.hashes()
    shingles = sliding_reduce(hashes, width)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            shingle_sets.append(sliding_reduce(hashes[start:stop], stop - start))
        else:
            ordered = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
    return shingle_sets


def _count_shingles(width: int, _block: int, rows: pa.RecordBatch):
    return count_values(np.concatenate(_build_shingle_sets(rows, width)))


def _profile_block(
    similarity: SimilarityConfig,
    class_limits: tuple[int, ...],
    _block: int,
    rows: pa.RecordBatch,
    totals: list[np.ndarray],
) -> Columns:
    """Return each row's shingle count and, unless pruned, the fields to find and verify links."""
    shingle_sets = _build_shingle_sets(rows, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, inverse_indices = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    frequencies = np.split(totals[0][inverse_indices], np.cumsum(sizes)[:-1])

    def build_profile(shingles: np.ndarray, counts: np.ndarray) -> tuple:
        size, is_shared = len(shingles), counts > 1
        if not size or np.count_nonzero(is_shared) < min_overlap(
            size, similarity.percent
        ):
            return None, None, None, None
        shared = shingles[is_shared]
        signature_keys = signatures(
            shared, counts[is_shared], size, similarity.percent, class_limits
        )
        digest = xxhash.xxh3_128_digest(shingles)
        return (
            digest,
            shared.tobytes(),
            np.mean(1 / counts),
            signature_keys.view(np.int64),
        )

    profile_cols = zip(*map(build_profile, shingle_sets, frequencies))
    return {
        **{name: rows[name] for name in KEY},
        "n_shingles": sizes,
        **dict(zip(("digest", "shared", "rarity", "signatures"), profile_cols)),
    }


def _verify_tile(tile: pa.Table, min_percent: int, spanning: bool) -> Columns:
    """Return all links within a tile or, if `spanning`, just enough to connect each component."""
    sizes = tile["n_shingles"].to_numpy()
    nodes = tile["node"].to_numpy()
    intersection_sizes = _compute_intersection_sizes(
        [np.frombuffer(shared, np.uint64) for shared in tile["shared"].to_pylist()]
    )
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    adjacency = 100 * intersection_sizes >= min_percent * union_sizes
    src, dst = (
        _build_star_edges(adjacency, nodes)
        if spanning
        else np.triu(adjacency, 1).nonzero()
    )
    similarities = intersection_sizes[src, dst] / union_sizes[src, dst]
    return {
        "low": np.minimum(nodes[src], nodes[dst]),
        "high": np.maximum(nodes[src], nodes[dst]),
        "similarity": similarities,
    }


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    row_indices = np.repeat(np.arange(len(sets)), [*map(len, sets)])[order]
    col_indices = np.cumsum(np.append(False, shingles[1:] != shingles[:-1]))

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for col_offset in range(0, col_indices[-1] + 1, _MATRIX_COLUMNS):
        start, stop = np.searchsorted(
            col_indices, [col_offset, col_offset + _MATRIX_COLUMNS]
        )
        matrix = np.zeros(
            (len(sets), col_indices[stop - 1] - col_offset + 1), np.float32
        )
        matrix[row_indices[start:stop], col_indices[start:stop] - col_offset] = 1
        intersection_sizes += (matrix @ matrix.T).astype(np.int64)
    return intersection_sizes


def _build_star_edges(
    adjacency: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges connecting each node to the smallest node of its component in `adjacency`."""
    roots = np.full(len(nodes), -1)
    for root in np.argsort(nodes):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return roots[leaves], leaves
