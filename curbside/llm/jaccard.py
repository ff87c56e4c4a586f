"""An exact self-join of documents on the Jaccard similarity of their word shingles.

This is the size-aware join of Deng, Tao and Li (2018), applied to prefixes. With all shingles
ordered from the rarest to the most common, two similar sets share a shingle in their prefixes,
and two shingles if each prefix is extended by one. Therefore:

- A small set enumerates the two-element subsets of its extended prefix and is compared with the
  small sets that share one. This prunes pairs of short texts made of boilerplate phrases.
- A large set would have too many subsets. It scans the inverted lists of its prefix shingles,
  which hold every set that is large enough to match it.
- The size boundary between the two is chosen to minimize their estimated total cost.

Candidate pairs are never materialized. All sets sharing a signature (a subset or a shingle) are
assigned to the neighbourhood of the set with the minimum id, deduplicated across signatures, and
compared within tasks. A neighbourhood too large for one task is split into slices and tiles.
"""

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.arrays import run_offsets
from curbside.llm.components import connected_components
from curbside.llm.groups import salted_join_groups
from curbside.llm.set_tiles import find_similar_pairs
from curbside.llm.shingles import shingle_sets, text_hash
from curbside.llm.tasks import Columns, map_groups
from curbside.operators.frames import union_by_name
from curbside.operators.joins import materialize_lookup
from curbside.scratch import materialize_as_parquet

# Shuffling one subset costs about as much as scanning this many inverted list entries in a task.
SUBSET_COST = 64
# Target shingles per neighbourhood slice. Each set adds a fixed overhead of `_SET_WEIGHT`.
SLICE_SHINGLES = 1 << 18
_SET_WEIGHT = 256
_SHARD_BYTES = 4 << 20


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and ASCII-lowercased. Shingles have `shingle_words` words and
    are identified by 64-bit hashes. `boundary` sets the minimum size of a large set and does not
    affect which documents match.

    A text with too few words forms one shingle. Null text or text without words has no shingles
    and matches nothing. Every row is processed in full, even with a null or duplicate id, and
    empty input returns no rows. The threshold is inclusive. Other columns, regardless of name,
    are only read by `deduplicated`, which passes them through.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        boundary: int | None = None,
    ):
        if not 0.5 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "need a threshold above 0.5 and up to 1, and at least one word"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._rows = materialize_as_parquet(
            shingle_sets(docs, shingle_words, self._threshold)
        )
        self._sets = materialize_as_parquet(_deduplicate_sets(self._rows))
        self.boundary = (
            choose_size_boundary(self._costs()) if boundary is None else boundary
        )

    def groups(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row.

        Each connected component of matching rows is identified by its minimum `doc_id`.
        """
        return self._rows_with(self._grouped_sets).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(component_size, 1) AS component_size",
        )

    def deduplicated(self) -> DataFrame:
        """Keep one input row per component, choosing the minimum id (nulls last)."""
        duplicate_lookup = materialize_lookup(
            self._rows_with(self._grouped_sets)
            .where("component_size > 1")
            .groupBy(
                _row_sort_key(), (_row_sort_key() == F.col("first")).alias("is_first")
            )
            .agg(F.count("*").alias("n_rows"))
            .where("NOT is_first OR n_rows > 1")
        )
        rows = self._docs.select("doc_id", text_hash(), F.struct("*").alias("row"))
        flagged = salted_join_groups(
            rows.select(_row_sort_key(), "row"), duplicate_lookup, "identity", "left"
        )
        # Rows with the same id and text share a sort key, so break ties on the full row's JSON.
        tied_rows = flagged.where("is_first").groupBy("identity")
        representatives = tied_rows.agg(F.min_by("row", F.to_json("row")).alias("row"))
        return union_by_name(
            [flagged.where("is_first IS NULL"), representatives]
        ).select("row.*")

    def pairs(self) -> tuple[DataFrame, DataFrame]:
        """Return matching pairs of distinct sets (`set_id`, `other_set_id`) and each row's `set_id`.

        A row that cannot match has a null `set_id`. Unlike `groups`, this takes time proportional
        to the number of matching pairs.
        """
        tiles = _assign_tiles(self._members.withColumn("component", F.col("node")))
        edges = self._links(tiles, spanning=False).selectExpr(
            "least(node, other) AS set_id", "greatest(node, other) AS other_set_id"
        )
        members = self._rows_with(self._sets.select("fingerprint", "node", "n_rows"))
        return edges.distinct(), members.selectExpr("doc_id", "node AS set_id")

    def _costs(self) -> dict[int, tuple[float, float]]:
        """Estimate the subsets and inverted list entries for each power-of-two size class."""
        size_classes = self._sets.groupBy(
            F.expr("shiftleft(1L, int(log2(n_shingles)))")
        )
        costs = size_classes.agg(
            F.expr("sum(n_prefix * (n_prefix + 1D) / 2)"), F.sum("scan_cost")
        )
        return {size: (subsets, entries) for size, subsets, entries in costs.collect()}

    def _signatures(self) -> DataFrame:
        """Generate each set's signatures, with an upper bound on the overlap in `room`.

        The bound assumes the signature is the first one shared. An inverted list is only worth
        scanning if it holds a large set, so `counts` is true for large sets and for all subsets.
        """
        is_large = F.col("n_shingles") >= self.boundary
        can_match_large = F.col("n_shingles") >= math.ceil(
            self._threshold * self.boundary
        )
        sets = self._sets.withColumn("n_shared", F.size("shingles").cast("long"))
        set_cols = ["node", "n_shingles", "n_shared"]
        postings = (
            sets.where(can_match_large)
            .selectExpr(
                *set_cols,
                "posexplode(slice(shingles, 1, n_prefix)) AS (n_before, signature)",
            )
            .withColumns({"counts": is_large, "room": F.expr("n_shared - n_before")})
        )
        subsets = (
            sets.where(~is_large)
            .selectExpr(*set_cols, "slice(shingles, 1, n_prefix + 1) AS prefix")
            .selectExpr(*set_cols, "prefix", "posexplode(prefix) AS (n_before, second)")
            .selectExpr(
                *set_cols,
                "n_before",
                "second",
                "explode(slice(prefix, 1, n_before)) AS first",
            )
            .withColumn("signature", F.xxhash64("first", "second"))
            .withColumns(
                {"counts": F.lit(True), "room": F.expr("n_shared - n_before + 1")}
            )
        )
        return union_by_name([postings, subsets]).select(
            "node", "n_shingles", "signature", "room", "counts"
        )

    @cached_property
    def _members(self) -> DataFrame:
        """The sets in each `leader`'s neighbourhood, with the signatures that assigned them to it.

        A signature is pruned if its overlap bound is too low to match even the smallest set with it.
        """
        signatures = self._signatures()
        signature_stats = signatures.groupBy("signature").agg(
            F.when(F.bool_or("counts"), F.min("node")).alias("leader"),
            F.min("n_shingles").alias("smallest"),
            F.count("*").alias("n_rows"),
        )
        shared_signatures = materialize_as_parquet(
            signature_stats.where("n_rows > 1 AND leader IS NOT NULL")
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        return materialize_as_parquet(
            salted_join_groups(signatures, shared_signatures, "signature")
            .where(
                f"{denominator} * room >= {numerator} * (n_shingles + smallest - room)"
            )
            .groupBy("leader", "node", "n_shingles")
            .agg(F.collect_list("signature").alias("signatures"))
            .withColumn(
                "weight", F.col("n_shingles") + F.size("signatures") + _SET_WEIGHT
            )
        )

    def _links(self, tiles: DataFrame, spanning: bool = True) -> DataFrame:
        threshold = self._threshold
        keys = ["leader", "tile"]

        def find_edges(shard: pa.Table) -> Iterator[Columns]:
            shard = shard.combine_chunks()
            bounds = pairwise(run_offsets(*(shard[key].to_numpy() for key in keys)))
            edges = [
                find_similar_pairs(shard[start:end], threshold, spanning)
                for start, end in bounds
            ]
            yield dict(
                zip(("node", "other"), np.concatenate(edges, axis=1), strict=True)
            )

        with_shingles = tiles.join(self._sets.select("node", "shingles"), "node")
        row_bytes = F.expr("8L * (size(shingles) + size(signatures))")
        return map_groups(
            with_shingles,
            keys,
            find_edges,
            "node long, other long",
            row_bytes,
            _SHARD_BYTES,
        )

    def _components(self) -> DataFrame:
        """Map each linked, non-root `node` to its component's minimum node, returned as `other`.

        The first pass is linear: it only compares within slices, which resolves all but the
        oversized neighbourhoods. Those are sliced twice with different salts to connect
        near-duplicates across slices. The second pass completes them, skipping comparisons
        within each neighbourhood's largest component.
        """
        slice_counts = self._members.groupBy("leader").agg(
            _n_slices(F.sum("weight")).alias("n_slices"), F.count("*").alias("n_rows")
        )
        oversized = materialize_as_parquet(slice_counts.where("n_slices > 1"))
        members = salted_join_groups(self._members, oversized, "leader", "left")
        salted_slices = F.array(
            _slice("n_slices"), _slice("n_slices", salt=1) + F.col("n_slices")
        )
        tile = F.explode(
            F.when(F.isnull("n_slices"), F.lit([0])).otherwise(salted_slices)
        )
        roles = {
            "component": F.col("node"),
            "probes": F.lit(True),
            "is_listed": F.lit(True),
        }
        components = connected_components(
            self._links(members.withColumns({"tile": tile, **roles}))
        )
        if oversized.isEmpty():
            return components
        tiles = _assign_tiles(
            _with_component(members.where("n_slices > 1"), components)
        )
        return connected_components(components.unionByName(self._links(tiles)))

    @cached_property
    def _grouped_sets(self) -> DataFrame:
        """The sets in multi-row components, with the component's size and `first` row."""
        sets = self._sets.select("node", "fingerprint", "first", "n_rows")
        sets = _with_component(sets, self._components())
        component_stats = sets.groupBy("component").agg(
            F.min("first").alias("first"),
            F.sum("n_rows").alias("component_size"),
            F.count("*").alias("n_rows"),
        )
        duplicate_groups = materialize_as_parquet(
            component_stats.where("component_size > 1")
        )
        return materialize_as_parquet(
            salted_join_groups(sets.drop("first"), duplicate_groups, "component")
        )

    def _rows_with(self, sets: DataFrame) -> DataFrame:
        """Left join all rows to `sets` on `fingerprint`."""
        rows = self._rows.select("doc_id", "text_hash", "n_shingles", "fingerprint")
        joined = salted_join_groups(
            rows.where("fingerprint IS NOT NULL"), sets, "fingerprint", "left"
        )
        return union_by_name([joined, rows.where("fingerprint IS NULL")])


def choose_size_boundary(costs: Mapping[int, tuple[float, float]]) -> int:
    """Return the cheapest minimum large-set size, given subsets and list entries per size class."""

    def estimate_cost(boundary: int) -> float:
        return sum(
            SUBSET_COST * subsets if size < boundary else entries
            for size, (subsets, entries) in costs.items()
        )

    return min([*sorted(costs), 2 * max(costs, default=1)], key=estimate_cost)


def _row_sort_key() -> Column:
    """Build a sort key from the id (nulls last) and text hash. Deduplication keeps the minimum."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(F.isnull("doc_id").alias("has_no_id"), doc_id, "text_hash").alias(
        "identity"
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Collapse rows with identical sets into one `node`, identified by their minimum `row`."""
    set_cols = ("n_shingles", "shingles", "n_prefix", "scan_cost")
    by_fingerprint = rows.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    return by_fingerprint.agg(
        F.min("row").alias("node"),
        F.min(_row_sort_key()).alias("first"),
        F.count("*").alias("n_rows"),
        *(F.first(name).alias(name) for name in set_cols),
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("other", "node")).drop("other")


def _n_slices(weight: Column) -> Column:
    return F.ceil(weight / SLICE_SHINGLES)


def _slice(count: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), F.col(count))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles (slice pairs) so any two are compared unless both are in the core.

    The core of a neighbourhood is the `component` with the highest total weight.
    """
    components = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_rows")
    )
    slice_counts = components.groupBy("leader").agg(
        F.max_by("component", "weight").alias("core"),
        _n_slices(F.max("weight")).alias("n_core"),
        _n_slices(F.sum("weight") - F.max("weight")).alias("n_outer"),
        F.sum("n_rows").alias("n_rows"),
    )
    is_core = F.expr("component = core")
    own_slice = F.when(is_core, F.col("n_outer") + _slice("n_core")).otherwise(
        _slice("n_outer")
    )
    partner_slices = F.expr(
        "explode(sequence(0, n_outer + if(component = core, 0, n_core) - 1))"
    )
    return (
        salted_join_groups(
            members, materialize_as_parquet(slice_counts.where("n_outer > 0")), "leader"
        )
        .withColumn("own", own_slice)
        .withColumn("partner", partner_slices)
        .selectExpr(
            "leader",
            "least(own, partner) * (n_outer + n_core) + greatest(own, partner) AS tile",
            "node",
            "component",
            "n_shingles",
            "signatures",
            "own <= partner AS probes",
            "own >= partner AS is_listed",
        )
    )
