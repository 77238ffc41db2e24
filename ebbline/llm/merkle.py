"""Merkle manifest of a corpus: a root hash that commits to every document, and an inclusion proof for each.

Each group of documents forms a tree, and the roots of those trees form a top-level tree. Each level is
built with a pivot: conditional aggregates put a parent's children into one column per slot. Hashing the
concatenated columns gives the parent's hash, and excluding a child's column gives its siblings.

Nodes are partitioned into blocks of a few hundred, within which several levels are built without a
shuffle. Document text is never shuffled, groups of any size are distributed across the cluster, and the upper
part of a proof is shuffled once per block rather than once per document. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.frames import stored, with_exclusive_running_sum
from ebbline.operators.joins import attach, look_up

_BLOCK_NODES = 256
_EMPTY_PROOF_SQL = "cast(array() AS array<struct<slot: int, siblings: array<string>>>)"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Leaf contents and tree structure of a manifest.

    Attributes:
        fields: The columns hashed into each leaf, in order.
        group: The grouping column. Each distinct value gets its own tree.
        fanout: The number of children per node. The last node of a level may have as few as one.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fanout: int = 2

    def __post_init__(self) -> None:
        if not self.fields or not 2 <= self.fanout <= _BLOCK_NODES:
            raise ValueError(
                f"a leaf needs fields, and the fanout must lie from 2 to {_BLOCK_NODES}"
            )

    def leaf(self) -> Column:
        """Return a row's leaf hash. Fields are encoded unambiguously as `<bytes>:<text>`, or `-` if null."""
        texts = (F.col(field).cast("string") for field in self.fields)
        return _hash(
            *(
                F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                for text in texts
            )
        )


@dataclass(frozen=True)
class Manifest:
    """The Merkle manifest of a corpus. Build one with `build_manifest`.

    Attributes:
        root: The root hash to publish, or None for an empty corpus.
        subroots: One row per `group`, with its `documents` count and `subroot` hash.
    """

    shape: MerkleTreeConfig
    root: str | None
    subroots: DataFrame
    _leaves: DataFrame
    _crowns: DataFrame
    _levels: int

    def proofs(self) -> DataFrame:
        """Return each document's `doc_id`, `leaf`, `subroot`, `root` and the `proof` for `compute_root_from_proof`.

        A proof has one step per level, from the leaf up: the node's `slot` and its `siblings` from left to right.
        """
        return self._proved(self._leaves)

    def verify(self, copy_df: DataFrame) -> DataFrame:
        """Verify a copy of the corpus. Return `proofs` with the recomputed `folded_root` and a `verified` flag.

        Rows are matched by a null-safe join on `doc_id`. For duplicate ids, an unmodified row is preferred,
        then the one with the smallest hash. Documents missing from the copy have a null `folded_root`.
        """
        hashes_df = stored(copy_df.select("doc_id", self.shape.leaf().alias("found")))
        distinct_hashes_df = hashes_df.selectExpr(
            "doc_id", "found AS node", "found AS intact"
        ).distinct()
        min_hash_df = hashes_df.groupBy("doc_id").agg(F.min("found").alias("found"))
        matched_df = attach(
            attach(self._leaves, distinct_hashes_df, ["doc_id", "node"]),
            min_hash_df,
            ["doc_id"],
        )
        return (
            self._proved(matched_df, F.coalesce("intact", "found").alias("found"))
            .withColumn("folded_root", compute_root_from_proof("found", "proof"))
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("found")
        )

    def unlisted(self, copy_df: DataFrame) -> DataFrame:
        """Return the `doc_id` and `leaf` of rows in a copy that are not in the manifest (added or modified rows)."""
        hashes_df = copy_df.select("doc_id", self.shape.leaf().alias("leaf"))
        return attach(
            hashes_df,
            self._leaves.selectExpr("node AS leaf").distinct(),
            ["leaf"],
            "left_anti",
        )

    def _proved(self, leaves_df: DataFrame, *extra_columns: Column) -> DataFrame:
        entry = F.struct("doc_id", F.col("node").alias("leaf"), *extra_columns)
        blocks_df = _build_subtrees(leaves_df, entry, self.shape.fanout, self._levels)
        return _expand_proofs(blocks_df, self._crowns).withColumn(
            "root", F.lit(self.root).cast("string")
        )


def build_manifest(
    documents_df: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> Manifest:
    """Hash each row into a leaf and build the Merkle trees over the leaves.

    Leaves are sorted by `doc_id` (nulls first), then by hash; duplicate rows each get a leaf. Groups are sorted
    bytewise, nulls first. A single leaf is its group's subroot, and a single subroot is the root. Null and
    empty fields hash differently, other columns are ignored, and empty input produces an empty manifest.
    """
    tree_key = F.struct(F.col(config.group).alias("group")).alias("tree")
    leaves_df, max_width = _with_node_positions(
        stored(documents_df.select(tree_key, "doc_id", config.leaf().alias("node"))),
        "doc_id",
        "node",
    )
    block_proofs_df = _crowns(leaves_df, config.fanout, max_width)

    subroots_df = block_proofs_df.filter("block.number = 0").selectExpr(
        "block.tree AS member", "subroot AS node", "0 AS tree"
    )
    subroots_df, n_groups = _with_node_positions(subroots_df, "member")
    top_blocks_df = _build_subtrees(
        subroots_df, F.struct("member"), config.fanout, _levels(config.fanout, n_groups)
    )
    group_proofs_df = stored(
        _expand_proofs(
            top_blocks_df, _crowns(subroots_df, config.fanout, n_groups)
        ).toDF("member", "root", "last_steps")
    )

    block_proofs_df = look_up(
        block_proofs_df.withColumn("member", F.col("block.tree")),
        group_proofs_df,
        ["member"],
    )
    group_sizes_df = leaves_df.filter("position = 0").selectExpr(
        "tree AS member", "width AS documents"
    )
    return Manifest(
        config,
        group_proofs_df.agg(F.first("root")).first()[0],
        subroots_df.join(group_sizes_df, "member").selectExpr(
            "member.group", "documents", "node AS subroot"
        ),
        leaves_df,
        block_proofs_df.selectExpr(
            "block", "subroot", "concat(proof, last_steps) AS proof"
        ),
        _levels(config.fanout, max_width),
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root hash from a leaf and its inclusion proof. Return null for a null leaf."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.when(
            node.isNotNull(), _hash(F.array_insert(step.siblings, step.slot + 1, node))
        )

    return F.aggregate(proof, leaf, hash_parent)


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def _with_node_positions(nodes_df: DataFrame, *order_by: str) -> tuple[DataFrame, int]:
    """Add each node's `position` in its `tree` and that tree's `width`. Also return the maximum width."""
    # The unique id breaks ties so duplicates don't skew a partition. Nodes are materialized, so it is stable on retry.
    salted_df = nodes_df.withColumn("copy", F.monotonically_increasing_id())
    ranked_df = stored(
        with_exclusive_running_sum(
            salted_df, "rank", F.lit(1), "tree", *order_by, "copy"
        ).drop("copy")
    )
    tree_stats_df = stored(
        ranked_df.groupBy("tree").agg(
            F.min("rank").alias("first_rank"), F.count("*").alias("width")
        )
    )
    indexed_df = look_up(ranked_df, tree_stats_df, ["tree"]).selectExpr(
        *nodes_df.columns, "rank - first_rank AS position", "width"
    )
    return indexed_df, tree_stats_df.agg(F.max("width")).first()[0] or 0


def _levels(fanout: int, max_width: int) -> int:
    """Return the number of levels per block: enough to cover the widest tree, capped by the block size."""
    n_levels = 0
    while fanout**n_levels < max_width and fanout ** (n_levels + 1) <= _BLOCK_NODES:
        n_levels += 1
    return n_levels


def _crowns(nodes_df: DataFrame, fanout: int, max_width: int) -> DataFrame:
    """For each `block`, compute the `proof` from the block's root to its tree's `subroot`."""
    n_levels = _levels(fanout, max_width)
    block_size = fanout**n_levels
    roots_df = stored(
        _build_subtrees(nodes_df, F.struct("position"), fanout, n_levels).select(
            "block", "width", "node"
        )
    )
    if max_width <= block_size:
        return roots_df.selectExpr(
            "block", "node AS subroot", f"{_EMPTY_PROOF_SQL} AS proof"
        )
    roots_df = roots_df.selectExpr(
        "block.tree",
        "block.number AS position",
        f"(width - 1) DIV {block_size} + 1 AS width",
        "node",
    )
    max_width = (max_width - 1) // block_size + 1
    entry = F.struct(F.struct("tree", F.col("position").alias("number")).alias("block"))
    return stored(
        _expand_proofs(
            _build_subtrees(roots_df, entry, fanout, _levels(fanout, max_width)),
            _crowns(roots_df, fanout, max_width),
        )
    )


def _build_subtrees(
    nodes_df: DataFrame, entry: Column, fanout: int, n_levels: int
) -> DataFrame:
    """Return one row per `block`, with its root in `node` and each `entry` with its in-block proof in `below`."""
    level_df = nodes_df.select(
        F.struct("tree", F.expr(f"position DIV {fanout**n_levels} AS number")).alias(
            "block"
        ),
        "width",
        "position",
        "node",
        F.array(
            F.struct(entry.alias("entry"), F.expr(_EMPTY_PROOF_SQL).alias("proof"))
        ).alias("below"),
    ).repartition("block")
    for level in range(n_levels):
        level_df = _build_parent_level(
            level_df, fanout, is_root=F.col("width") <= fanout**level
        )
    return level_df


def _build_parent_level(
    children_df: DataFrame, fanout: int, is_root: Column
) -> DataFrame:
    """Pivot children by slot to build their parents. A node that is already a tree root passes through unchanged."""
    slots = range(fanout)
    pivoted_df = children_df.groupBy(
        "block", "width", F.expr(f"position DIV {fanout} AS position")
    ).agg(
        *(
            F.expr(
                f"first(if(position % {fanout} = {slot}, {name}, NULL), true) AS {name}_{slot}"
            )
            for name in ("node", "below")
            for slot in slots
        )
    )

    def extend_proofs(slot: int) -> Column:
        siblings = F.array_compact(
            F.array(*(f"node_{other}" for other in slots if other != slot))
        )
        step = F.array(F.struct(F.lit(slot).alias("slot"), siblings.alias("siblings")))
        extended = F.transform(
            f"below_{slot}",
            lambda entry: entry.withField("proof", F.concat(entry.proof, step)),
        )
        return F.coalesce(extended, F.array())

    return pivoted_df.select(
        "block",
        "width",
        "position",
        F.when(is_root, F.col("node_0"))
        .otherwise(_hash(*(F.col(f"node_{slot}") for slot in slots)))
        .alias("node"),
        F.when(is_root, F.col("below_0"))
        .otherwise(F.concat(*map(extend_proofs, slots)))
        .alias("below"),
    )


def _expand_proofs(blocks_df: DataFrame, block_proofs_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per entry, with the entry's fields, its tree's `subroot` and its full `proof`."""
    joined_df = blocks_df.join(
        block_proofs_df.withColumnRenamed("proof", "crown").hint("merge"), "block"
    )
    entries_df = joined_df.select("subroot", "crown", F.inline("below"))
    return entries_df.selectExpr("entry.*", "subroot", "concat(proof, crown) AS proof")
