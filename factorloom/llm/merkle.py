"""Merkle manifest of a corpus: one overall root, one subroot per source, and an inclusion proof per document.

Trees are built level by level by grouping consecutive nodes. Proofs are computed by pointer jumping: each node stores
the sibling digests on its path to an ancestor, and each self-join appends that ancestor's path, doubling the distance
covered. Sibling leaves share all but their first proof step, so leaves take part only in the final join and their
proofs are never shuffled. Digests are lowercase hex SHA-256 strings, and parent nodes hash that hex text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.llm.corpus import stored_result
from factorloom.operators.rows import union_panels
from factorloom.operators.skew import look_up, with_running_totals
from factorloom.sources.scratch import materialize

# Columns included in a leaf digest, in hashing order.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Each proof step holds the concatenated digests of a node's left siblings and of its right siblings.
_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<left: STRING, right: STRING>>)"

# A source's tree ID is never null, and sorts by UTF-8 bytes with the null source first.
_SOURCE_TREE_ID = "coalesce('1' || source, '0')"
_TOP_TREE_ID = "'top'"


def leaf_digest(**overrides: Column) -> Column:
    """Return the digest of a row's ``LEAF_FIELDS``, substituting any columns given in ``overrides``.

    Each field is encoded as ``<byte length>:<value>``, or as a dash if null, so rows that differ in these fields
    never have the same encoding.
    """
    values = (overrides.get(name, F.col(name)).cast("string") for name in LEAF_FIELDS)
    encoded_fields = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded_fields)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if both are unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest: materialized ``leaves``, proof paths from the nodes above them (``ways``), and the ``root``."""

    leaves: DataFrame
    ways: DataFrame
    root: str | None
    fan_out: int

    @classmethod
    def of(
        cls, docs: DataFrame, fan_out: int = 16, carry: Sequence[Column | str] = ()
    ) -> "Manifest":
        """Build the manifest in a single scan of ``docs``. The ``carry`` columns are passed through to the proofs.

        Within each source, leaves are sorted by ``doc_id`` (nulls first), then by digest. Each group of ``fan_out``
        consecutive nodes is hashed into a parent, including a trailing group of one, until only the subroot remains.
        The subroots are sorted by source and combined into the root in the same way. Every row becomes a leaf,
        including duplicates, rows with nulls and texts of any length. Other columns are ignored. For empty input,
        ``root`` is None.
        """
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        hashed = docs.select(
            *alias_exprs(tree=_SOURCE_TREE_ID),
            "doc_id",
            leaf_digest().alias("digest"),
            F.struct("doc_id", "source", *carry).alias("row"),
        )
        spark = docs.sparkSession
        leaves = stored_result(
            spark, lambda: _index_nodes(materialize(hashed), "doc_id", "digest")
        )
        proof_paths = stored_result(
            spark, lambda: _pointer_jump_to_root(*_build_parent_steps(leaves, fan_out))
        )
        return cls(
            leaves, proof_paths, proof_paths.selectExpr("max(root)").first()[0], fan_out
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``carry`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level, from the leaf up. It is empty for a single-document corpus.
        """
        # If a source has only one leaf, that leaf is the subroot and has its own proof path.
        parent_id_expr = _node_id(1, f"index DIV {self.fan_out}")
        keyed_leaves = with_columns(
            self.leaves, id=f"IF(width > 1, {parent_id_expr}, {_node_id(0, 'index')})"
        )
        with_siblings = with_columns(
            keyed_leaves,
            run=f"collect_list(digest) {TimeSeriesWindow('index', ['id']).whole}",
        )
        leaf_step_expr = _proof_step_expr("run", f"int(index % {self.fan_out})")
        return with_siblings.join(self.ways, "id").selectExpr(
            "row.*",
            "digest AS leaf",
            "subroot",
            "root",
            f"IF(width > 1, {leaf_step_expr}, {_EMPTY_PROOF}) || steps AS proof",
        )


def audit_texts(docs: DataFrame, received_text_col: str) -> DataFrame:
    """Verify the text in ``received_text_col`` against the manifest built from the original rows.

    Returns the manifest's proofs with ``folded_root``, the root recomputed from the received row, and ``verified``,
    which is true if it matches the manifest's root. A modified text fails only its own proof.
    """
    received_leaf = leaf_digest(text=F.col(received_text_col)).alias("received_leaf")
    proofs = Manifest.of(docs, carry=[received_leaf]).proofs()
    recomputed = proofs.withColumn(
        "folded_root", compute_root_from_proof(F.col("received_leaf"), F.col("proof"))
    )
    return with_columns(recomputed, verified="folded_root = root")


def _node_id(level: int, index: str) -> str:
    return f"concat_ws(' ', '{level}', string({index}), tree)"


def _proof_step_expr(siblings: str, position: str) -> str:
    """Build the SQL for the proof step from the node at ``position`` in the ``siblings`` digest array to its parent."""
    left = f"slice({siblings}, 1, {position})"
    right = f"slice({siblings}, {position} + 2, size({siblings}))"
    return f"array(named_struct('left', concat_ws('', {left}), 'right', concat_ws('', {right})))"


def _index_nodes(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's ``index`` within its ``tree`` and the tree's ``width``, without moving a whole tree to one task."""
    with_counts = with_running_totals(
        with_columns(nodes, n="1"), ["tree"], order_by, ["n"]
    )
    return with_counts.selectExpr(
        *nodes.columns, "n_before AS index", "n_total AS width"
    )


def _build_levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """Build the trees bottom-up and return one DataFrame per level. Inner nodes have a ``children`` column."""
    levels = [leaves]
    max_width = leaves.selectExpr("max(width)").first()[0] or 0
    while fan_out ** (len(levels) - 1) < max_width:
        children = (
            levels[-1]
            .filter("width > 1")
            .selectExpr(
                "tree",
                f"index DIV {fan_out} AS index",
                f"(width + {fan_out - 1}) DIV {fan_out} AS width",
                "struct(index, id, digest) AS child",
            )
        )
        parents = children.groupBy("tree", "index", "width").agg(
            *alias_exprs(children="sort_array(collect_list(child))")
        )
        digest_expr = "sha2(concat_ws('', children.digest), 256)"
        levels.append(
            materialize(
                with_columns(
                    parents, id=_node_id(len(levels), "index"), digest=digest_expr
                )
            )
        )
    return levels


def _select_tree_roots(levels: Sequence[DataFrame]) -> DataFrame:
    return union_panels(
        *(level.filter("width = 1").select("tree", "id", "digest") for level in levels)
    )


def _build_parent_steps(leaves: DataFrame, fan_out: int) -> tuple[DataFrame, int]:
    """Return the subroots and inner nodes, each with the proof step to its parent, and the maximum path length.

    ``ancestor`` is the node at which ``steps`` ends. ``subroot`` and ``root`` are propagated later by pointer jumping.
    """
    source_levels = _build_levels(
        with_columns(leaves, id=_node_id(0, "index")), fan_out
    )
    subroots = with_columns(
        _select_tree_roots(source_levels), source_tree="tree", tree=_TOP_TREE_ID
    )
    top_levels = _build_levels(
        materialize(_index_nodes(subroots, "source_tree")), fan_out
    )

    def build_child_steps(parents: DataFrame, *extra_exprs: str) -> DataFrame:
        children = parents.selectExpr("*", "posexplode(children) AS (place, child)")
        step_expr = _proof_step_expr("children.digest", "place")
        return children.selectExpr(
            "child.id", "id AS ancestor", f"{step_expr} AS steps", *extra_exprs
        )

    steps = [
        build_child_steps(parents) for parents in source_levels[2:] + top_levels[2:]
    ]
    steps += [
        build_child_steps(parents, "child.digest AS subroot")
        for parents in top_levels[1:2]
    ]
    # With a single source, the root is also the subroot.
    root = _select_tree_roots(top_levels).selectExpr(
        "id",
        "string(NULL) AS ancestor",
        f"{_EMPTY_PROOF} AS steps",
        "digest AS subroot",
        "digest AS root",
    )
    return union_panels(root, *steps), len(steps)


def _pointer_jump_to_root(nodes: DataFrame, depth: int) -> DataFrame:
    """Double each node's path until it reaches the root. Nodes near the root are hot keys, so the joins are salted."""
    for _ in range(depth.bit_length()):
        nodes = materialize(nodes)
        ancestor_paths = nodes.selectExpr(
            "id AS ancestor", "struct(ancestor, steps, subroot, root) AS onward"
        )
        extended_paths = look_up(
            nodes.filter("root IS NULL"), ancestor_paths, ["ancestor"], "id"
        ).selectExpr(
            "id",
            "onward.ancestor",
            "steps || onward.steps",
            "coalesce(subroot, onward.subroot)",
            "onward.root",
        )
        nodes = nodes.filter("root IS NOT NULL").union(extended_paths)
    return nodes.drop("ancestor")
