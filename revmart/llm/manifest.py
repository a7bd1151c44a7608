"""A Merkle manifest of a corpus: one root that commits to every row, and a short inclusion proof per row.

Each source has a tree over its rows, and a top-level tree combines their subroots. All digests are SHA-256 in
lower-case hexadecimal, and a parent is the digest of its children's concatenated digests.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.llm.ordering import with_prefix_sums
from revmart.operators.frames import aggregate, materialize
from revmart.operators.skew import skew_join
from revmart.sources.files import Folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16

_MANIFEST_FILE = "manifest.json"
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"
# An only child of a level's first node is its tree's root. It is carried up unchanged until taller trees are complete.
_IS_ROOT = "node.position = 0 AND slot_1 IS NULL"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the row digest. Each field is cast to string and encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [F.col(field).cast("string") for field in fields]
    encoded = (
        F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root by hashing ``leaf`` with the siblings at each step of ``proof``."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A verifiable record of a corpus's contents at build time.

    A proof has one step per level from the leaf up to the root: the siblings ``before`` and ``after`` the node.

    Attributes:
        root: The digest that commits to all rows; None for an empty corpus.
        leaves: One row per input row: doc_id, the ``leaf`` digest, and ``node`` (source and position within it).
        runs: One row per leaf parent ``node``: its leaves (one column per slot), the subroot, and the node's proof.
            Sibling leaves share that proof, so full per-leaf proofs are never stored or shuffled.
    """

    root: str | None
    fields: Sequence[str]
    fanout: int
    leaves: DataFrame
    runs: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = FANOUT
    ) -> Manifest:
        """Build a manifest for ``docs``, which must have ``doc_id``, ``source`` and the columns in ``fields``.

        Each source's leaves are sorted by id (nulls first), then by digest. Until one node remains, each group of
        ``fanout`` consecutive nodes gets a parent, as does a final partial group, even of one node. Subroots are
        sorted bytewise by source, nulls first. A single leaf is its own subroot, and a single subroot is the root.

        Every row becomes a leaf, including duplicates, and texts are hashed in full. Other columns are ignored.
        Texts are read once and never shuffled. Positions come from a range-partitioned running count, and no group
        exceeds ``fanout`` rows, so neither a large source nor a large number of sources overloads a single task.
        """
        if fanout < 2:
            raise ValueError("A tree needs a fanout of at least 2")
        leaves = _index_leaves(
            docs.select("source", "doc_id", leaf_digest(fields).alias("digest")),
            "doc_id",
        )
        levels = _build_tree_levels(leaves, fanout)
        subroots = levels[-1].selectExpr(
            "'' AS source", "node.source AS origin", "digest"
        )
        subroots = _index_leaves(subroots, "origin")
        top_levels = _build_tree_levels(subroots, fanout)

        top_proofs = _propagate_proofs(
            top_levels,
            top_levels[-1].selectExpr("node", f"{_EMPTY_PROOF} AS proof"),
            fanout,
        )
        subroot_proofs = subroots.join(top_proofs, "node").selectExpr(
            "struct(origin AS source, 0L AS position) AS node",
            "digest AS subroot",
            "proof",
        )
        runs = (
            levels[0]
            .drop("digest")
            .join(_propagate_proofs(levels[1:], subroot_proofs, fanout), "node")
        )
        root = top_levels[-1].select("digest").first()
        return cls(
            root and root.digest,
            fields,
            fanout,
            leaves.withColumnRenamed("digest", "leaf"),
            runs,
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest that ``write`` saved to ``folder``."""
        metadata = json.loads(Folder(spark, folder).read_text(_MANIFEST_FILE))
        return cls(
            **metadata,
            **{
                table: spark.read.parquet(f"{folder}/{table}")
                for table in ("leaves", "runs")
            },
        )

    def write(self, folder: str) -> None:
        """Save the manifest to a new ``folder``. The root is written last, so a partial write cannot be opened."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.runs.write.parquet(f"{folder}/runs")
        metadata = {
            "root": self.root,
            "fields": list(self.fields),
            "fanout": self.fanout,
        }
        Folder(self.leaves.sparkSession, folder).create_text(
            _MANIFEST_FILE, json.dumps(metadata)
        )

    def proofs(self) -> DataFrame:
        """Return one row per leaf: doc_id, leaf, subroot and proof."""
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs`` by recomputing the root from its digest and the proof in the manifest.

        A row is matched to the first leaf equal to its digest. A modified row falls back to the first leaf with its
        id, and so yields a different root. A row with an unknown id has no leaf, proof or folded_root.

        Returns:
            Per row: doc_id, the manifest's leaf, subroot and proof, folded_root, and verified.
        """
        doc_digests = docs.select(
            F.struct("doc_id").alias("id"), leaf_digest(self.fields).alias("digest")
        )
        by_digest = aggregate(
            self.leaves, ["leaf AS digest"], same="min(struct(node, leaf))"
        )
        by_id = aggregate(
            self.leaves, ["struct(doc_id) AS id"], namesake="min(struct(node, leaf))"
        )
        matched = skew_join(skew_join(doc_digests, by_digest, "digest"), by_id, "id")
        matched = matched.selectExpr(
            "id.doc_id", "digest", "coalesce(same, namesake) AS entry"
        )
        with_proofs = self._with_proofs(matched.select("doc_id", "digest", "entry.*"))
        with_roots = with_proofs.withColumn(
            "folded_root", root_from_proof("digest", "proof")
        ).drop("digest")
        return with_roots.withColumn(
            "verified", (with_roots.folded_root == F.lit(self.root)).eqNullSafe(True)
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return leaves with fewer rows in ``docs`` than in the manifest: doc_id, leaf and ``rows`` (the shortfall)."""
        return _excess(self.leaves, docs.withColumn("leaf", leaf_digest(self.fields)))

    def surplus(self, docs: DataFrame) -> DataFrame:
        """Return leaves with more rows in ``docs`` than in the manifest, in the same schema as ``missing``.

        This is the only check that detects duplicated rows, since each copy passes ``verify``.
        """
        return _excess(docs.withColumn("leaf", leaf_digest(self.fields)), self.leaves)

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        passthrough_columns = [column for column in leaves.columns if column != "node"]
        with_siblings = skew_join(
            _assign_parent_slots(leaves, self.fanout), self.runs, "node"
        )
        return with_siblings.selectExpr(
            *passthrough_columns, "subroot", f"{_child_proof_sql(self.fanout)} AS proof"
        )


def _excess(left: DataFrame, right: DataFrame) -> DataFrame:
    signed_counts = left.selectExpr("doc_id", "leaf", "1 AS rows").union(
        right.selectExpr("doc_id", "leaf", "-1 AS rows")
    )
    return aggregate(signed_counts, ["doc_id", "leaf"], rows="sum(rows)").where(
        "rows > 0"
    )


def _index_leaves(df: DataFrame, sort_column: str) -> DataFrame:
    """Assign each (source, ``sort_column``, digest) row a leaf position in its source's tree."""
    # A unique tiebreaker lets range partition boundaries fall between identical rows.
    with_ids = materialize(df.withColumn("number", F.monotonically_increasing_id()))
    indexed = with_prefix_sums(
        with_ids, [sort_column, "digest", "number"], ["source"], position=F.lit(1)
    )
    return materialize(
        indexed.select(
            sort_column, "digest", F.struct("source", "position").alias("node")
        )
    )


def _assign_parent_slots(nodes: DataFrame, fanout: int) -> DataFrame:
    """Re-key each node by its parent and add its child index as ``slot``."""
    parent = f"struct(node.source AS source, node.position div {fanout} AS position)"
    return nodes.selectExpr(
        "* EXCEPT (node)", f"{parent} AS node", f"int(node.position % {fanout}) AS slot"
    )


def _slots(fanout: int) -> list[str]:
    return [f"slot_{slot}" for slot in range(fanout)]


def _build_tree_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Build the levels above the leaves, lowest first, with each node's children pivoted into one column per slot."""
    (last_position,) = leaves.agg(F.max("node.position")).first()
    pivot = {
        name: f"max(digest) FILTER (WHERE slot = {slot})"
        for slot, name in enumerate(_slots(fanout))
    }
    digest = f"IF({_IS_ROOT}, slot_0, sha2(concat_ws('', {', '.join(pivot)}), 256)) AS digest"
    levels = []
    while not levels or fanout ** len(levels) <= (last_position or 0):
        children = _assign_parent_slots(
            (levels[-1] if levels else leaves).select("node", "digest"), fanout
        )
        levels.append(
            materialize(aggregate(children, ["node"], **pivot).selectExpr("*", digest))
        )
    return levels


def _propagate_proofs(
    levels: Sequence[DataFrame], proofs: DataFrame, fanout: int
) -> DataFrame:
    """Propagate ``proofs`` from the nodes of the highest of ``levels`` down to the children of the lowest."""
    passthrough_columns = [
        column for column in proofs.columns if column not in ("node", "proof")
    ]
    for level in reversed(levels):
        explode_children = f"posexplode(array_compact(array({', '.join(_slots(fanout))}))) AS (slot, child)"
        proofs = (
            level.join(proofs, "node")
            .selectExpr("*", explode_children)
            .selectExpr(
                f"struct(node.source AS source, node.position * {fanout} + slot AS position) AS node",
                *passthrough_columns,
                f"{_child_proof_sql(fanout)} AS proof",
            )
        )
    return proofs


def _child_proof_sql(fanout: int) -> str:
    """Return SQL for the proof of the child in ``slot``: its sibling digests, followed by its parent's ``proof``."""
    before, after = (
        ", ".join(
            f"IF({slot} {op} slot, {name}, NULL)"
            for slot, name in enumerate(_slots(fanout))
        )
        for op in "<>"
    )
    step = f"struct(concat_ws('', {before}) AS before, concat_ws('', {after}) AS after)"
    return f"IF({_IS_ROOT}, proof, concat(array({step}), proof))"
