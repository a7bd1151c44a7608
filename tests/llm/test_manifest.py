"""Tests for the Merkle tree manifest. All documents are synthetic, and some are deliberately tampered with."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revmart.llm.manifest import Manifest, root_from_proof
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"

_SIZES = {
    "hot": 600,
    "one": 1,
    "full": 16,
    "over": 17,
    "tall": 257,
    None: 2,
    "": 3,
    "～": 1,
    "😀": 1,
    "B": 1,
}
_SOURCES = [
    source
    for source, size in (_SIZES | {f"s{n}": 1 for n in range(6)}).items()
    for _ in range(size)
]
DOCS = [
    (7 * i % 1009 - 20, source, "aa", 6, f"Text {i}")
    for i, source in enumerate(_SOURCES)
]
DOCS += [
    (2000 + i, "odd", None, None, text)
    for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 10**6])
]
DOCS += [
    (None, "odd", "-", 0, "no id"),
    (2000, "odd", None, None, "same id"),
    *[(3000, "hot", "aa", 5, "again")] * 300,
]


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root and the inclusion proof for each input node."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(pos, fanout) for pos in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [sha256(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(docs, fanout=16):
    """Return the Merkle root and a (doc_id, leaf, subroot, proof) entry for each row."""
    by_source = defaultdict(list)
    for row in sorted(
        docs, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    ):
        by_source[row[1] is not None, (row[1] or "").encode()].append(
            (row[0], hash_leaf(row))
        )
    subtrees = [
        (entries, *reference_merkle_tree([leaf for _, leaf in entries], fanout))
        for _, entries in sorted(by_source.items())
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in subtrees], fanout
    )
    return root, [
        (*entry, subroot, (*leaf_proof, *subroot_proof))
        for (entries, subroot, leaf_proofs), subroot_proof in zip(
            subtrees, subroot_proofs
        )
        for entry, leaf_proof in zip(entries, leaf_proofs)
    ]


def assert_matches_reference_manifest(manifest, docs):
    root, entries = reference_manifest(docs, manifest.fanout)
    assert manifest.root == root
    assert Counter(
        (*row[:3], tuple(row.proof)) for row in manifest.proofs().collect()
    ) == Counter(entries)
    assert_rows(
        manifest.proofs().select(root_from_proof("leaf", "proof")),
        [(root,)] * len(docs),
    )


@pytest.fixture(scope="module")
def manifest(frame):
    return Manifest.build(with_conflicting_columns(frame(SCHEMA, DOCS)))


def test_root_and_proofs_match_reference(manifest):
    assert_matches_reference_manifest(manifest, DOCS)


@pytest.mark.usefixtures("many_tasks")
def test_matches_reference_with_different_fanout_row_order_and_partitioning(frame):
    assert_matches_reference_manifest(
        Manifest.build(frame(SCHEMA, DOCS[::-1]).repartition(7), fanout=4), DOCS
    )


def test_single_leaf_is_the_root_and_empty_corpus_has_no_root(frame):
    single_row_df = frame(SCHEMA, DOCS[:1])
    empty_df = frame(SCHEMA, [])
    assert_matches_reference_manifest(Manifest.build(single_row_df), DOCS[:1])
    empty_manifest = Manifest.build(empty_df)
    assert (
        empty_manifest.root,
        empty_manifest.proofs().collect(),
        empty_manifest.verify(empty_df).collect(),
    ) == (None, [], [])
    assert_rows(
        empty_manifest.verify(single_row_df).select("folded_root", "verified"),
        [(None, False)],
    )


def test_stored_manifest_detects_modified_moved_added_and_deleted_rows(
    spark, frame, manifest, tmp_path
):
    manifest.write(str(tmp_path / "manifest"))
    stored = Manifest.open(spark, str(tmp_path / "manifest"))
    modified, moved, deleted = DOCS[:3]
    tampered_rows = [
        (*modified[:4], "text 0"),
        (moved[0], "one", *moved[2:]),
        (9000, *deleted[1:]),
        (3000, *deleted[1:]),
    ]
    tampered_df = with_conflicting_columns(frame(SCHEMA, DOCS[3:-2] + tampered_rows))

    result_df = stored.verify(tampered_df)
    assert collect_rows(result_df.where("verified"), "doc_id", "leaf") == Counter(
        (r[0], hash_leaf(r)) for r in DOCS[3:-2]
    )
    assert_rows(
        result_df.where("NOT verified").select(
            "doc_id", "leaf", F.col("folded_root") == manifest.root
        ),
        [
            *((row[0], hash_leaf(row), False) for row in (modified, moved, DOCS[-1])),
            (9000, None, None),
        ],
    )
    assert_rows(
        stored.missing(tampered_df),
        [
            *((row[0], hash_leaf(row), 1) for row in DOCS[:3]),
            (3000, hash_leaf(DOCS[-1]), 2),
        ],
    )


def test_duplicated_rows_verify_but_are_reported_as_surplus(frame):
    docs_df = frame(
        "doc_id long, source string, leaf string",
        [(1, "a", "one"), (None, None, "two"), (None, None, "two")],
    )
    manifest = Manifest.build(docs_df, docs_df.columns)
    duplicated_df = docs_df.union(docs_df)
    assert (
        manifest.verify(duplicated_df).where("NOT verified").isEmpty()
        and manifest.missing(duplicated_df).isEmpty()
    )
    assert_rows(manifest.surplus(duplicated_df).drop("leaf"), [(1, 1), (None, 2)])
    assert manifest.surplus(docs_df).isEmpty()
