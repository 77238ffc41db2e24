"""Tests for manifests against reference Merkle trees built level by level in pure Python."""

import hashlib
from collections import defaultdict

import pytest

from ebbline.llm.jobs import corpus_manifest
from ebbline.llm.merkle import MerkleTreeConfig, build_manifest, compute_root_from_proof
from ebbline.llm.tables import read_corpus
from tests.llm.corpus import documents, make_edge_case_rows, to_sorted_tuples

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root of `nodes` and an inclusion proof for each node."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, position in zip(proofs, positions):
            group, slot = sibling_groups[position // fanout], position % fanout
            proof.append((slot, group[:slot] + group[slot + 1 :]))
        nodes, positions = [sha256(*group) for group in sibling_groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for each row. Input fields must be in `SCHEMA` order."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0], leaf_hash(row)))
    sorted_groups = [
        sorted(groups[lang])
        for lang in sorted(groups, key=lambda lang: (lang is not None, lang))
    ]
    subtrees = [
        reference_tree([leaf for *_, leaf in leaves], fanout)
        for leaves in sorted_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(leaves, proofs)
    ]


def proofs_to_tuples(proofs_df) -> list[tuple]:
    rows = proofs_df.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    return to_sorted_tuples((*row[:4], list(map(tuple, row.proof))) for row in rows)


def make_corpus(counts_by_lang: dict[str | None, int]) -> list[tuple]:
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (1000 + i * 37 % 1009, "web", lang, i, f"text {i}")
        for i, lang in enumerate(langs)
    ]


@pytest.mark.parametrize(("fanout", "block_nodes"), [(2, 256), (3, 9)])
def test_proofs_match_reference_tree_on_edge_case_rows(
    spark, as_if_huge, monkeypatch, fanout, block_nodes
):
    monkeypatch.setattr("ebbline.llm.merkle._BLOCK_NODES", block_nodes)
    rows = make_corpus(
        {
            "en": 257,
            "": 1,
            None: 2,
            "￿": 3,
            "🙂": 9,
            "Z": 16,
            **dict.fromkeys("abcde", 1),
        }
    )
    rows += [
        (doc_id, None, "odd", None, text) for doc_id, text in make_edge_case_rows()
    ]
    manifest = build_manifest(
        documents(spark, rows, SCHEMA), MerkleTreeConfig(fanout=fanout)
    )
    proofs_df = manifest.proofs()
    assert proofs_to_tuples(
        proofs_df.withColumn("root", compute_root_from_proof("leaf", "proof"))
    ) == to_sorted_tuples(reference_manifest(rows, fanout))
    assert manifest.root == reference_manifest(rows, fanout)[0][3]
    assert manifest.subroots.filter("group = 'en'").first().documents == 257


def test_single_document_root_equals_leaf_hash(spark):
    (row,) = make_corpus({"en": 1})
    assert proofs_to_tuples(
        build_manifest(documents(spark, [row], SCHEMA)).proofs()
    ) == [(row[0], *[leaf_hash(row)] * 3, [])]


def test_detects_modified_missing_and_added_documents(spark):
    rows = [
        (1, "a", "en", 1, "x"),
        (2, "a", "en", 0, ""),
        (3, "a", "de", 1, "y"),
        (4, "ab", "de", 1, "c"),
    ]
    null_id_rows = [(None, "a", "en", 1, "p"), (None, "a", "en", 1, "q")]
    manifest = build_manifest(documents(spark, rows + null_id_rows, SCHEMA))
    modified_rows = [
        rows[0],
        (2, "a", "en", 0, None),
        (4, "a", "de", 1, "bc"),
        (5, "a", "en", 1, "z"),
        *null_id_rows,
    ]
    modified_df = documents(spark, modified_rows, SCHEMA)
    actual = (
        manifest.verify(modified_df)
        .selectExpr("doc_id", "verified", "folded_root IS NULL")
        .collect()
    )
    expected = [
        (1, True, False),
        (2, False, False),
        (3, False, True),
        (4, False, False),
        *[(None, True, False)] * 2,
    ]
    assert to_sorted_tuples(actual) == expected
    assert sorted(row.doc_id for row in manifest.unlisted(modified_df).collect()) == [
        2,
        4,
        5,
    ]


def test_empty_input_returns_empty_manifest(spark):
    empty_df = documents(spark, [], SCHEMA)
    manifest = build_manifest(empty_df)
    assert manifest.root is None and manifest.verify(empty_df).collect() == []


def test_corpus_manifest_job_writes_proof_for_every_document(spark, data_sets, out):
    data_dir = data_sets / "sf0.001"
    rows = read_corpus(
        spark, data_dir, "documents", *MerkleTreeConfig().fields
    ).collect()
    assert proofs_to_tuples(
        corpus_manifest(spark, data_dir, out.path)
    ) == to_sorted_tuples(reference_manifest(rows))
