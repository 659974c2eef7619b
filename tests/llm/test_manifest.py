"""Tests for the manifest against in-memory reference Merkle trees."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from strainloom.llm.manifest import Manifest, build_manifest
from strainloom.llm.queries import verify_manifest_proofs
from tests.comparison import (
    session_with_settings,
    sort_rows,
    physical_plan,
    collect_sorted,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_merkle_root_and_proof(
    nodes: list[str], index: int, fanout: int
) -> tuple[str, list[tuple[str, str]]]:
    """Return the Merkle root and the inclusion proof (sibling hashes per level) for the node at `index`."""
    proof = []
    while len(nodes) > 1:
        group_start = index - index % fanout
        proof.append(
            (
                "".join(nodes[group_start:index]),
                "".join(nodes[index + 1 : group_start + fanout]),
            )
        )
        nodes, index = [
            sha256(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ], index // fanout
    return nodes[0], proof


def brute_force_manifest(rows: list[tuple], fanout: int) -> list[tuple]:
    """Return each row with its leaf hash, source subroot, root and inclusion proof."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    leaves = [list(map(leaf_of, group)) for group in source_groups]
    subroots = [
        compute_merkle_root_and_proof(source_leaves, 0, fanout)[0]
        for source_leaves in leaves
    ]
    results = []
    for source_index, group in enumerate(source_groups):
        root, subroot_proof = compute_merkle_root_and_proof(
            subroots, source_index, fanout
        )
        for row_index, row in enumerate(group):
            _, leaf_proof = compute_merkle_root_and_proof(
                leaves[source_index], row_index, fanout
            )
            results.append(
                (
                    row,
                    leaves[source_index][row_index],
                    subroots[source_index],
                    root,
                    leaf_proof + subroot_proof,
                )
            )
    return results


def make_skewed_source_rows() -> list[tuple]:
    sizes = {
        None: 2,
        "": 1,
        "hot": 257,
        "full": 16,
        "over": 17,
        "é": 3,
        "\uffff": 1,
        "😀": 2,
        "Z": 9,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)] + [
        f"lone {n}" for n in range(24)
    ]
    doc_ids = random.Random(1).sample(range(-1000, 1000), len(sources))
    return [
        (doc_id, source, "en", 5, generate_text(doc_id, 3).title())
        for doc_id, source in zip(doc_ids, sources)
    ]


@pytest.mark.parametrize("fanout", [3, 16])
def test_proofs_match_reference_across_partitions(spark, fanout):
    spark = session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    rows = make_skewed_source_rows()
    proofs_df = build_manifest(
        make_documents_df(spark, rows, DOCUMENT_SCHEMA), fanout=fanout
    ).prove()
    expected = sort_rows(
        (row[0], *digests) for row, *digests in brute_force_manifest(rows, fanout)
    )
    assert (
        collect_sorted(proofs_df.select("doc_id", "leaf", "subroot", "root", "proof"))
        == expected
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition",
        physical_plan(proofs_df),
    )


@pytest.mark.parametrize("count", [0, 1, 20])
def test_only_unmodified_texts_pass_verification_including_edge_cases(spark, count):
    rows = [
        (doc_id, "a" if i % 4 else None, None, i // 2 or None, text)
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    rows = [(1, "-", "-", -1, "Ba ba"), (2, "b", "", 0, "1:-"), *rows][:count]
    expected = []
    for row, leaf, subroot, root, proof in brute_force_manifest(rows, 16):
        computed_hash = leaf_of((*row[:4], row[4] and row[4].replace("ba", "BA")))
        for left, right in proof:
            computed_hash = sha256(left, computed_hash, right)
        proof_hash = sha256(*(left + right for left, right in proof))
        expected.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                proof_hash,
                computed_hash,
                "ba" not in (row[4] or ""),
            )
        )
    docs_df = make_documents_df(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "received", F.replace("text", F.lit("ba"), F.lit("BA"))
    )
    assert collect_sorted(verify_manifest_proofs(docs_df, "received")) == sort_rows(
        expected
    )


def test_saved_manifest_verifies_single_row_and_audits_modified_copy(spark, tmp_path):
    rows = [(doc_id, f"s{doc_id % 2}", "en", 1, str(doc_id)) for doc_id in range(40)]
    manifest_path = str(tmp_path / "manifest")
    build_manifest(make_documents_df(spark, rows, DOCUMENT_SCHEMA), manifest_path)
    manifest = Manifest(spark, manifest_path)
    assert manifest.root == brute_force_manifest(rows, 16)[0][3]
    verified_df = manifest.verify(manifest.leaves().where("doc_id = 7"), "leaf")
    assert collect_sorted(verified_df.select("doc_id", "source", "verified")) == [
        (7, "s1", True)
    ]
    modified_rows = [
        *rows[2:],
        (1, "s1", None, 1, "1"),
        rows[5],
        (None, "s0", "en", 1, "new"),
    ]
    expected = [(None, "added"), (0, "missing"), (1, "altered"), (5, "added")]
    assert (
        collect_sorted(
            manifest.audit(make_documents_df(spark, modified_rows, DOCUMENT_SCHEMA))
        )
        == expected
    )


def test_manifest_diff_compares_only_changed_subtrees(spark):
    rows = [
        (doc_id, [None, "a", "b"][doc_id % 3], "en", 1, str(doc_id))
        for doc_id in range(300)
    ]
    modified_rows = [
        (*row[:4], "edited") if row[0] == 30 else row for row in rows[:-1]
    ] + [(None, "new", None, None, None)]
    original, modified, empty = (
        build_manifest(make_documents_df(spark, data, DOCUMENT_SCHEMA))
        for data in (rows, modified_rows, [])
    )
    assert collect_sorted(original.compare(modified)) == [
        (None, "added"),
        (30, "altered"),
        (299, "missing"),
    ]
    assert [leaves_df.count() for leaves_df in original.differing_leaves(modified)] == [
        16 + 4,
        16 + 3 + 1,
    ]
    assert original.compare(original).isEmpty() and collect_sorted(
        original.compare(empty)
    ) == [(doc_id, "missing") for doc_id in range(300)]
