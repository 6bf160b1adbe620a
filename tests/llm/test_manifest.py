import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm import brute_force
from tests.llm.texts import prose, table, with_conflicting_columns
from tourlake.llm.manifest import (
    MerkleLayout,
    build_manifest,
    folded,
    proof_digest,
    read_manifest,
)

DOCS_SCHEMA = "doc_id long, lang string, text string"
LAYOUT = MerkleLayout(("doc_id", "lang", "text"), part="lang")


def expected_proofs(rows: list[tuple], arity: int = 2) -> Counter:
    leaves = [
        (doc_id, lang, brute_force.leaf_digest(doc_id, lang, text))
        for doc_id, lang, text in rows
    ]
    return Counter(brute_force.merkle_manifest(leaves, arity))


def collect_proofs(manifest) -> Counter:
    return Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build partitions sized around each superblock boundary, a skewed one with half the rows, and edge cases."""
    rng = random.Random(20)
    partition_sizes = {
        "hot": 70,
        "a": 1,
        "B": 2,
        "b": 3,
        "é": 4,
        "": 5,
        None: 16,
        "\U0001f600": 17,
        "\uff5e": 9,
    }
    rows = [
        (rng.getrandbits(62), lang, prose(rng, 1))
        for lang, size in partition_sizes.items()
        for _ in range(size)
    ]
    edge_cases = [
        (None, None),
        (None, ""),
        (-1, "-"),
        (7, "a"),
        (7, "b"),
        (8, "é" * 3_000_000),
        *[(9, "the same row")] * 40,
    ]
    return rows + [(doc_id, "hot", text) for doc_id, text in edge_cases]


@pytest.fixture(scope="module")
def manifest(many_partitions, corpus):
    docs_df = with_conflicting_columns(
        table(many_partitions, corpus, DOCS_SCHEMA),
        "key",
        "part",
        "leaf",
        "position",
        "row",
        "block",
    )
    return build_manifest(docs_df, replace(LAYOUT, block_height=2))


def test_proofs_from_small_superblocks_match_single_tree(corpus, manifest):
    assert collect_proofs(manifest) == expected_proofs(corpus)


def test_proofs_match_brute_force_with_higher_arity_and_reversed_rows(spark, corpus):
    ternary_manifest = build_manifest(
        table(spark, corpus[::-1], DOCS_SCHEMA),
        replace(LAYOUT, arity=3, block_height=3),
    )
    assert collect_proofs(ternary_manifest) == expected_proofs(corpus, arity=3)


def test_root_can_be_recomputed_from_leaf_and_proof(manifest):
    for row in (
        manifest.proofs()
        .select("proof", "root", folded("leaf", "proof"), proof_digest("proof"))
        .collect()
    ):
        assert row[2:] == (
            row.root,
            brute_force.hex_digest(*(left + right for left, right in row.proof)),
        )


def test_stored_manifest_detects_modified_deleted_and_inserted_rows(
    spark, corpus, manifest, tmp_path
):
    manifest.write(str(tmp_path / "manifest"))
    stored_manifest = read_manifest(spark, str(tmp_path / "manifest"))
    (edited_id, lang, _), (moved_id, _, text), (deleted_id, _, _), *other_rows = corpus
    unchanged_rows = [row for row in other_rows if row != (7, "hot", "b")]
    modified_corpus = [
        (edited_id, lang, "edited"),
        (moved_id, "a", text),
        (7, "hot", "c"),
        (99, "hot", "added"),
        *unchanged_rows,
    ]
    results = stored_manifest.verify(
        table(spark, modified_corpus, DOCS_SCHEMA)
    ).collect()
    failures = {row.key: row for row in results if not row.verified}
    assert stored_manifest.root() == manifest.root() and len(results) == len(corpus) + 1
    assert sorted(row.key for row in results if not row.verified) == sorted(
        [edited_id, moved_id, deleted_id, 7, 99]
    )
    assert all(row.folded_root == row.root for row in results if row.verified)
    tampered_leaf = brute_force.leaf_digest(edited_id, lang, "edited")
    assert failures[edited_id].folded_root == brute_force.fold_proof(
        tampered_leaf, failures[edited_id].proof
    )
    assert failures[7].leaf == brute_force.leaf_digest(7, "hot", "b")
    assert failures[deleted_id].folded_root is None and failures[99].leaf is None


def test_verify_detects_forged_rows_with_existing_keys(spark, corpus, manifest):
    (edited_id, lang, _), *other_rows = corpus
    unchanged_id = other_rows[0][0]
    forged_rows = [
        (unchanged_id, lang, "smuggled"),
        (None, lang, "smuggled"),
        (edited_id, lang, "one"),
        (edited_id, lang, "two"),
    ]
    results = manifest.verify(
        table(spark, other_rows + forged_rows, DOCS_SCHEMA)
    ).collect()
    failures = Counter(
        (row.key, row.leaf is not None) for row in results if not row.verified
    )
    assert failures == Counter(
        [(unchanged_id, False), (None, False), (edited_id, True), (edited_id, False)]
    )


def test_differences_counts_missing_and_extra_rows(spark, corpus, manifest):
    assert manifest.differences(table(spark, corpus[::-1], DOCS_SCHEMA)).isEmpty()
    diff_df = manifest.differences(
        table(spark, [corpus[0], *corpus[:-1], (None, "a", "new")], DOCS_SCHEMA)
    ).drop("leaf")
    assert Counter(map(tuple, diff_df.collect())) == Counter(
        [(corpus[0][0], 1, 2), (9, 40, 39), (None, 0, 1)]
    )


def test_single_leaf_is_root(spark):
    single_row_manifest = build_manifest(
        table(spark, [("k", None)], "name string, text string"),
        MerkleLayout(["name", "text"], key="name"),
    )
    leaf = brute_force.hex_digest("1:k-")
    assert single_row_manifest.proofs().collect() == [
        ("k", None, 0, leaf, leaf, leaf, [])
    ]


def test_empty_manifest_has_no_root(spark):
    empty_manifest = build_manifest(table(spark, [], DOCS_SCHEMA), LAYOUT)
    assert empty_manifest.root() is None
    assert empty_manifest.verify(table(spark, [(1, "a", "b")], DOCS_SCHEMA)).select(
        "key", "verified"
    ).collect() == [(1, False)]
