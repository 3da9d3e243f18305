import random
from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowferry.llm import merkle
from rowferry.llm.jobs import DOCUMENT_FIELDS, document_proofs
from rowferry.llm.merkle import Manifest, compute_root_from_proof, proof_siblings
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_tree_levels(hashes: list[str]) -> list[list[str]]:
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append(
            [digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)]
        )
    return levels


def reference_verification(rows: list[tuple], transform=lambda row: row) -> list[tuple]:
    """Return (ID, leaf, subroot, root, sibling digest, recomputed root, verified) for each row."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            compute_leaf_hash(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        build_tree_levels([compute_leaf_hash(row) for row in group]) for group in groups
    ]
    top_tree = build_tree_levels([subtree[-1][0] for subtree in subtrees])
    results = []
    for group_index, (group, subtree) in enumerate(zip(groups, subtrees)):
        for leaf_index, row in enumerate(group):
            computed_hash = compute_leaf_hash(transform(row))
            siblings = []
            for levels, i in ((subtree, leaf_index), (top_tree, group_index)):
                for level in levels[:-1]:
                    left = level[i - i % 2 : i]
                    right = level[i + 1 : i - i % 2 + 2]
                    computed_hash = digest(*left, computed_hash, *right)
                    i = i // 2
                    siblings += left + right
            root = top_tree[-1][0]
            manifest_entry = (
                row[0],
                compute_leaf_hash(row),
                subtree[-1][0],
                root,
                digest(*siblings),
            )
            results.append((*manifest_entry, computed_hash, computed_hash == root))
    return sorted(results, key=repr)


def collect_verification(manifest: Manifest, docs) -> list[tuple]:
    proof_digest = F.sha2(F.array_join(proof_siblings(F.col("proof")), ""), 256)
    return sorted(
        collect_rows(manifest.verify(docs).withColumn("proof", proof_digest)), key=repr
    )


def test_verification_matches_reference_for_edge_case_and_tampered_rows(
    strict_spark, monkeypatch
):
    monkeypatch.setattr(merkle, "_BLOCK_LEVELS", 2)
    monkeypatch.setattr(merkle, "_MAX_BROADCAST_NODES", 30)
    rng = random.Random(0)
    group_sizes = {None: 3, "": 1, "en": 37, "de": 16, "～": 2, "\U0001f600": 1}
    rows = [
        (
            rng.randint(-50, 5000),
            rng.choice(["web", None]),
            lang,
            n or None,
            rng.choice(EDGE_CASE_TEXTS),
        )
        for lang, size in group_sizes.items()
        for n in range(size)
    ]
    rows += [(7001, "web", "de", 1, "twice")] * 2 + [
        (None, None, "en", None, t) for t in "ab"
    ]

    def tamper(row: tuple) -> tuple:
        return (*row[:4], "made up for the test") if (row[0] or 1) % 3 == 0 else row

    docs = with_conflicting_columns(strict_spark.createDataFrame(rows, SCHEMA))
    tampered_df = strict_spark.createDataFrame(map(tamper, rows), SCHEMA)
    actual = collect_verification(
        Manifest.build(docs, DOCUMENT_FIELDS), with_conflicting_columns(tampered_df)
    )
    assert actual == reference_verification(rows, tamper)
    assert {verified for *_, verified in actual} == {True, False}


def test_stored_manifest_detects_deleted_updated_and_inserted_rows(spark, out):
    def create_df(*rows: tuple):
        return spark.createDataFrame(rows, "key string, part int, body string")

    original_df = create_df(("a", 1, "x"), ("b", 1, "y"), ("c", 1, None))
    with pytest.raises(FileNotFoundError):
        Manifest.read(spark, out)
    Manifest.build(
        original_df, ["key", "body"], out, id_column="key", group_column="part"
    )
    manifest = Manifest.read(spark, out)
    modified_df = create_df(("a", 1, "x"), ("c", 1, ""), ("d", 1, "z"))

    is_valid_proof = (
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == manifest.root
    )
    result_df = manifest.verify(modified_df).select(
        "key", "verified", F.isnull("folded_root"), is_valid_proof
    )
    expected = [
        ("a", True, False, True),
        ("b", False, True, True),
        ("c", False, False, True),
    ]
    assert sorted(collect_rows(result_df)) == expected
    assert sorted(key for key, _ in collect_rows(manifest.unlisted(modified_df))) == [
        "c",
        "d",
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None)]], ids=["no row", "one row"]
)
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = Manifest.build(docs, DOCUMENT_FIELDS)
    assert manifest.root == (compute_leaf_hash(rows[0]) if rows else None)
    assert collect_verification(manifest, docs) == reference_verification(rows)


def test_document_proofs_job_verifies_every_document(spark, generated_dir):
    table = pq.read_table(
        f"{generated_dir}/documents.parquet", columns=list(DOCUMENT_FIELDS)
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    assert sorted(
        collect_rows(document_proofs(spark, generated_dir)), key=repr
    ) == reference_verification(rows)
