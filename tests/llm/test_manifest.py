import pytest
from pyspark.sql import functions as F

from halfstar.llm.manifest import MerkleLayout, Manifest, build_manifest
from halfstar.llm.midstates import InnerNode
from halfstar.sources.store import Store
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCUMENTS

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# The last two source names sort differently in UTF-8 and UTF-16.
DOC_COUNTS_BY_SOURCE = {
    None: 2,
    "": 1,
    "Z": 3,
    "a": 4,
    "nine": 9,
    "ten": 10,
    "hot": 100,
    "～": 1,
    "😀": 28,
}
ROWS = [
    *(
        (
            1000 * source_number - 7 * n,
            source,
            [None, "", "de"][n % 3],
            n or None,
            f"text\n{n}",
        )
        for source_number, (source, n_docs) in enumerate(
            DOC_COUNTS_BY_SOURCE.items(), 1
        )
        for n in range(n_docs)
    ),
    *((doc_id, "odd", "-", -1, text) for doc_id, text in EDGE_CASE_DOCUMENTS),
]


@pytest.fixture(scope="module")
def docs(table):
    conflicting_columns = dict.fromkeys(
        ["digest", "tree", "index", "size", "place", "count"], F.lit("x")
    )
    return lambda rows: table(rows, SCHEMA).withColumns(conflicting_columns)


@pytest.fixture(scope="module")
def manifest(spark, docs):
    return Manifest.load(
        build_manifest(docs(ROWS), MerkleLayout(tile_levels=2)).save(Store(spark))
    )


def assert_proofs_match_reference(manifest, rows):
    actual = [
        (*row[:5], list(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    expected = plain.build_manifest_rows(rows, manifest.layout.fan_out)
    assert sorted(actual, key=str) == sorted(
        ((*row[:2], *rest) for row, *rest in expected), key=str
    )


def test_saved_manifest_matches_reference_merkle_tree(manifest):
    assert_proofs_match_reference(manifest, ROWS)
    doc_counts = {**DOC_COUNTS_BY_SOURCE, "odd": len(EDGE_CASE_DOCUMENTS)}
    subroots = {
        row[1]: subroot for row, _, subroot, *_ in plain.build_manifest_rows(ROWS)
    }
    assert_same_rows(
        manifest.sources,
        [(source, doc_counts[source], subroots[source]) for source in doc_counts],
    )


@pytest.mark.parametrize(
    "layout", [MerkleLayout(), MerkleLayout(fan_out=2, tile_levels=3)]
)
def test_digests_are_independent_of_tiling_and_row_order(
    docs, nothing_is_small, layout
):
    assert_proofs_match_reference(
        build_manifest(docs(ROWS[::-1]).repartition(5), layout), ROWS
    )


def test_single_leaf_digest_is_the_root(docs):
    (audit_row,) = build_manifest(docs(ROWS[:1])).audit(docs(ROWS[:1])).collect()
    assert (
        audit_row.root == plain.leaf_digest(ROWS[0])
        and audit_row.verified
        and not audit_row.proof
    )


def test_empty_table_has_no_root(docs):
    manifest = build_manifest(docs([]))
    assert manifest.root is None and manifest.audit(docs(ROWS)).collect() == []


def test_audit_distinguishes_intact_modified_and_missing_rows(manifest, docs):
    # Deliberately corrupt rows by changing the text or source, or swapping null and empty values.
    modified = {
        ROWS[30]: (*ROWS[30][:4], "forged"),
        ROWS[1]: (*ROWS[1][:2], None, *ROWS[1][3:]),
        ROWS[5]: (ROWS[5][0], "hot", *ROWS[5][2:]),
        (None, "odd", "-", -1, None): (None, "odd", "-", -1, ""),
    }
    duplicate_row = ROWS[-4]
    added_row = (5, "new", None, None, None)
    input_rows = [modified.get(row, row) for row in ROWS[1:]] + [added_row]
    input_rows.remove(duplicate_row)

    missing, expected = [ROWS[0], duplicate_row], []
    for row, leaf, _, root, proof in plain.build_manifest_rows(ROWS):
        computed_root = plain.compute_root_from_proof(
            plain.leaf_digest(modified.get(row, row)), proof
        )
        if row in missing:
            computed_root = missing.remove(row)
        expected.append((leaf, computed_root, computed_root == root))
    audit_df = manifest.audit(docs(input_rows))
    assert_same_rows(audit_df.select("leaf", "folded_root", "verified"), expected)
    assert sum(not verified for *_, verified in expected) == 6

    expected_unlisted = [
        (row[0], plain.leaf_digest(row), 1) for row in (*modified.values(), added_row)
    ]
    assert_same_rows(manifest.unlisted(docs(input_rows)), expected_unlisted)


def test_fold_does_not_mutate_midstates():
    children = [plain.sha256(name) for name in "abc"]
    parent = InnerNode(children)
    new_digest = plain.sha256("other")
    for slot in (0, 1, 2, 1, 0):
        updated_children = [*children[:slot], new_digest, *children[slot + 1 :]]
        assert parent.fold(slot, new_digest) == plain.sha256(*updated_children)
        assert parent.fold(slot, children[slot]) == parent.digest
