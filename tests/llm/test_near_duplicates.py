"""Tests for SuperMinHash signatures, union-find and near-duplicate grouping against brute-force references."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edit_words,
    make_templated_texts,
    make_unique_words,
    shingles_of,
    meets_jaccard_threshold,
    split_on_whitespace,
)
from tests.support import assert_rows, collect
from transitloom.llm import near_duplicates
from transitloom.llm.arrays import sizes_to_offsets, splitmix64
from transitloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from transitloom.llm.similar_sets import merge_similar_groups
from transitloom.llm.superminhash import FRACTION_BITS, shingle_sets, superminhash
from transitloom.llm.union_find import connected_components
from transitloom.llm.words import Similarity


def min_id_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def expected_groups(docs):
    shingles = {
        row.doc_id: shingles_of(split_on_whitespace(row.text)) for row in docs.collect()
    }
    edges = (
        pair
        for pair in itertools.combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[pair[0]], shingles[pair[1]])
    )
    return [
        dict(
            doc_id=doc_id,
            n_shingles=len(shingles[doc_id]),
            component_id=root,
            kept=root == doc_id,
        )
        for doc_id, root in min_id_components(shingles, edges).items()
    ]


def signature_without_early_stopping(elements, num_slots):
    signature = [num_slots << FRACTION_BITS] * num_slots
    for draws in np.stack(
        [splitmix64(elements, rank) for rank in range(num_slots)], axis=1
    ).tolist():
        permutation = list(range(num_slots))
        for rank, draw in enumerate(draws):
            swap_index = rank + (
                (draw >> FRACTION_BITS) * (num_slots - rank) >> 64 - FRACTION_BITS
            )
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]],
                (rank << FRACTION_BITS) + draw % 2**FRACTION_BITS,
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [
        splitmix64(np.arange(size, dtype=np.uint64), size)
        for size in (1, 0, 2, 30, 700)
    ]
    signatures = superminhash(
        np.concatenate(sets), sizes_to_offsets([len(elements) for elements in sets]), 32
    )
    assert signatures.tolist() == [
        signature_without_early_stopping(elements, 32) for elements in sets
    ]


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    num_trials, num_slots = 2000, 160
    elements = splitmix64(np.arange(num_trials * 80, dtype=np.uint64)).reshape(
        num_trials, 80
    )
    offsets = np.arange(num_trials + 1) * 70
    left, right = (
        superminhash(subset.reshape(-1), offsets, num_slots)
        for subset in (elements[:, :70], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.65 * 0.75 * 0.25 / num_slots


def test_shingle_sets_of_short_and_repetitive_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b c d",
        "a b c d e",
        "a " * 40,
        "É é é é é é",
    ]
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    assert np.diff(offsets).tolist() == [
        len(shingles_of(split_on_whitespace(text))) for text in texts
    ]
    assert len(set(hashes)) == len(
        set().union(*(shingles_of(split_on_whitespace(text)) for text in texts))
    )


@pytest.mark.parametrize("task_links", [50, 10_000])
@pytest.mark.usefixtures("scattered")
def test_union_find_merges_chain_and_star_graphs_across_tasks(spark, task_links):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *itertools.pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (7000, 7001),
        (7001, 7000),
    ]
    roots = min_id_components(set(itertools.chain(*edges)), edges)
    actual = connected_components(
        spark.createDataFrame(edges, "one BIGINT, other BIGINT"), task_links
    )
    assert_rows(
        actual,
        [dict(node=node, root=root) for node, root in roots.items() if node != root],
    )


@pytest.mark.parametrize("block_documents", [4, 256])
@pytest.mark.usefixtures("scattered")
def test_groups_match_brute_force(spark, monkeypatch, block_documents):
    monkeypatch.setattr(near_duplicates, "_BLOCK_DOCUMENTS", block_documents)
    rng = random.Random(2)
    base = make_unique_words("base", 120)
    long_doc = make_unique_words("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\nWORDS",
        "two words more",
        long_doc,
        edit_words(long_doc, 17),
    ]
    texts += [
        make_unique_words("edge", 104),
        make_unique_words("edge", 79),
        make_unique_words("short", 104),
        make_unique_words("short", 78),
    ]
    texts += [
        make_unique_words("chain", 400)[start : start + 100]
        for start in range(0, 300, 12)
    ]
    texts += [
        edit_words(base, *rng.sample(range(120), rng.randint(1, 5))) for _ in range(150)
    ]
    rng.shuffle(texts)
    docs = make_documents_df(spark, texts).withColumns(
        {name: F.lit("other") for name in ("kept", "component", "bucket")}
    )
    assert_rows(near_duplicate_groups(docs), expected_groups(docs))


def test_finds_pairs_at_similarity_threshold_across_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_DOCUMENTS", 2)
    rng, texts = random.Random(9), []
    for cluster_id in range(30):
        base, suffixes = make_unique_words(cluster_id, 64), [
            make_unique_words((cluster_id, n), 24) for n in range(15)
        ]
        texts += [
            base[rng.randrange(9) :] + rng.choice(suffixes)[: rng.randrange(4, 24)]
            for _ in range(25)
        ]
    docs = make_documents_df(spark, rng.sample(texts, len(texts)))
    assert_rows(near_duplicate_groups(docs), expected_groups(docs))


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 15)),
        min_size=1,
        max_size=12,
    )
)
def test_merge_similar_groups_matches_brute_force(members):
    sets, groups = zip(*members)
    edges = [
        (left[1], right[1])
        for left, right in itertools.combinations(members, 2)
        if meets_jaccard_threshold(left[0], right[0])
    ]
    roots = min_id_components(groups, edges)
    merged = merge_similar_groups(
        [np.array(sorted(elements)) for elements in sets],
        np.array(groups),
        Similarity(),
    )
    assert merged.tolist() == [roots[group] for group in groups]


@pytest.fixture
def blocks(monkeypatch):
    """Set the target block size to 64 documents and record the size of each block verified during the test."""
    sizes = []
    original_verify = near_duplicates._verify_blocks

    def verify_spy(assignments, *args):
        sizes.extend(
            row["count"]
            for row in assignments.groupBy("room", "block").count().collect()
        )
        return original_verify(assignments, *args)

    monkeypatch.setattr(near_duplicates, "_verify_blocks", verify_spy)
    monkeypatch.setattr(near_duplicates, "_BLOCK_DOCUMENTS", 64)
    return sizes


def test_variants_similar_only_to_template_avoid_all_pairs_comparison(
    spark, blocks, tree_blocks
):
    template = make_unique_words("template", 84)
    docs = make_documents_df(
        spark,
        [template + make_unique_words(("own", n), 20) for n in range(6000)]
        + [template],
    )
    assert {row.component_id for row in collect(near_duplicate_groups(docs))} == {0}
    assert max(blocks) < 3 * 64 and sum(blocks + tree_blocks) < 15 * 6000


def test_skewed_groups_are_split_and_have_linear_cost(spark, blocks, tree_blocks):
    base = make_unique_words("copied", 200)
    boilerplate = make_unique_words("boilerplate", 80)
    near_misses = [base[:165] + make_unique_words(("miss", n), 35) for n in range(40)]
    near_copies = [base + make_unique_words(("copy", n), 2) for n in range(400)]
    templated = [
        boilerplate + make_unique_words(("own", n // 2), 20) + [str(n)]
        for n in range(400)
    ]
    docs = make_documents_df(spark, near_misses + near_copies + templated)
    assert_rows(near_duplicate_groups(docs), expected_groups(docs))
    assert max(blocks) < 3 * 64 and sum(blocks + tree_blocks) < 25 * docs.count()


def test_final_pass_input_scales_linearly_with_templated_documents(spark, tree_blocks):
    set_counts = []
    for num_docs in (2000, 4000, 8000):
        near_duplicate_groups(
            make_documents_df(
                spark, make_templated_texts(num_docs, runs=20, run_words=9)
            )
        )
        set_counts.append(sum(tree_blocks) - sum(set_counts))
    assert (
        set_counts[1] < 2.3 * set_counts[0] and set_counts[2] < 2.3 * set_counts[1]
    ), set_counts


def test_templated_documents_with_few_fillers_match_brute_force(
    spark, monkeypatch, tree_blocks
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_DOCUMENTS", 4)
    docs = make_documents_df(
        spark, make_templated_texts(500, runs=10, run_words=9, fillers=4)
    )
    expected = expected_groups(docs)
    assert_rows(near_duplicate_groups(docs), expected)
    assert tree_blocks and 20 < sum(not row["kept"] for row in expected) < 480


def test_removes_duplicates_and_keeps_all_rows_with_null_ids(spark):
    rows = [
        (2, "a b", "x"),
        (2, "a b", "x"),
        (3, "A b", "y"),
        (None, "a b", "z"),
        (None, "a b", "w"),
        (4, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, kept STRING")
    assert sorted(row.kept or "" for row in collect(drop_near_duplicates(docs))) == [
        "",
        "w",
        "x",
        "z",
    ]
