"""End-to-end tests for the corpus jobs and pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_unique_words,
    split_on_whitespace,
    write_corpus,
)
from tests.llm.test_alignment import brute_force_alignment
from tests.llm.test_mixing import assert_targets_are_met
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_passages import assert_no_duplicate_windows
from tests.llm.test_whitening import assert_whitened
from tests.support import Record, assert_rows, collect
from transitloom.llm import jobs, jobs_sql
from transitloom.llm.recipe import SEQUENCE_COSTS
from transitloom.llm.tokenizer import Tokenizer, vocabulary_path

JOBS = (
    corpus_pipeline.run,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.quality_grades,
    jobs.quality_rules,
    jobs.packed_sequences,
    jobs.source_mix,
    jobs.nearest_vectors,
    jobs.web_archive,
    jobs.token_counts,
    jobs.languages,
    jobs.token_alignment,
    jobs.jaccard_groups,
    jobs.whitened_embeddings,
)


def run_all(spark, tables):
    """Run all jobs concurrently, since small jobs spend most of their time waiting."""
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job=job: collect(job(spark, tables.folder)))
            for job in JOBS
        }


@pytest.fixture(scope="module")
def on_sample(spark, corpus):
    return run_all(spark, corpus)


@pytest.fixture(scope="module", params=["sample", "odd"])
def case(request, spark, corpus, tmp_path_factory):
    """Return the sample or edge-case input tables and a result future for each job."""
    if request.param == "sample":
        return corpus, request.getfixturevalue("on_sample")
    phrase = " ".join(make_unique_words("phrase", 9))
    texts = [
        *EDGE_CASE_TEXTS,
        f"{phrase}\n \n \n{phrase}\n{phrase}\r\n{phrase.upper()} <#>",
        *["a " * 70, "b c " * 4] * 2,
    ]
    tables = write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=[
            (n, text, [None, "en"][n % 2], [None, "a", "b"][n % 3], None)
            for n, text in enumerate(texts)
        ],
        labels=[
            (0, 1, 0),
            (3, 1, 0),
            (4, None, 1),
            (5, 1, None),
            (8, 1, 0),
            (9, 0, None),
            (99, 0, 0),
        ],
        embeddings=[
            (0, [0.1, 0.2]),
            (1, None),
            (2, [0.1, None]),
            (-50, [0.1, 0.2]),
            (100, [float("nan"), 0.0]),
        ],
        pages=[
            (1, None, None),
            (2, "http://a.example", "x" * 1000),
            (3, "https://www.a.example/#top", "x" * 1000),
        ],
    )
    return tables, run_all(spark, tables)


def get_texts_by_id(tables):
    return {row.doc_id: row.text for row in tables.rows("documents")}


def retention_rate(rows, doc_ids):
    return np.mean([row.kept for row in rows if row.doc_id in doc_ids])


@pytest.mark.parametrize(
    "job, query",
    [
        pytest.param(
            jobs.near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS, id="near_duplicates"
        ),
        pytest.param(
            jobs.nearest_vectors, jobs_sql.TOP_INNER_PRODUCTS, id="nearest_vectors"
        ),
        pytest.param(jobs.web_archive, jobs_sql.CAPTURE_HISTORIES, id="web_archive"),
        pytest.param(jobs.jaccard_groups, jobs_sql.JACCARD_GROUPS, id="jaccard_groups"),
    ],
)
def test_job_matches_reference_sql(case, job, query):
    tables, results = case
    assert Counter(map(str, results[job].result())) == Counter(
        map(str, tables.sql(query))
    )


def test_text_counts_match_reference_sql(case):
    tables, results = case
    rows = results[jobs.quality_rules].result()
    assert {str(row.without("kept", "rule")) for row in rows} == set(
        map(str, tables.sql(jobs_sql.TEXT_COUNTS))
    )
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in rows)


def test_long_passages_are_deduplicated_across_documents(case):
    tables, results = case
    rows = results[jobs.repeated_passages].result()
    assert len(rows) == len(get_texts_by_id(tables))
    assert_no_duplicate_windows(get_texts_by_id(tables), rows)
    assert 0 < np.mean([row.n_spans > 0 for row in rows]) < 0.3


def test_all_documents_are_packed(case):
    tables, results = case
    lengths = [
        (doc_id, len(split_on_whitespace(text)))
        for doc_id, text in get_texts_by_id(tables).items()
    ]
    assert_valid_packing(
        results[jobs.packed_sequences].result(), lengths, SEQUENCE_COSTS
    )


def test_source_mix_meets_targets(case):
    tables, results = case
    rows = results[jobs.source_mix].result()
    assert {row.doc_id: row.size for row in rows} == {
        n: len(split_on_whitespace(text)) for n, text in get_texts_by_id(tables).items()
    }
    assert all(row.taken == row.copies * row.size for row in rows)
    assert_targets_are_met(rows)


def test_token_counts_match_tokenizer(case):
    tables, results = case
    encode = Tokenizer(vocabulary_path("byte_bpe_multi_50k.tiktoken")).encoder()
    expected = [
        (doc_id, len(encode((text or "").encode())))
        for doc_id, text in get_texts_by_id(tables).items()
    ]
    assert sorted(
        row.key("doc_id", "n_tokens") for row in results[jobs.token_counts].result()
    ) == sorted(expected)


def test_token_alignment_matches_brute_force(case):
    tables, results = case
    expected = [
        row.without("groups").plus(
            groups_sha256=row.groups and hashlib.sha256(row.groups.encode()).hexdigest()
        )
        for row in brute_force_alignment(get_texts_by_id(tables).items())
    ]
    assert (
        sorted(results[jobs.token_alignment].result(), key=lambda row: row.doc_id)
        == expected
    )


def test_whitened_embeddings_match_dense_reference(case):
    tables, results = case
    assert_whitened(
        results[jobs.whitened_embeddings].result(),
        [row.values() for row in tables.rows("embeddings")],
    )


@pytest.mark.parametrize(
    "job, chance",
    [(jobs.quality_grades, "tail_probability"), (jobs.languages, "score")],
)
def test_every_document_gets_a_probability(case, job, chance):
    tables, results = case
    assert sorted(
        row.doc_id for row in results[job].result() if 0 <= row[chance] <= 1
    ) == sorted(get_texts_by_id(tables))


def test_pipeline_packs_only_non_empty_documents(case):
    tables, results = case
    texts = get_texts_by_id(tables)
    rows = results[corpus_pipeline.run].result()
    assert rows and all(
        row.start + row.length <= len(split_on_whitespace(texts[row.doc_id]))
        for row in rows
    )


def test_language_id_is_accurate_on_held_out_documents(corpus, on_sample):
    true_langs = {row.doc_id: row.lang for row in corpus.rows("documents")}
    rows = on_sample[jobs.languages].result()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_quality_filters_generalize_to_held_out_labels(spark, corpus, tmp_path):
    train_labels = [
        tuple(row.values()) for row in corpus.rows("labels") if row.doc_id % 4
    ]
    docs = [tuple(row.values()) for row in corpus.rows("documents")]
    tables = write_corpus(spark, tmp_path, documents=docs, labels=train_labels)
    held_out = [row for row in corpus.rows("labels") if row.doc_id % 4 == 0]
    low_quality_ids = {row.doc_id for row in held_out if not row.quality}
    toxic_ids, clean_ids = (
        {row.doc_id for row in held_out if row.quality and row.toxic == flag}
        for flag in (1, 0)
    )
    graded = collect(jobs.quality_grades(spark, tables.folder))
    assert (
        retention_rate(graded, clean_ids) > 0.97
        and retention_rate(graded, low_quality_ids) < 0.1
        and retention_rate(graded, toxic_ids) < 0.6
    )
    rule_results = [
        row
        for row in collect(jobs.quality_rules(spark, tables.folder))
        if not row.base_failed
    ]
    assert (
        retention_rate(rule_results, clean_ids) > 0.97
        and retention_rate(rule_results, low_quality_ids) < 0.1
    )


def test_each_pipeline_stage_writes_expected_output(spark, corpus, tmp_path):
    corpus_pipeline.run(spark, corpus.folder, str(tmp_path))
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES]
    assert {tuple(table.column_names) for table in tables[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    filtered, _, trimmed, mixed, packed = (
        list(map(Record, table.to_pylist())) for table in tables
    )

    passed_ids = {row.doc_id for row in filtered}
    assert (
        np.mean(
            [
                (row.doc_id in passed_ids) == (row.quality and not row.toxic)
                for row in corpus.rows("labels")
            ]
        )
        > 0.98
    )
    dedup_input = write_corpus(
        spark, tmp_path / "clean", documents=[tuple(row.values()) for row in filtered]
    )
    canonical_ids = {
        row.doc_id
        for row in dedup_input.sql(jobs_sql.NEAR_DUPLICATE_GROUPS)
        if row.kept
    }
    assert canonical_ids < passed_ids
    assert_rows(tables[1], [row for row in filtered if row.doc_id in canonical_ids])
    texts = get_texts_by_id(corpus)
    assert {row.doc_id for row in trimmed} <= canonical_ids and all(
        row.n_chars == len(row.text) for row in trimmed
    )
    assert any(row.text != texts[row.doc_id] for row in trimmed)
    copies = Counter(map(str, mixed))
    assert set(copies) < set(map(str, trimmed)) and set(copies.values()) == {1, 2}
    lengths = [(row.doc_id, len(split_on_whitespace(row.text))) for row in mixed]
    assert sum(size for _, size in lengths) == pytest.approx(
        1.5 * sum(len(split_on_whitespace(row.text)) for row in trimmed), 0.02
    )
    assert_valid_packing(packed, lengths, SEQUENCE_COSTS)


@pytest.mark.parametrize(
    "job, files",
    [(jobs.token_counts, "tokens/{}/*.bin"), (jobs.web_archive, "warc/{}/*.gz")],
)
def test_rerun_exports_only_current_documents_without_duplicates(
    spark, tmp_path, job, files
):
    sizes = []
    for run, count in enumerate((6, 6, 2), 1):
        docs, pages = zip(
            *(
                ((n, "one text", None, None, None), (n, None, "<p>"))
                for n in range(count)
            )
        )
        tables = write_corpus(
            spark, tmp_path / f"tables-{run}", documents=docs, pages=pages
        )
        assert job(spark, tables.folder, str(tmp_path)).count() == count
        sizes.append(
            sum(
                path.stat().st_size
                for path in tmp_path.glob(files.format(f"run-{run:05d}"))
            )
        )
    assert sizes[0] == sizes[1] == pytest.approx(3 * sizes[2], rel=0.02) and sizes[2]


def test_empty_tables_produce_no_rows(spark, tmp_path):
    results = run_all(spark, write_corpus(spark, tmp_path))
    assert [future.result() for future in results.values()] == [[]] * len(JOBS)
