"""Helpers for generating synthetic texts and for reading and writing corpus tables as plain rows."""

import functools
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import Record, Tables
from transitloom.llm.tables import SCHEMAS

# Synthetic edge cases, including null and empty text, ASCII whitespace, non-delimiting spaces and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "no break here",
    "12 34",
    "x" * 70_000,
    "日本語 🙂 é",
    "a\x00 a",
]


class Corpus(Tables):
    @functools.cache
    def sql(self, query):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(
                    name, pq.read_table(f"{self.folder}/{name}.parquet")
                )
            cursor = connection.execute(query)
            column_names = [column[0] for column in cursor.description]
            return [Record(zip(column_names, row)) for row in cursor.fetchall()]


def write_corpus(spark, folder, **rows_by_table):
    """Write all corpus tables from row tuples, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        schema = to_arrow_schema(spark.createDataFrame([], columns).schema)
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return Corpus(folder)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(words):
    lowercased = [word.encode().lower() for word in words]
    return {
        tuple(lowercased[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def meets_jaccard_threshold(left, right, threshold_percent=75):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def make_unique_words(seed, count):
    """Generate deterministic random words that are very unlikely to collide across seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(6, 12)))
        for _ in range(count)
    ]


def edit_words(words, *positions):
    return [
        f"{word}-edited" if position in positions else word
        for position, word in enumerate(words)
    ]


def make_templated_texts(count, runs, run_words, fillers=40):
    """Generate texts from fixed word sequences, each followed by a random filler from a small vocabulary."""
    rng = random.Random(11)
    template_runs = [make_unique_words(("run", n), run_words) for n in range(runs)]
    filler_words = make_unique_words("fillers", fillers)
    return [
        [word for run in template_runs for word in (*run, rng.choice(filler_words))]
        for _ in range(count)
    ]


def make_documents_df(spark, texts):
    """Create a documents DataFrame from strings or word lists, with sequential IDs starting at 0."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
