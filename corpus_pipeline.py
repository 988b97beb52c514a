"""Build packed training sequences from raw documents: filter, deduplicate documents and passages, mix and pack.

Each stage takes a session, the previous stage's output, and the input table directory. All stages but the last
return the ``documents`` schema. Every stage drops extra columns regardless of name, processes texts of any length
without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.llm.mixing import repeat_rows
from transitloom.llm.near_duplicates import drop_near_duplicates
from transitloom.llm.packing import pack_documents
from transitloom.llm.passages import remove_repeated_passages
from transitloom.llm.recipe import SEQUENCE_COSTS, grade_corpus, mix_corpus
from transitloom.llm.tables import read_table
from transitloom.llm.words import WORD_PATTERN, word_count
from transitloom.workspace import Output, staging_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier labels as junk or toxic, and those with no words.

    Null text counts as having no words. Nulls in other columns have no effect, and duplicate rows are kept or
    dropped together.
    """
    graded_df = grade_corpus(
        docs,
        read_table(spark, sf_dir, "labels"),
        read_table(spark, sf_dir, "documents"),
    )
    return graded_df.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Rows with a null ID are all kept, and null or blank text never matches another
    document.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words.

    ``n_chars`` is recomputed for modified documents. Rows with null or blank text or a null ID are unchanged.
    Duplicate rows do not count as repeats of each other and have the same passages removed.
    """
    is_unchanged = F.col("removed_words") == 0
    cleaned_df = remove_repeated_passages(docs).filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return cleaned_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero, one or two copies of each.

    A null source is treated as its own source, and null text has size 0. Duplicate rows are counted separately and
    get the same number of copies.
    """
    return repeat_rows(mix_corpus(docs, word_count("text")), "copies").select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document copy in the training sequences, measured in words.

    Null or blank text takes up no space. Duplicate rows and rows with a null ID are all packed, distinguished by
    ``copy``.
    """
    return pack_documents(docs, word_count("text"), SEQUENCE_COSTS)


STAGES = [
    ("quality_classifier", keep_clean),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each writes the table ``<output>/<stage name>``, which the next stage reads."""
    writer = Output(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        with staging_scope(spark):
            docs = writer.write(stage_name, apply_stage(spark, docs, sf_dir))
    return docs
