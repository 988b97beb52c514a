"""Settings and helpers shared by the standalone jobs and the end-to-end corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.mixing import round_robin_weights, mix_sources
from transitloom.llm.packing import sequence_costs
from transitloom.llm.quality_grades import fit_grade_model, grade_documents

JUNK, TOXIC, CLEAN = 0, 1, 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2

SEQUENCE_COSTS = sequence_costs((512, 1024, 2048, 4096, 8192))


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Combine the ``quality`` and ``toxic`` flags into a ``grade``, null if a missing flag makes it ambiguous."""
    is_prose = F.col("quality") > 0
    is_toxic = F.col("toxic") > 0
    grade = (
        F.when(~is_prose, JUNK)
        .when(is_prose & is_toxic, TOXIC)
        .when(is_prose & ~is_toxic, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def grade_corpus(
    docs: DataFrame, labels: DataFrame, train_docs: DataFrame | None = None
) -> DataFrame:
    """Fit a model and run `grade_documents`, marking documents with P(clean) >= 0.5 as kept.

    ``labels`` refers to ``train_docs`` if provided, otherwise to ``docs``.
    """
    model = fit_grade_model(
        docs if train_docs is None else train_docs, labels_to_ratings(labels)
    )
    return grade_documents(docs, model, CLEAN)


def mix_corpus(docs: DataFrame, n_words: Column) -> DataFrame:
    """Run `mix_sources` by word count, slightly favouring full documents over fragments when downsampling."""
    return mix_sources(
        docs,
        round_robin_weights(docs, SOURCE_WEIGHTS),
        n_words,
        F.log1p(n_words),
        MIX_BUDGET,
        MAX_COPIES,
    )
