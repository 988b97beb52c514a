"""Document quality classifier using ordinal regression on hashed text features.

All grades share one weight per feature, and increasing thresholds divide the resulting score into grades. A single
score therefore determines the full grade distribution, including its mean and the probability of reaching a target.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.arrays import (
    sizes_to_offsets,
    map_chunks,
    changes,
    list_array,
    splitmix64,
    sizes_to_group_ids,
    struct_array,
    text_bytes,
)
from transitloom.llm.cumulative_link import SparseRows, fit_cumulative_link, logistic
from transitloom.llm.sampling import labelled_sample
from transitloom.llm.words import (
    find_run_bounds,
    is_whitespace,
    is_ascii_upper,
    lower_ascii,
    span_hashes,
)
from transitloom.workspace import stage, staging_scope

_FEATURE_BITS = 18
_STEM_BYTES = (4, 5, 6)

# The training sample is collected and stored in blocks of roughly this many non-zero features.
_BLOCK_ENTRIES = 2**20

# Smoothing term added to each text's token count, so that a single word cannot dominate a very short text.
_PADDING_TOKENS = 40

# Prior standard deviation of a weight, per unit of log ratio between its feature's frequencies across grades.
_PRIOR_STDDEV = 20.0


@dataclass(frozen=True)
class GradeModel:
    """Fitted model: the training grades in ascending order, the thresholds between them, and the feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str, target_grade: float) -> Column:
        """Return a struct of ``expected_grade`` and ``tail_probability``, which is P(grade >= ``target_grade``).

        Texts without words get a null expected grade and probability 0. A model trained on no ratings always
        returns a null expected grade, with probability 1 for any text that has words.
        """

        def predict_chunk(texts: pa.Array) -> pa.Array:
            features = hashed_features(texts)
            is_blank = np.diff(features.bounds) == 0
            if not len(self.grades):
                return struct_array(
                    expected_grade=pa.nulls(len(texts), pa.float64()),
                    tail_probability=1.0 - is_blank,
                )
            cutpoints = np.array([-np.inf, *self.thresholds, np.inf])
            tail_probs = logistic(features.times(self.weights)[:, None] - cutpoints)
            return struct_array(
                expected_grade=pa.array(
                    -np.diff(tail_probs) @ self.grades, mask=is_blank
                ),
                tail_probability=np.where(
                    is_blank,
                    0.0,
                    tail_probs[:, np.searchsorted(self.grades, target_grade)],
                ),
            )

        @F.arrow_udf("expected_grade DOUBLE, tail_probability DOUBLE")
        def predict_grade(texts: pa.Array) -> pa.Array:
            return map_chunks(texts, predict_chunk)

        return predict_grade(text)


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 10_000,
    max_entries: int = 10_000_000,
    iterations: int = 60,
) -> GradeModel:
    """Fit a model on the ``text`` of ``docs`` and the numeric ``grade`` of ``ratings``, joined on ``doc_id``.

    Training uses a `labelled_sample` of at most ``max_rows`` documents, or fewer if their full texts exceed
    ``max_entries`` non-zero features in total. Texts without words are excluded.
    """

    @F.arrow_udf("ARRAY<STRUCT<column: INT, value: FLOAT>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        def extract_chunk(chunk: pa.Array) -> pa.Array:
            features = hashed_features(chunk)
            return list_array(
                struct_array(column=features.columns, value=features.values),
                features.bounds,
            )

        return map_chunks(texts, extract_chunk)

    with staging_scope(docs.sparkSession):
        sample = labelled_sample(docs, ratings, "grade", max_rows)
        sample = stage(
            sample.select("draw", "label", extract_features("text").alias("features"))
        )
        sample = sample.filter(F.size("features") > 0)
        sizes = (
            sample.select("draw", F.size("features").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        cum_sizes = np.cumsum(sizes["size"].to_numpy())
        sample_keys, cum_sizes = (
            sizes["draw"].to_numpy()[cum_sizes <= max_entries],
            cum_sizes[cum_sizes <= max_entries],
        )
        blocks = np.split(
            sample_keys, np.flatnonzero(changes(cum_sizes // _BLOCK_ENTRIES))
        )[1:]
        train_data = [
            _collect_training_data(
                sample.filter(F.col("draw").between(int(block[0]), int(block[-1])))
            )
            for block in blocks
        ]
    return _fit(train_data, iterations)


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    target_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score the ``text`` of each row, adding the two `GradeModel.predict` fields and a ``kept`` flag.

    ``kept`` is true if the probability of reaching ``target_grade`` is at least ``min_probability`` (inclusive).
    Null or blank texts are not kept. Texts are never truncated, and duplicate rows get identical results. Existing
    columns are preserved unless they share a name with an output column. Empty input produces empty output.
    """
    prediction = model.predict("text", target_grade)
    return docs.withColumns(
        {
            "expected_grade": prediction["expected_grade"],
            "tail_probability": prediction["tail_probability"],
            "kept": prediction["tail_probability"] >= min_probability,
        }
    )


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return each text's hashed features, weighted by the square root of their smoothed term frequency.

    A token is a run of punctuation or a run of other characters within a word. Its features are its lowercased
    form, its prefix stems, and its shape: its length, whether it ends in uppercase, and whether it repeats.
    """
    data, offsets = text_bytes(texts)
    char_classes = (~is_whitespace(np.arange(256))).astype(np.uint8)
    char_classes[list(string.punctuation.encode())] = 2
    starts, stops = find_run_bounds(char_classes[data], offsets)
    token_counts = np.diff(np.searchsorted(starts, offsets))
    rows = sizes_to_group_ids(token_counts)
    sizes = stops - starts
    lowercased = lower_ascii(data)

    token_hashes = span_hashes(lowercased, starts, stops)
    is_repeat = ~(changes(token_hashes) | changes(rows))
    shapes = np.where(
        is_repeat,
        0,
        np.where(
            is_ascii_upper(data[stops - 1]) & (sizes > 1), 1, 2 + np.minimum(sizes, 20)
        ),
    )
    feature_sets = [(rows, token_hashes), (rows, splitmix64(shapes.astype(np.uint64)))]
    for stem_len in _STEM_BYTES:
        longer = np.flatnonzero(sizes > stem_len)
        feature_sets.append(
            (
                rows[longer],
                splitmix64(
                    span_hashes(lowercased, starts[longer], starts[longer] + stem_len)
                ),
            )
        )

    keys = [
        (row << _FEATURE_BITS) | (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
        for row, hashes in feature_sets
    ]
    keys = np.sort(np.concatenate(keys))
    group_starts = np.flatnonzero(changes(keys))
    feature_rows, columns = np.divmod(keys[group_starts], 2**_FEATURE_BITS)
    frequencies = np.diff(group_starts, append=len(keys)) / (
        token_counts[feature_rows] + _PADDING_TOKENS
    )
    bounds = np.searchsorted(feature_rows, np.arange(len(texts) + 1))
    return SparseRows(
        columns.astype(np.int32), np.sqrt(frequencies, dtype=np.float32), bounds
    )


def _collect_training_data(sample: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect features and grades, sorted by ``draw`` so that the fit does not depend on partitioning."""
    table = sample.toArrow().sort_by("draw")
    feature_lists = table["features"].combine_chunks()
    columns, values = (
        field.to_numpy().copy() for field in feature_lists.flatten().flatten()
    )
    bounds = sizes_to_offsets(feature_lists.value_lengths().to_numpy())
    return SparseRows(columns, values, bounds), table["label"].to_numpy().astype(float)


def _fit(
    train_data: list[tuple[SparseRows, np.ndarray]], iterations: int
) -> GradeModel:
    grades = np.unique(np.concatenate([[], *(labels for _, labels in train_data)]))
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(0), np.zeros(2**_FEATURE_BITS, np.float32))
    blocks = [
        (features, np.searchsorted(grades, labels)) for features, labels in train_data
    ]
    weights, thresholds = fit_cumulative_link(
        blocks, len(grades), _prior_stddev(blocks, len(grades)), iterations
    )
    return GradeModel(grades, thresholds, weights.astype(np.float32))


def _prior_stddev(
    blocks: list[tuple[SparseRows, np.ndarray]], n_grades: int
) -> np.ndarray:
    """Scale each weight's prior by the range of its feature's log-count ratios across grades (Wang and Manning, 2012).

    This lets a few discriminative words outweigh a long text while preventing overfitting to rare words.
    """
    doc_freq = np.zeros((n_grades, 2**_FEATURE_BITS))
    for features, grade_ids in blocks:
        np.add.at(
            doc_freq,
            (np.repeat(grade_ids, np.diff(features.bounds)), features.columns),
            1,
        )
    expected = (
        doc_freq.sum(axis=0) * doc_freq.sum(axis=1, keepdims=True) / doc_freq.sum()
    )
    log_ratios = np.log((doc_freq + 5) / (expected + 5))
    return _PRIOR_STDDEV * np.ptp(log_ratios, axis=0)
