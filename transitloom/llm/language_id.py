"""Language identification with one unigram model per language over a shared, fixed vocabulary.

Each language is a probability distribution over subword pieces. The likelihood of a text is summed over all its
segmentations, so each language can favor a different one. The probabilities are learned by expectation
maximisation (EM); the vocabulary itself is never changed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.arrays import (
    sizes_to_offsets,
    map_chunks,
    group_sums,
    struct_array,
)
from transitloom.llm.piece_lattice import Vocabulary
from transitloom.llm.words import WORD_PATTERN
from transitloom.workspace import stage, staging_scope

UNDETERMINED = "und"

# Every task holds the whole model in memory, with one probability per piece and language.
MAX_LANGUAGES = 500

# Fraction of each language's probability mass spread uniformly over all pieces, so that no text has zero likelihood.
_SMOOTHING = 0.001

# Larger chunks benefit more from word deduplication, but each distinct word needs one score per language.
_CHUNK_BYTES_TIMES_LANGUAGES = 2**25


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load the lowercase pieces of a SentencePiece model. Texts are lowercased, so other pieces could never match."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = (model.id_to_piece(i).replace("▁", " ") for i in regular_ids)
    return Vocabulary(
        piece.encode()
        for piece in pieces
        if piece == piece.lower() and " " not in piece[1:]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with a prior (share of training documents) and a column of piece probabilities per language."""

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the whole text's most likely language (``lang_pred``) and its probability (``score``).

        Ties are broken alphabetically. A text that is null or has no letters is `UNDETERMINED` with
        score 0, as is every text if the model has no languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @F.arrow_udf("lang_pred STRING, score DOUBLE")
        def predict_language(texts: pa.Array) -> pa.Array:
            return map_chunks(
                texts,
                self._predict,
                _CHUNK_BYTES_TIMES_LANGUAGES // max(len(self.languages), 4),
            )

        return predict_language(F.make_valid_utf8(text))

    def _predict(self, texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        words = word_lists.flatten().dictionary_encode()
        offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        word_log_likelihoods = self.vocabulary.log_likelihoods(
            words.dictionary, self.probabilities
        )
        word_ids = words.indices.to_numpy()
        log_joint = np.log(self.priors) + np.stack(
            [
                group_sums(lang_scores[word_ids], offsets)
                for lang_scores in word_log_likelihoods.T
            ],
            axis=1,
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``doc_id``, ``text`` and ``lang`` columns, ignoring rows with a null language.

    A language with more than ``docs_per_language`` documents is downsampled to about that many by hashing the
    id. Word counts are computed once, and each iteration is one pass over the distinct words. Languages whose
    texts have no words are excluded from the model.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    doc_count_map = F.create_map(
        *(F.lit(value) for entry in doc_counts.items() for value in entry)
    ).cast("MAP<STRING, BIGINT>")
    sample = labelled.filter(
        F.pmod(F.xxhash64("doc_id"), doc_count_map[F.col("lang")]) < docs_per_language
    )
    words = F.explode(
        F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(WORD_PATTERN), 0)
    )

    with staging_scope(docs.sparkSession):
        word_counts = stage(
            sample.select("lang", words.alias("word")).groupBy("lang", "word").count()
        )
        languages = sorted(doc_counts)
        probabilities = np.full(
            (len(vocabulary.pieces), len(languages)), 1 / len(vocabulary.pieces)
        )
        for _ in range(iterations):
            counts = _expected_counts(word_counts, vocabulary, languages, probabilities)
            probabilities = (1 - _SMOOTHING) * counts / np.maximum(
                counts.sum(axis=0), 1
            ) + _SMOOTHING / len(counts)
    fitted_columns = np.flatnonzero(probabilities.sum(axis=0) > 0.5)
    priors = np.array(
        [doc_counts[languages[column]] for column in fitted_columns]
    ) / max(sum(doc_counts.values()), 1)
    return LanguageModel(
        vocabulary,
        [languages[column] for column in fitted_columns],
        priors,
        probabilities.take(fitted_columns, 1),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``lang_pred`` and ``score`` columns from `LanguageModel.predict`, using only the ``text`` column.

    Texts are never truncated, and duplicate rows get identical results. Existing columns with a result column's
    name are overwritten; all others are preserved. An empty table gives an empty result.
    """
    prediction = model.predict(F.col("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _expected_counts(
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    languages: list[str],
    probabilities: np.ndarray,
) -> np.ndarray:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(probabilities.shape)
        for batch in batches:
            lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            expected += vocabulary.expected_counts(
                batch["word"], lang_indices, batch["count"].to_numpy(), probabilities
            )
        nonzero_indices = np.flatnonzero(expected)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": expected.take(nonzero_indices)}
        )

    partial_counts = word_counts.mapInArrow(count_pieces, "cell BIGINT, count DOUBLE")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(probabilities.shape)
    counts.put(totals["cell"].to_numpy(), totals["count"].to_numpy())
    return counts
