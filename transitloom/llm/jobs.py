"""Jobs that apply each corpus operator to entire stored tables. Each takes a Spark session and the tables directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.llm.alignment import AlignedCorpus
from transitloom.llm.capture_index import with_capture_history, build_capture_index
from transitloom.llm.jaccard_join import jaccard_components
from transitloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    read_vocabulary,
)
from transitloom.llm.near_duplicates import near_duplicate_groups
from transitloom.llm.packing import pack_documents
from transitloom.llm.passages import remove_repeated_passages
from transitloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from transitloom.llm.recipe import SEQUENCE_COSTS, grade_corpus, mix_corpus
from transitloom.llm.tables import read_table
from transitloom.llm.task_files import next_run_folder
from transitloom.llm.token_files import scan_token_files, write_token_files
from transitloom.llm.tokenizer import Tokenizer, vocabulary_path
from transitloom.llm.top_products import top_inner_products
from transitloom.llm.vectors import quantize
from transitloom.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from transitloom.llm.warc import read_archives, write_archives
from transitloom.llm.whitening import Whitening
from transitloom.llm.words import Similarity, word_count
from transitloom.workspace import Output, stage


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with at least 75% similarity on five-word shingles, and keep the smallest id of each group."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document. Return the cleaned text and removed spans."""
    cleaned = remove_repeated_passages(read_table(spark, tables, "documents"))
    return cleaned.select(
        "doc_id", "removed_words", F.size("spans").alias("n_spans"), "spans", "text"
    )


def quality_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Grade each document on a scale of 0 (junk), 1 (toxic prose) and 2 (clean), and keep those likely to be clean."""
    docs = grade_corpus(
        read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    )
    return docs.select("doc_id", "expected_grade", "tail_probability", "kept")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Check each document's text statistics against a fixed filter, then against rules learned from quality labels."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").withColumn(
        "good", F.col("quality") > 0
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = apply_quality_rules(docs, learn_quality_rules(docs, labels))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def packed_sequences(
    spark: SparkSession, tables: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 words, or tokens if a ``.tiktoken`` vocabulary is given."""
    length_fn = (
        Tokenizer(vocabulary_path(vocabulary)).count if vocabulary else word_count
    )
    return pack_documents(
        read_table(spark, tables, "documents"), length_fn(F.col("text")), SEQUENCE_COSTS
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word count in the training mix, including repeats, along with its source's target."""
    sizes = stage(
        read_table(spark, tables, "documents").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_corpus(sizes, F.col("size")).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def nearest_vectors(
    spark: SparkSession, tables: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose id is a multiple of ``query_step``.

    Components are first rounded down to units of 1/256, which makes every score an exact integer.
    """
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_step == 0), vectors, k
    )


def web_archive(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    crawled_at: str = "2024-01-01T00:00:00Z",
) -> DataFrame:
    """Archive the pages of one crawl as WARC files, read the archives back and index their captures.

    Each run writes a new folder ``<output>/warc/run-<number>``. The ``archives`` table lists the files of the latest
    completed run, and ``capture_index`` stores the location of each record in those files.
    """
    out = Output(spark, output)
    folder = next_run_folder(spark, out.path("warc"))
    manifest = write_archives(
        read_table(spark, tables, "pages"), folder, F.lit(crawled_at)
    )
    index = out.write(
        "capture_index",
        build_capture_index(read_archives(out.write("archives", manifest))),
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return with_capture_history(index).select(
        *record_columns, "url_key", "index_position", "capture_number", "n_captures"
    )


def token_counts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    vocabulary: str = "byte_bpe_multi_50k.tiktoken",
) -> DataFrame:
    """Export the documents as flat token files, and count each document's tokens in those files.

    Each run writes a new folder ``<output>/tokens/run-<number>``. The ``token_documents`` table maps each document
    to its position in the files of the latest completed run.
    """
    out = Output(spark, output)
    tokenizer = Tokenizer(vocabulary_path(vocabulary))
    folder = next_run_folder(spark, out.path("tokens"))
    manifest = write_token_files(
        read_table(spark, tables, "documents"), folder, tokenizer
    )
    scanned = scan_token_files(manifest, tokenizer.separator, tokenizer.id_type)
    return out.write(
        "token_documents", manifest.join(scanned, ["file", "ordinal"])
    ).select("doc_id", "n_tokens")


def languages(
    spark: SparkSession, tables: str, vocabulary: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Predict each document's language. A quarter are excluded from training (``held_out``) to measure accuracy."""
    docs = read_table(spark, tables, "documents")
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    model = fit_language_model(
        docs.filter(~F.col("held_out")), read_vocabulary(vocabulary_path(vocabulary))
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_alignment(
    spark: SparkSession,
    tables: str,
    byte_level: str = "byte_bpe_50k.json",
    pieces: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links using corpus statistics."""
    byte_vocab = ByteLevelVocabulary(vocabulary_path(byte_level))
    piece_vocab = SentencePieceVocabulary(vocabulary_path(pieces))
    corpus = AlignedCorpus(
        read_table(spark, tables, "documents"), byte_vocab, piece_vocab
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = (
        corpus.groups()
        .withColumn("groups_sha256", digest)
        .drop("groups")
        .join(corpus.link_scores(), "row")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def jaccard_groups(spark: SparkSession, tables: str, percent: int = 80) -> DataFrame:
    """Group documents with a Jaccard similarity of at least ``percent`` on five-word shingles, using an exact join."""
    return jaccard_components(
        read_table(spark, tables, "documents"), Similarity(percent=percent)
    )


def whitened_embeddings(
    spark: SparkSession, tables: str, components: int = 4
) -> DataFrame:
    """Return the leading principal components scaled to unit variance, with one row per embedding and component.

    Embeddings are first rounded down to units of 1/256. ``deviation`` is their exact squared distance from the mean
    times ``n`` squared, and ``identity_error`` measures how far the whitened covariance is from the identity matrix.
    """
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    model = Whitening(vectors, components)
    whitened = model.apply(
        vectors.withColumn("deviation", model.deviation(F.col("vector")))
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained).cast("array<double>")[F.col("place")].alias("explained"),
        F.lit(model.identity_error()).alias("identity_error"),
    )
