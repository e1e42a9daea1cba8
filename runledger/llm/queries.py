"""Queries that run each operator with its production settings on the full tables of a corpus directory.

Rows flagged as `held_out` are excluded from classifier training, so they can be used for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from runledger.llm import (
    corpus,
    language,
    packing,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    toxicity,
)
from runledger.llm.byte_bpe import ByteBpe
from runledger.llm.corpus import Corpus
from runledger.llm.main_text import extract_main_text
from runledger.llm.near_duplicates import cluster_near_duplicates
from runledger.llm.pseudonyms import pseudonymise


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans."""
    tables = Corpus(spark, corpus_dir)
    model = toxicity.fit_toxicity(
        tables.table("documents"), tables.training_labels("toxic")
    )
    tagged_df = toxicity.tag_toxicity(tables.documents(), model)
    return _select_predictions(
        tagged_df, "toxicity", corpus.TOXICITY_THRESHOLD, "toxic_spans"
    )


def pseudonymised_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with the replacement spans."""
    pseudonymised_df = pseudonymise(
        Corpus(spark, corpus_dir).documents(), corpus.pseudonym_key(spark)
    )
    return pseudonymised_df.select(
        "doc_id", "text", size("pii_spans").alias("n_replaced"), "pii_spans"
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 1024-token sequences, with a checksum of its token ids."""
    tokenizer = ByteBpe(corpus.tokenizer_path(corpus.BPE_FILE, tokenizer_dir))
    pieces_df = packing.tokenize_and_split(
        Corpus(spark, corpus_dir).table("documents"), tokenizer, corpus.END_ID
    )
    return packing.pack(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def piece_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with SHA-256 digests of its token ids and decoded text."""
    model = sentence_pieces.SentencePieceModel(
        corpus.tokenizer_path(corpus.PIECE_MODEL_FILE, tokenizer_dir)
    )
    encoded_df = sentence_pieces.encode(Corpus(spark, corpus_dir).documents(), model)
    return sentence_pieces.decode(encoded_df.select("doc_id", "ids"), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return cluster_near_duplicates(Corpus(spark, corpus_dir).table("documents"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(Corpus(spark, corpus_dir).pages())
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = Corpus(spark, corpus_dir).documents()
    is_held_out = corpus.language_is_held_out()
    identified_df = language.identify_language(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    )
    predictions_df = identified_df.select(
        "doc_id", is_held_out, "language", "language_score"
    )
    return predictions_df.toDF("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    tables = Corpus(spark, corpus_dir)
    model = quality_classifier.fit_quality_model(
        tables.documents(), tables.training_labels("quality")
    )
    return _select_predictions(
        quality_classifier.score_quality(tables.documents(), model),
        "quality",
        corpus.QUALITY_THRESHOLD,
    )


def quality_rule_results(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the quality rules, and any learned rule that rejects it."""
    tables = Corpus(spark, corpus_dir)
    rules = quality_rules.learn_rules(
        tables.table("documents"), tables.training_labels("quality")
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality_rules.apply_rules(tables.documents(), rules)
    return evaluated_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "rejected_by"
    )


def _select_predictions(
    scored_df: DataFrame, score_column: str, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (col(score_column) >= threshold).cast("int").alias("predicted")
    is_held_out = corpus.label_is_held_out().alias("held_out")
    return scored_df.select(
        "doc_id",
        is_held_out,
        col(score_column).alias("score"),
        predicted,
        *extra_columns
    )
