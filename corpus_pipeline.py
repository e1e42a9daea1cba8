"""From raw documents to packed training sequences: filter, deduplicate, pseudonymise and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage consumes the previous stage's output. Both filters are trained on the labelled documents of the full corpus,
because most negative examples have already been removed from a later stage's input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from runledger.llm import (
    corpus,
    near_duplicates,
    packing,
    pseudonyms,
    quality_classifier,
    quality_rules,
)
from runledger.llm.byte_bpe import ByteBpe
from runledger.llm.corpus import Corpus
from runledger.plans.scratch import materialize_result, release_materialized
from runledger.session import session_builder


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base and learned quality rules. Null, empty and very short texts are dropped."""
    tables = Corpus(spark, sf_dir)
    rules = quality_rules.learn_rules(
        tables.table("documents"), tables.training_labels("quality")
    )
    return (
        quality_rules.apply_rules(_wrap_row_in_struct(docs), rules)
        .filter("kept")
        .select("row.*")
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose quality score meets the threshold. Null text is scored as an empty string."""
    tables = Corpus(spark, sf_dir)
    model = quality_classifier.fit_quality_model(
        tables.documents(), tables.training_labels("quality")
    )
    scored = quality_classifier.score_quality(_wrap_row_in_struct(docs), model)
    return scored.filter(col("quality") >= corpus.QUALITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Rows with no words or no id are always kept."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data in the text with pseudonyms, preserving all rows, text lengths and nulls."""
    pseudonymised = pseudonyms.pseudonymise(
        _wrap_row_in_struct(docs), corpus.pseudonym_key(spark)
    )
    return pseudonymised.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids and position. Null or empty text yields one end-token-only piece."""
    packed = packing.pack_documents(
        docs, ByteBpe(corpus.tokenizer_path(corpus.BPE_FILE)), corpus.END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


# Every stage reads the full text, treats duplicate rows identically, and returns empty output for empty input. All but
# the last preserve the input columns, regardless of their names.
STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        result = materialize_result(spark, lambda: stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = result
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and a struct of the full row, so columns added by an operator cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    with session_builder().getOrCreate() as session:
        packing.assemble_sequences(run(session, arguments.corpus)).write.parquet(
            arguments.output
        )
