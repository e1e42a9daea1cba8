"""Corpus table access and the production settings shared by the queries and the pipeline."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from runledger.llm.training import in_fold

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
BPE_FILE, END_ID = "byte_bpe_50k.json", 2
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.runledger.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "a public key for trial runs"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


class Corpus:
    """Reader for `documents`, `labels` and `pages`, each stored as `<name>.parquet` in a folder Spark can read.

    Creating a corpus lowers the session's Arrow batch size unless it is already configured, because each batch of
    text is held in memory several times: in the executor and in every Python worker that processes it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        return self._spread(self.table("documents"), "doc_id")

    def pages(self) -> DataFrame:
        return self._spread(self.table("pages"), "page_id")

    def training_labels(self, label_column: str) -> DataFrame:
        """Return `doc_id` and the given `labels` column, aliased to `label`, excluding held-out documents."""
        return (
            self.table("labels")
            .filter(~label_is_held_out())
            .select("doc_id", col(label_column).alias("label"))
        )

    def _spread(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition a table with too few splits to use all cores; text processing costs far more than a shuffle."""
        cores = self._spark.sparkContext.defaultParallelism
        return (
            df.repartition(cores, key) if 1 < df.rdd.getNumPartitions() < cores else df
        )


def label_is_held_out() -> Column:
    return in_fold(5, 0)


def language_is_held_out() -> Column:
    return in_fold(4, 2)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. If it is unset, log a warning and use an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anybody can undo the pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()
