"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. `sf_dir` is the directory of the Parquet
tables `documents` and `labels`, which are used to train the two classifiers. Each stage's output is written to
shared storage as Parquet and read back, so losing an executor never forces a completed stage to be recomputed.

All stages except the last preserve their input columns, regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.language_id import train_language_identifier
from daytally.llm.packing import pack_pieces
from daytally.llm.pii import train_pii_tagger
from daytally.llm.queries import (
    SEQUENCE_LENGTH,
    TOXIC_FROM,
    read_corpus_table,
    build_training_pieces,
)
from daytally.llm.simhash import drop_near_duplicates
from daytally.llm.tasks import stored
from daytally.llm.toxicity import train_toxicity_classifier

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more. Null text scores as empty; duplicates score the same."""
    documents, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    classifier = train_toxicity_classifier(documents, labels)
    return docs.filter(classifier.score() < TOXIC_FROM)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a language from the `documents` table with a probability of at least 0.5.

    Rows whose text is null or has no letters are dropped. Duplicates and rows with a null `lang` are scored like
    any other row. If the table has no language labels, nothing can be identified and all rows are dropped.
    """
    identifier = train_language_identifier(
        read_corpus_table(spark, sf_dir, "documents")
    )
    return docs.filter(identifier.predict()["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of near-duplicates.

    Null and empty texts count as duplicates of each other, as do identical rows. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_length=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in `text` with its entity type, and recompute `n_chars` where the text changed.

    All rows are kept, including duplicates, and null text stays null.
    """
    redacted_df = docs.select(
        F.struct("*").alias("row"), train_pii_tagger(docs).redacted().alias("redacted")
    )
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col("redacted") != F.col("row.text"), F.length("redacted")
        ).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of token `ids` a position in a 1,024-token sequence, ready for `assemble_sequences`.

    Null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    packed_df = pack_pieces(build_training_pieces(docs), SEQUENCE_LENGTH)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_dedup", keep_one_of_each_copy),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks of the remaining documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
