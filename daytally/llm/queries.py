"""Predefined jobs over the `documents`, `labels` and `embeddings` Parquet tables in a folder.

Each job takes `(spark, folder)`, applies one operator to a full table with production settings, and returns
digests in place of large outputs. Models are trained on all but one fold of the documents, so rows marked
`held_out` can be used for evaluation. Constants named `*_SQL` are DuckDB reference queries for the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import byte_bpe
from daytally.llm.columns import in_fold
from daytally.llm.embedding_dedup import cluster_embeddings
from daytally.llm.language_id import train_language_identifier
from daytally.llm.lm_scoring import train_language_model
from daytally.llm.packing import tokenize_and_split, pack_pieces
from daytally.llm.pii import train_pii_tagger
from daytally.llm.pii_patterns import PATTERN_KINDS
from daytally.llm.simhash import simhash_classes
from daytally.llm.token_files import read_token_files, write_token_files
from daytally.llm.tokenizing import resolve_tokenizer_path
from daytally.llm.top_k import top_k
from daytally.llm.toxicity import train_toxicity_classifier
from daytally.session import new_scratch_path

TOXIC_FROM = 0.3
SEQUENCE_LENGTH = 1024


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its cluster, and whether it is retained."""
    return cluster_embeddings(
        read_corpus_table(spark, folder, "embeddings"), min_cosine=0.9
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the pattern-based spans."""
    documents = read_corpus_table(spark, folder, "documents")
    spans_df = documents.select(
        "doc_id", train_pii_tagger(documents).spans().alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster at Hamming distance <= 3."""
    clusters_df = simhash_classes(
        read_corpus_table(spark, folder, "documents"), shingle_length=3, max_distance=3
    )
    return clusters_df.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents as range-coded token ids, read them back, and return their offsets, lengths and checksums."""
    path = new_scratch_path(spark, "token-files")
    documents = read_corpus_table(spark, folder, "documents")
    write_token_files(
        documents, path, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with multilingual byte-level BPE, and hash the token ids and decoded text."""
    ranks_path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded_df = byte_bpe.encode(
        read_corpus_table(spark, folder, "documents"), ranks_path
    )
    return byte_bpe.decode(encoded_df, ranks_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most 1,024 byte-level token `ids`, each with a checksum."""
    pieces_df = tokenize_and_split(
        documents,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
        capacity=SEQUENCE_LENGTH,
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Bin-pack all documents into training sequences, splitting only those that exceed the sequence length."""
    return pack_pieces(
        build_training_pieces(read_corpus_table(spark, folder, "documents")).drop(
            "ids"
        ),
        SEQUENCE_LENGTH,
    )


def threshold_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by quantized inner product for each vector whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return top_k(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings, k=10, scale=1024
    )


THRESHOLD_TOP_K_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS whole
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.whole, c.whole)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored
    QUALIFY rank <= 10
"""


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on a 90% split and a unigram baseline."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(10, 0)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a classifier trained on three quarters of the labels."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    classifier = train_toxicity_classifier(
        documents, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and its probability with a model trained on two thirds of the documents."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    identifier = train_language_identifier(documents.filter(~held_out))
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), identifier.predict().alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")
