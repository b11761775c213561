"""Tests for the built-in queries on the sample tables: output schemas, checksums and fold assignments."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from daytally.llm import queries
from daytally.llm.byte_bpe import ByteBpe, read_ranks
from daytally.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import as_uint32, reference_token_ids, assign_fold
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_simhash import reference_simhash

LEADING_COLUMNS = {
    "embedding_dedup": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "personal_data": (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    "simhash_dedup": "doc_id bigint, fingerprint string, component_id bigint",
    "token_files": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "byte_bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "best_fit_packing": (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    "threshold_top_k": "query_id bigint, rank int, vec_id bigint, score bigint",
    "lm_scoring": (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double"
    ),
    "toxicity": "doc_id bigint, held_out boolean, score double, predicted int",
    "language_id": "doc_id bigint, held_out boolean, lang_pred string, score double",
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def runs(spark, folder):
    """Return a future of each query's schema and rows. Queries run concurrently, as one leaves most cores idle."""

    def run_query(name: str) -> tuple[str, pd.DataFrame]:
        result_df = getattr(queries, name)(spark, str(folder))
        return ", ".join(map(" ".join, result_df.dtypes)), result_df.toPandas()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in LEADING_COLUMNS}


@pytest.fixture(scope="module")
def beside_documents(runs, folder):
    def join_with_documents(name: str) -> pd.DataFrame:
        return pd.read_parquet(folder / "documents.parquet").merge(
            runs[name].result()[1], "outer", validate="1:1"
        )

    return join_with_documents


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_query_returns_expected_leading_columns(runs, name):
    schema, pdf = runs[name].result()
    assert schema.startswith(LEADING_COLUMNS[name]) and len(pdf) > 0


def test_top_k_matches_reference_sql(runs, folder):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW embeddings AS FROM '{folder / 'embeddings.parquet'}'")
    actual = runs["threshold_top_k"].result()[1].itertuples(index=False)
    assert sorted(map(tuple, actual)) == sorted(
        connection.sql(queries.THRESHOLD_TOP_K_SQL).fetchall()
    )


def test_personal_data_lists_pattern_matches_first_and_rarely_flags_clean_documents(
    beside_documents,
):
    pdf = beside_documents("personal_data")
    for row in pdf.itertuples():
        base_spans = ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(row.text)
        )
        assert row.base_sha256 == sha256(
            base_spans.encode()
        ).hexdigest() and row.spans.startswith(base_spans)
        assert all(
            getattr(row, f"n_{kind}") == base_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
    assert pdf.spans.str.match("name|contact|account").mean() < 0.005


def test_fingerprints_are_sixteen_hex_digits(beside_documents):
    pdf = beside_documents("simhash_dedup").nsmallest(200, "n_chars")
    assert pdf.fingerprint.tolist() == [
        f"{reference_simhash(text):016x}" for text in pdf.text
    ]


def test_token_files_report_start_offsets_and_checksums(beside_documents):
    pdf = beside_documents("token_files")
    assert pdf.ids_crc32.tolist() == [
        zlib.crc32(as_uint32(reference_token_ids("word_bpe_49k.json", t, 1)))
        for t in pdf.text
    ]
    assert (pdf.start == pdf.n_tokens.cumsum() - pdf.n_tokens).all()


def test_byte_bpe_round_trip_hashes_token_ids_and_decoded_bytes(beside_documents):
    pdf = beside_documents("byte_bpe_round_trip")
    ids, _ = ByteBpe(
        read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    ).encode(pa.array(pdf.text))
    assert pdf.ids_sha256.tolist() == [
        sha256(",".join(map(str, tokens)).encode()).hexdigest()
        for tokens in ids.to_pylist()
    ]
    assert pdf.decoded_sha256.tolist() == [
        sha256(text.encode()).hexdigest() for text in pdf.text
    ]


@pytest.mark.parametrize(
    ("name", "folds", "fold"),
    [("lm_scoring", 10, 0), ("toxicity", 4, 2), ("language_id", 3, 1)],
)
def test_held_out_flag_matches_fold_assignment(beside_documents, name, folds, fold):
    pdf = beside_documents(name)
    assert pdf.held_out.tolist() == [
        assign_fold(doc_id, folds) == fold for doc_id in pdf.doc_id
    ]


def test_models_meet_quality_thresholds_on_held_out_documents(beside_documents, folder):
    query_names = ("lm_scoring", "language_id", "toxicity")
    lm_pdf, language_pdf, toxicity_pdf = (
        beside_documents(name).query("held_out") for name in query_names
    )
    labelled_pdf = toxicity_pdf.merge(pd.read_parquet(folder / "labels.parquet"))
    assert lm_pdf.score.sum() > 0.97 * lm_pdf.base_score.sum()
    assert (language_pdf.lang_pred == language_pdf.lang).mean() > 0.99
    assert (labelled_pdf.predicted == labelled_pdf.toxic).mean() > 0.93
