"""Test the pipeline end to end on a small synthetic corpus that exercises every stage."""

from __future__ import annotations

import zlib
from pathlib import Path
from random import Random

import corpus_pipeline
from tests.llm.support import as_uint32, documents, reference_token_ids, generate_text
from tests.support import collect_multiset, make_df

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"


def write_corpus(
    spark, output_dir: Path, records: list[tuple], toxic_ids: set[int]
) -> str:
    rows = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text, lang in records
    ]
    labels = [
        (doc_id, int(doc_id in toxic_ids))
        for doc_id, *_ in records
        if doc_id in range(150)
    ]
    documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        str(output_dir / "documents.parquet")
    )
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng, toxic_ids = Random(0), set(range(0, 200, 5))
    texts = {
        n: generate_text(rng, 40, "bb" if n % 2 else "aa")
        + " glorpwit" * (n in toxic_ids)
        for n in range(200)
    }
    texts |= {
        300: None,
        301: "",
        302: "12345 !!!",
        303: texts[1].replace(" ", "  "),
        304: generate_text(rng, 30_000),
    }
    texts[305] = (
        f"{generate_text(rng, 40)} ann@mail.example.com {generate_text(rng, 40)}"
    )
    rows = [
        (n, text, None if n >= 200 else "bb" if n % 2 else "aa")
        for n, text in texts.items()
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*rows, rows[2], (None, generate_text(rng, 40), "aa")],
        toxic_ids,
    )

    docs_df = original_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids = {}
    for stage_name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{stage_name}")
        input_ids, docs_df = collect_multiset(docs_df, "doc_id"), spark.read.parquet(
            f"{corpus_dir}/{stage_name}"
        )
        dropped_ids[stage_name] = {
            doc_id for (doc_id,) in input_ids - collect_multiset(docs_df, "doc_id")
        }
        assert docs_df.dtypes == original_df.dtypes

    assert dropped_ids == {
        "toxicity": toxic_ids,
        "language_id": {300, 301, 302},
        "simhash_dedup": {2, 303, None},
        "pii": set(),
    }
    redacted = texts[305].replace("ann@mail.example.com", "[EMAIL]")
    assert [
        row[:5] for row in collect_multiset(docs_df) - collect_multiset(original_df)
    ] == [(305, redacted, None, None, len(redacted))]

    pieces_pdf = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, docs_df, corpus_dir
    ).toPandas()
    token_ids_by_doc = {
        row.doc_id: reference_token_ids("byte_bpe_50k.json", row.text, 2)
        for row in docs_df.collect()
    }
    assert pieces_pdf.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert pieces_pdf[pieces_pdf.doc_id == 305].ids_crc32.tolist() == [
        zlib.crc32(as_uint32(token_ids_by_doc[305]))
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], set())).collect()
        == []
    )
