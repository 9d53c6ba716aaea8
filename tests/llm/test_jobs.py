"""Tests for the jobs and the pipeline against sample and empty tables."""

import hashlib
import re
import zlib
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fieldtally.llm import execution, jobs
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows

NATIVE_JOBS = [
    jobs.source_mix,
    jobs.license_scan,
    partial(jobs.deduplicated_lines, native=True),
]
LEADING_COLUMNS = {
    jobs.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    jobs.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    jobs.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    jobs.license_scan: "doc_id:bigint,license:string,containment:double",
    jobs.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.deduplicated_lines: "doc_id:bigint,text:string",
    jobs.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.token_export: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    corpus_pipeline.run: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string,ids:array<int>",
}


def _read_column_by_doc_id(sample_dir, table: str, column: str) -> dict:
    return dict(
        zip(
            *pq.read_table(sample_dir / f"{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("job", LEADING_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, sample_dir, tmp_path, job
):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(pq.read_schema(sample_dir / name).empty_table(), tmp_path / name)
    result = job(spark, str(tmp_path))
    assert (
        result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[job]}")
        and result.collect() == []
    )


@pytest.mark.parametrize("job", [*NATIVE_JOBS, jobs.deduplicated_lines])
def test_native_job_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch, capsys, job
):
    materialize = execution.materialize
    monkeypatch.setattr(
        execution,
        "materialize",
        lambda df, purpose: df.explain() or materialize(df, purpose),
    )
    job(spark, str(sample_dir)).explain()
    assert not re.findall(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("job", "answer", "table", "truth"),
    [
        (jobs.quality_scores, "predicted", "labels", "quality"),
        (jobs.document_languages, "lang_pred", "documents", "lang"),
    ],
)
def test_models_meet_accuracy_threshold_on_holdout_set(
    spark, sample_dir, job, answer, table, truth
):
    labels = _read_column_by_doc_id(sample_dir, table, truth)
    rows = job(spark, str(sample_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row[answer] == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        >= 0.95
    )


def test_token_digests_match_reference_tokenizers(spark, sample_dir, tokenizer_dir):
    texts = _read_column_by_doc_id(sample_dir, "documents", "text")
    word_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.WORD_TOKENIZER}")
    byte_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.BYTE_TOKENIZER}")
    expected_round_trips = []
    expected_exports = []
    offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = word_tokenizer.encode(text).ids
        exported_ids = np.array([*byte_tokenizer.encode(text).ids, 2], "<u4")
        payloads = (
            np.array(ids, "<u4").tobytes(),
            word_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_round_trips.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_exports.append(
            (doc_id, offset, len(exported_ids), zlib.crc32(exported_ids))
        )
        offset += len(exported_ids)
    assert (
        sorted(jobs.bpe_round_trip(spark, str(sample_dir)).collect())
        == expected_round_trips
    )
    assert (
        sorted(jobs.token_export(spark, str(sample_dir)).collect()) == expected_exports
    )


def test_pipeline_stages_transform_rows_and_preserve_schema(spark, sample_dir):
    sample = jobs.read_table(spark, str(sample_dir), "documents")
    docs = sample.unionByName(
        documents(spark, EDGE_CASE_ROWS), allowMissingColumns=True
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    rows_by_stage = {"input": docs.collect()}
    for name, stage in filters:
        result = execution.store_step(stage(spark, docs, str(sample_dir)), name)
        assert result.dtypes == docs.dtypes
        docs, rows_by_stage[name] = result, result.collect()
    raw, filtered, cleaned, deduped, mixed = rows_by_stage.values()
    lines = [line for row in cleaned for line in row.text.split("\n") if line.strip()]
    assert set(filtered) < set(raw) and len(filtered) > 0.7 * len(raw)
    assert len(lines) == len(set(lines)) and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    assert set(mixed) < set(deduped) <= set(cleaned) and len(mixed) > len(set(mixed))
    encoded = encode(spark, docs, str(sample_dir)).select("doc_id").collect()
    assert sorted_rows(encoded) == sorted_rows(row[:1] for row in mixed)
