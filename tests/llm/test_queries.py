"""All corpus queries and the pipeline, on sample, awkward and empty tables."""

from __future__ import annotations

import zlib
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_matches_reference_sql, assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tunemill.directory import get_domain_queries
from tunemill.llm import queries
from tunemill.session import run_concurrently
from tunemill.sources.scratch import materialize

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "html": "string", "url": "string"},
}


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to a folder; those not given are empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns.items()))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "benchmark_overlaps", "near_duplicate_components"]
)
def test_query_matches_its_sql(spark, small_dir, name):
    assert_matches_reference_sql(
        getattr(queries, name)(spark, small_dir), name, small_dir
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], EDGE_CASE_ROWS], ids=["empty", "null", "odd"]
)
def test_every_query_answers_every_row(spark, tmp_path, rows):
    labels = [(doc_id, n % 2, n % 3 or None) for n, (doc_id, _) in enumerate(rows)]
    docs = [(*row, "en" if n % 2 else None) for n, row in enumerate(rows)]
    data_dir = write_corpus(
        tmp_path, documents=docs, pages=rows, benchmark=rows[:7], labels=labels
    )

    def check(query) -> None:
        result = query(spark, data_dir)
        found = collect_rows(
            result.filter("piece = 0") if "piece" in result.columns else result
        )
        assert_same_rows([row[:1] for row in found], [row[:1] for row in rows])
        nullable = "url", "refers_to", "component_id"
        filled = [n for n, name in enumerate(result.columns) if name not in nullable]
        assert all(
            row[n] is not None for row in found for n in filled[1:]
        ), query.__name__

    run_concurrently(
        spark, *(partial(check, query) for query in get_domain_queries("llm").values())
    )


def test_what_is_known_about_held_out_documents_reaches_no_model(
    spark, tiny_dir, tmp_path
):
    def held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    docs = read_table_rows(tiny_dir, "documents", "doc_id", "text", "lang")
    labels = read_table_rows(tiny_dir, "labels", "doc_id", "quality", "toxic")
    spoiled_dir = write_corpus(
        tmp_path,
        documents=[
            (key, text, "xx" if held_out(key) else lang)
            for key, text, lang in docs[::-1]
        ],
        labels=[
            (key, *(mark ^ held_out(key) for mark in marks)) for key, *marks in labels
        ],
    )

    def check(query) -> None:
        one, other = (
            dict(collect_rows(query(spark, folder), "doc_id", "score"))
            for folder in (tiny_dir, spoiled_dir)
        )
        assert one == pytest.approx(other, abs=1e-5), query.__name__

    models = queries.quality_scores, queries.toxicity_scores, queries.document_languages
    run_concurrently(spark, *(partial(check, query) for query in models))


def test_each_stage_of_the_pipeline_removes_its_own_kind_of_document(spark, tmp_path):
    clean = [(n, generate_text(n, 150), "en") for n in range(100, 140)]
    passage = generate_text(50, 15).replace("\n", " ")
    planted = {
        "quality_rules": [
            (1, None, "en"),
            (2, "Too short.", "en"),
            (3, "Spam spam. " * 99, "en"),
        ],
        "language_id": [(4, generate_text(4, 150, "αβ γδ εζ ηθ ικ λμ"), None)],
        "near_duplicates": [
            (200, *clean[0][1:]),
            (201, f"{clean[1][1]} Ta re.", "en"),
            clean[2],
        ],
        "decontamination": [(5, f"{generate_text(5, 150)} {passage}", "en")],
    }
    clean.append((6, f"Home | News | About\n{generate_text(6, 150)}", None))
    rows = clean + [row for stage in planted.values() for row in stage]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, passage)])

    docs = documents(spark, rows, ", lang string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        for row in planted[name]:
            rows.remove(row)
        assert docs.dtypes == columns
        assert_same_rows(collect_rows(docs, "doc_id"), [row[:1] for row in rows])
    assert collect_rows(docs.filter("doc_id = 6"), "text") == [(generate_text(6, 150),)]
    packed = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(collect_rows(packed, "doc_id"), [row[:1] for row in clean])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_every_stage_takes_awkward_input(spark, tmp_path, rows):
    docs = documents(spark, [(*row, None) for row in rows], ", lang string")
    data_dir = write_corpus(tmp_path, benchmark=[(1, "word")])
    jobs = (
        partial(stage, spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    *kept, packed = run_concurrently(spark, *jobs)
    assert [frame.count() for frame in kept] == ([6, 11, 13, 14] if rows else [0] * 4)
    assert packed.filter("piece = 0").count() == len(rows)
