"""The training-data jobs over whole stored tables: their columns, folds and thresholds."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from randflow.llm import queries


@pytest.fixture(scope="module")
def tables_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(("job", "folds", "fold", "least"), [
    (queries.document_languages, 3, 1, None), (queries.document_toxicity, 3, 1, 0.7), (queries.document_quality, 5, 0, 0.3)])
def test_classifiers_tell_held_out_documents(spark, tables_dir, job, folds, fold, least):
    rows = job(spark, tables_dir).collect()
    ids = [r.doc_id for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id").collect()]
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) and 0 <= r.score <= 1 for r in rows)
    assert least is None or all(r.predicted == (r.score >= least) for r in rows)


def test_archive_describes_every_page(spark, tables_dir):
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(
        "page_id", F.length(F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("n"),
        F.sha2(F.encode(F.coalesce("html", F.lit("")), "UTF-8"), 256).alias("d")).collect()
    got = {r.page_id: r for r in queries.page_archive(spark, tables_dir).collect()}
    assert len(got) == len(pages)
    for page in pages:
        same = min(p.page_id for p in pages if p.d == page.d)
        first = page.n < 100 or page.page_id == same
        assert tuple(got[page.page_id])[1:] == (page.n, page.d, "response" if first else "revisit", None if first else same)


def test_pipeline_stages_keep_the_columns_and_pack_all_they_keep(spark, tables_dir):
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs, kept = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir).checkpoint()
        assert docs.columns == documents.columns, name
        kept.append(docs.count())
    toxicity, language, copies, _ = kept[1:]
    assert kept[0] >= toxicity >= language > copies > 0.5 * kept[0]
    packed = corpus_pipeline.pack(spark, docs, tables_dir)
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*").alias("pieces"))
    assert ends.where("n <> 1024").count() <= 1
    assert packed.where("start = 0").count() == docs.count()


def test_report_accounts_for_every_document_and_token(spark, tables_dir):
    rows = corpus_pipeline.report(spark, tables_dir).collect()
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    assert {(r.source, r.documents_in) for r in rows if r.step == 1} == {
        (r.source, r["count"]) for r in documents.groupBy("source").count().collect()}
    passed = {(r.step, r.source): r for r in rows}
    mix, packing = len(corpus_pipeline.STAGES) - 1, len(corpus_pipeline.STAGES)
    for (step, source), row in passed.items():
        assert row.stage == corpus_pipeline.STAGES[step - 1][0]
        if step > 1:
            before = passed[step - 1, source]
            assert (row.documents_in, row.tokens_in) == (before.documents_out, before.tokens_out)
        if step == packing:
            assert (row.documents_rejected, row.tokens_rejected) == (0, 0)
            assert (row.documents_out, row.tokens_out) == (row.documents_in, row.tokens_in + row.documents_in)
        elif step != mix:
            assert row.documents_in - row.documents_rejected == row.documents_out
            assert row.tokens_in - row.tokens_rejected == row.tokens_out
    assert sum(r.documents_rejected for r in rows if r.stage == "near copies") > 0


def test_pipeline_takes_documents_with_nulls_and_an_empty_table(spark, tables_dir):
    schema = spark.read.parquet(f"{tables_dir}/documents.parquet").schema
    odd = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, None, None, None, None), (3, "some words of text " * 9, "en", "a", 1),
           (3, "some words of text " * 9, "en", "a", 1)]
    for rows in ([], odd):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, tables_dir).count()
