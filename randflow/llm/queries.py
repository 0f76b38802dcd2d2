"""Training-data jobs over the stored text, vector and page tables.

Each function takes the session and a folder of tables and applies one operator
of this package to a whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.llm import warc
from randflow.llm.decontamination import find_benchmark_text
from randflow.llm.language import identify_languages
from randflow.llm.packing import pack_documents
from randflow.llm.periodic_runs import collapse_runs
from randflow.llm.quality import score_quality
from randflow.llm.shingle_join import similar_groups
from randflow.llm.source_mix import mix_sources
from randflow.llm.top_scores import top_scores
from randflow.llm.toxicity import THRESHOLD as TOXIC_FROM
from randflow.llm.toxicity import score_toxicity
from randflow.llm.url_rules import UrlRule, judge_urls
from randflow.llm.vector_join import similar_vectors
from randflow.session import new_work_dir
from randflow.sources.tables import TableSet

GOOD_FROM = 0.3           # quality score from which a document counts as good
TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the key's checksum falls into the given fold; null keys fall into none."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def tokenizer_definition(folder: str | None = None) -> str:
    """The JSON definition of the byte-level tokenizer, from TOKENIZER_DIR by default."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates and its group."""
    return similar_vectors(TableSet(spark, tables_dir).table("embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the labels is held out to measure accuracy."""
    held_out = in_fold("doc_id", 3, 1)
    docs = TableSet(spark, tables_dir).table("documents").select("doc_id", "text", "lang")
    return identify_languages(docs, ~held_out).select("doc.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is held out to measure accuracy."""
    tables, held_out = TableSet(spark, tables_dir), in_fold("doc_id", 3, 1)
    scored = score_toxicity(tables.table("documents").select("doc_id", "text"), tables.table("labels"), ~held_out)
    return scored.select("doc.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies by word shingles."""
    return similar_groups(TableSet(spark, tables_dir).table("documents"))


def nearest_by_inner_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector id among all vectors."""
    return top_scores(TableSet(spark, tables_dir).table("embeddings"), F.col("vec_id") % 100 == 0)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(TableSet(spark, tables_dir).table("pages"), URL_RULES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out to measure accuracy."""
    tables, held_out = TableSet(spark, tables_dir), in_fold("doc_id", 5, 0)
    scored = score_quality(tables.table("documents").select("doc_id", "text"), tables.table("labels"), ~held_out)
    return scored.select("doc.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and describe each capture."""
    path = f"{new_work_dir(spark, 'archive')}/warc"
    warc.write_captures(TableSet(spark, tables_dir).table("pages"), path)
    records = warc.read_records(spark, path).withColumn(
        "payload_digest", F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest")))
    return warc.assemble_captures(records.drop("payload")).select(
        F.col("metadata.page_id").cast("long").alias("page_id"),
        F.coalesce("capture.payload_bytes", "metadata.payload_bytes").alias("payload_bytes"),
        "capture.payload_digest", "capture.record_type", "refers_to")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens stand in sequences of 1,024."""
    pieces = pack_documents(TableSet(spark, tables_dir).table("documents"), tokenizer_definition())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(TableSet(spark, tables_dir).table("documents")).select(
        "doc.doc_id", "size", "source_size", "target", "taken")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    # The longest run; ties go to the smallest start, then period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc.doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("run.start")).alias("start"), "run.length", (-F.col("run.period")).alias("period"),
        F.floor(1000 * F.col("run.length") / -F.col("run.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    tables = TableSet(spark, tables_dir)
    found = find_benchmark_text(tables.table("documents").select("doc_id", "text"), tables.table("benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, stretch: total + stretch["words"])
    return found.select(
        "doc.doc_id", F.col("words").alias("n_words"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
