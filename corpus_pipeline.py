"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists (name, function); each function takes the session, the
documents that the stage before kept, and the tables folder. ``run`` writes
each stage's result as Parquet and reads it again for the next; ``report``
tells what each stage did to every source.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.llm.language import UNDETERMINED, identify_languages
from randflow.llm.packing import pack_documents, with_token_counts
from randflow.llm.queries import tokenizer_definition
from randflow.llm.shingle_join import similar_groups
from randflow.llm.source_mix import mix_sources
from randflow.llm.toxicity import THRESHOLD, score_toxicity
from randflow.session import new_work_dir
from randflow.sources.tables import TableSet

LEAST_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    labels = TableSet(spark, sf_dir).table("labels")
    return score_toxicity(docs, labels, F.lit(True)).where(F.col("score") < THRESHOLD).select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without letters go."""
    return identify_languages(docs, F.lit(True)).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Equal rows count as copies of each other. Rows with a null id stay unless
    they copy a document that has one.
    """
    groups = similar_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(
        F.count("*").alias("rows")).checkpoint()
    single, several = groups.where("rows = 1"), groups.where("rows > 1")
    kept = docs.join(single.select(F.col("doc_id").alias("_kept")), docs["doc_id"].eqNullSafe(F.col("_kept")), "left_semi")
    if several.isEmpty():
        return kept
    return kept.union(docs.join(several.select(F.col("doc_id").alias("_kept")),
                                docs["doc_id"].eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"]))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mix_sources(docs).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 1,024, with the document each piece comes from."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def results(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Each stage's name and stored result; a stage works on what the one before kept."""
    folder = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    *_, (_, packed) = results(spark, TableSet(spark, sf_dir).table("documents"), sf_dir)
    return packed


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every stage received, rejected and passed on, per source, in documents and tokens.

    Shows which stage costs a source its text, and what the training mix is
    made of in the end. One row per ``step`` (from 1), ``stage`` and ``source``
    that the stage received. The source mix may take a document several times:
    each time counts as passed on, and only documents that it never takes are
    rejected. Packing rejects nothing and adds an end token to each document;
    there, documents that share an id count for one source.
    """
    folder = new_work_dir(spark, "corpus-report")
    with_token_counts(TableSet(spark, sf_dir).table("documents"), tokenizer_definition()).withColumn(
        "input_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    docs = spark.read.parquet(f"{folder}/documents")

    def store_totals(step: int, rows: DataFrame) -> None:
        """``rows``: source, times that a document is passed on, its tokens, and an end token or none."""
        rows.groupBy("source").agg(
            F.count("*").alias("documents_kept"), F.sum("n_tokens").alias("tokens_kept"), F.sum("times").alias("documents_out"),
            F.sum(F.col("times") * (F.col("n_tokens") + F.col("end"))).alias("tokens_out")).write.parquet(f"{folder}/totals/step={step}")

    def passed_on(kept: DataFrame) -> DataFrame:
        return kept.groupBy("source", "input_row", "n_tokens").agg(F.count("*").alias("times")).withColumn("end", F.lit(0))

    store_totals(0, passed_on(docs))
    stages = list(results(spark, docs, sf_dir))
    for step, (_, kept) in enumerate(stages[:-1], 1):
        store_totals(step, passed_on(kept))
    sources = docs.groupBy(F.col("doc_id").alias("id")).agg(F.min("source").alias("source"))
    firsts = stages[-1][1].where("start = 0").select("doc_id", (F.col("doc_tokens") - 1).alias("n_tokens"))
    store_totals(len(stages), firsts.join(sources, F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "source", "n_tokens", F.lit(1).alias("times"), F.lit(1).alias("end")))

    totals = spark.read.parquet(f"{folder}/totals")
    received = totals.where(F.col("step") < len(stages)).select(
        (F.col("step") + 1).alias("at"), F.col("source").alias("from"), F.col("documents_out").alias("documents_in"),
        F.col("tokens_out").alias("tokens_in"))
    counts = received.join(totals, (F.col("at") == F.col("step")) & F.col("from").eqNullSafe(F.col("source")), "left").na.fill(
        0, ["documents_kept", "tokens_kept", "documents_out", "tokens_out"])
    names = F.array(*[F.lit(name) for name, _ in stages])
    return counts.select(
        F.col("at").alias("step"), F.element_at(names, F.col("at")).alias("stage"), F.col("from").alias("source"),
        "documents_in", (F.col("documents_in") - F.col("documents_kept")).alias("documents_rejected"), "documents_out",
        "tokens_in", (F.col("tokens_in") - F.col("tokens_kept")).alias("tokens_rejected"), "tokens_out")
