"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), where ``docs`` is all that the stage
before it kept, and returns a DataFrame. ``run`` writes each stage's result to
the shared folder as Parquet and reads it back for the next one. All stages but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import decontamination, line_dedup, packing, shingle_join, toxicity
from snapmart.llm.common import stored
from snapmart.llm.tokens import tokenizer_file


def _unused(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    return "x" + "_" * max(map(len, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.3, by a model trained on the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    name = _unused(docs)
    return toxicity.score(docs, model, tuple(docs.columns), name).filter(F.col(name) < 0.3).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that three or more of them share; the largest doc_id keeps them."""
    kept = line_dedup.without_repeated_lines(docs, carried=tuple(docs.columns))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, the same whenever the written table behind it is read."""
    return docs.withColumn(_unused(docs), F.monotonically_increasing_id())


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers ``dropped`` lists. The list is written first, so that
    Spark knows its size: it broadcasts a small one and doesn't shuffle the texts."""
    name = _unused(docs)
    return _numbered(docs).join(stored(dropped.toDF(name), "dropped-rows"), name, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id.

    Every row counts as a document, whether it shares its doc_id or has none.
    """
    name = _unused(docs)
    rows = _numbered(docs)
    grouped = stored(shingle_join.near_duplicates(rows.select(F.col(name).alias("doc_id"), "text"), words=5, percent=80), "near-duplicates")
    linked = grouped.groupBy("component_id").count().filter("count > 1").select("component_id")
    members = grouped.join(linked, "component_id").select(F.col("doc_id").alias(name), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", name)
    first = members.join(rows.select(name, "doc_id"), name).groupBy("component_id").agg(F.min(order)[name].alias(name))
    return _without(docs, members.join(first, name, "left_anti").select(name))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than one word in 20 stands in a window of a benchmark item; each row is judged alone."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    rows = _numbered(docs).select(F.col(_unused(docs)).alias("doc_id"), "text")
    return _without(docs, decontamination.judged(decontamination.find_items(rows, items)).filter("contaminated").select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents, laid out in sequences of at most 2048 tokens, with their ids."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed pieces of every document of ``documents`` that the stages keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
