"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velopanel.llm.contamination import find_contamination
from velopanel.llm.mixing import mix_sources
from velopanel.llm.near_duplicates import near_duplicate_classes
from velopanel.llm.personal_data import find_personal_data
from velopanel.llm.quality import judge_quality, learn_quality
from velopanel.llm.repeats import whole_row
from velopanel.session import new_run_dir
from velopanel.sources.tables import read_table


def fit_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects."""
    scorer = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return judge_quality(docs, scorer, whole=True).filter("keep").select("row.*")


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Rows are compared under a stored key of their own. Those without an id are
    kept unless they copy another row; of rows that share an id one is kept.
    """
    path = f"{new_run_dir(spark, 'rows')}/keyed"
    rows = docs.select(F.monotonically_increasing_id().alias("key"), whole_row(docs))
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    named = near_duplicate_classes(rows.select(F.col("key").alias("doc_id"), "row.text")).toDF("key", "class_id")
    named = named.join(rows.select("key", "row.doc_id"), "key")
    smallest = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias("first")
    first = named.groupBy("class_id").agg(smallest).select("first.*")
    unnamed = F.when(F.col("unnamed"), F.col("key"))
    first = first.groupBy("doc_id", unnamed.alias("unnamed")).agg(F.min("key").alias("key"))
    return rows.join(first, "key", "left_semi").select("row.*")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items at length."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"), whole=True)
    return found.filter("not contaminated").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders in the place of personal data; ``n_chars`` follows the new text."""
    clean = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    row = F.col("row")
    for name in clean.keys() & set(docs.columns):
        row = row.withField(name, clean[name])
    return find_personal_data(docs, whole=True).select(row.alias("row")).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``taken``, the words that the mix takes of each document, repeats counted; documents it leaves out go."""
    found = mix_sources(docs, whole=True).filter("taken > 0")
    return found.select(F.col("row").withField("taken", F.col("taken")).alias("row")).select("row.*")


STAGES = [
    ("quality classifier", fit_documents),
    ("near-duplicate removal", one_of_each_class),
    ("benchmark decontamination", uncontaminated),
    ("personal data", without_personal_data),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
