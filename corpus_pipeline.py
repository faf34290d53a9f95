"""From raw documents to training tokens, in stages.

Each stage is a function of a session, the documents that the stage before it kept, and
the folder of the other tables. Its result is written as Parquet and read again as the
next one's documents, so a run can go on from any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import queries
from vitrine.llm.benchmark_overlap import without_benchmark_text
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.source_mix import mix_sources
from vitrine.llm.toxicity import without_toxic
from vitrine.session import new_run_dir
from vitrine.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject. Those without text stay."""
    return without_toxic(docs, queries.toxicity_model(spark, root), queries.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates. Those without text or id stay, and
    rows that share an id stay or go together."""
    dropped = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark_text(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of sources takes them: not at all, once or twice."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed")).agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    taken = docs.select(F.struct("*").alias("doc")).join(copies, F.col("doc.doc_id").eqNullSafe(F.col("mixed")))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document and its place in the corpus, read from the token files."""
    return queries.tokenize(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_text),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
