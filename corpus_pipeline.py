"""Training-corpus pipeline: from raw documents to token ids.

Each stage reads what the one before it wrote, so a stopped run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgraph.llm import decontamination, line_quality, near_duplicates, sentence_pieces, toxicity
from reelgraph.session import workspace
from reelgraph.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents below the toxicity threshold."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic")
    return toxicity.drop_toxic(docs, toxicity.learn_lexicon(docs.select("doc_id", "text"), labels))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules, without their failing lines."""
    return line_quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids with their byte spans."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.read_model())


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written under the checkpoint folder."""
    folder = workspace(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
