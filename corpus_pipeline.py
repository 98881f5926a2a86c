"""From raw documents to a tokenised training mix, stage by stage.

Every stage takes all documents that the one before it kept.  ``run`` writes each
result as Parquet to the shared work folder and reads it again for the next stage, so
a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.llm.byte_bpe import tokenized_documents
from brewlytics.llm.exact_dedup import drop_exact_duplicates
from brewlytics.llm.mixing import mixed_documents
from brewlytics.llm.ngram_join import keep_one_of_each_group
from brewlytics.llm.toxicity import drop_toxic_documents
from brewlytics.session import run_folder

STAGES = [
    ("drop toxic documents", drop_toxic_documents),
    ("drop exact duplicates", drop_exact_duplicates),
    ("keep one of each near-duplicate group", keep_one_of_each_group),
    ("mix sources", mixed_documents),
    ("encode", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the mix made from ``documents`` in ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
