"""From raw documents to token ids, in five stages.

Each stage takes the rows that the stage before it has kept, written as Parquet and read again, so a stage can be
run anew without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.llm.byte_pairs import tokenized_corpus
from termweave.llm.exact_copies import without_copies
from termweave.llm.mixing import mixed_corpus
from termweave.llm.near_copies import without_near_copies
from termweave.llm.tables import read_documents
from termweave.llm.toxicity import without_toxic
from termweave.session import materialize

STAGES = [
    ("drop toxic documents", without_toxic),
    ("drop exact copies", without_copies),
    ("drop near copies", without_near_copies),
    ("mix sources to target weights", mixed_corpus),
    ("encode with byte pairs", tokenized_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns doc_id, token count, digests, ids and position of each document left, in training order."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs.orderBy("position")
