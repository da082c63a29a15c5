"""Build packed training sequences from raw documents: ``python corpus_pipeline.py TABLES OUTPUT``.

Each stage consumes the output of the previous one. See the underlying operators for how null, empty, very long and
duplicate rows are handled. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfwork.llm.decontamination import drop_contaminated
from shelfwork.llm.encoders import read_tokenizer
from shelfwork.llm.near_duplicates import drop_near_duplicates
from shelfwork.llm.packing import assemble_sequences, pack_documents
from shelfwork.llm.quality import drop_low_quality
from shelfwork.llm.queries import read_table
from shelfwork.llm.secrets import redact_secrets
from shelfwork.llm.tokens import DEFAULT_TOKENIZER
from shelfwork.operators.scratch import materialize
from shelfwork.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on this corpus, including null and blank texts."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk each document's token ids and pack them into 2,048-token sequences. A null text uses one token."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Fails before the first stage if the tokenizer or benchmark table is missing.
    """
    read_tokenizer(None, DEFAULT_TOKENIZER)
    read_table(spark, sf_dir, "benchmark")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    arguments = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus-pipeline"), arguments.tables)
    ).write.parquet(arguments.output)
