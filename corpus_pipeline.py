"""Filter, deduplicate, mix and tokenize raw documents into a training corpus.

    spark-submit corpus_pipeline.py <folder with documents.parquet and labels.parquet> <output>

Each stage reads the full output of the previous stage. Every stage except the last preserves the
input schema, regardless of column names, and every stage returns empty output for empty input.
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.classifier import co_train, score_quality
from tallyhouse.llm.common import release_memory
from tallyhouse.llm.language import identify_language, train_language_models
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.sampling import mix_documents, assign_round_robin_weights
from tallyhouse.llm.tokens import encode_texts, forget_encoder
from tallyhouse.sources.scratch import new_scratch_path, scratch_scope


def _configure_stage(spark: SparkSession) -> None:
    release_memory(spark, clear_caches=forget_encoder)
    # Cap the Arrow batch size. The default of 10,000 rows is tens of megabytes of documents, which
    # both the JVM and the Python worker hold off-heap.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2000k")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rates as low quality or that have no words.

    Null text counts as having no words. A score of exactly 0.5 is kept, duplicate rows are kept or
    dropped together, and long texts are scored without truncation.
    """
    _configure_stage(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = co_train(docs, labels)
    return docs.where(score_quality(docs, model)["kept"])


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's languages or contain no letters.

    Detection uses only the text, so a document with a null or incorrect ``lang`` can be kept. Long
    texts are not truncated, a cost equal to the threshold is kept, and duplicate rows are kept or
    dropped together.
    """
    _configure_stage(spark)
    models = train_language_models(docs)
    return (
        identify_language(docs, models).where(~F.col("found.rejected")).select("doc.*")
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their shingles, keeping each group's smallest id.

    Exact duplicate rows collapse to one. Rows with a null id, or with null or blank text, are never
    treated as near-duplicates. Long texts are compared on all of their shingles.
    """
    _configure_stage(spark)
    return drop_near_duplicates(docs, min_percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, splitting a 150% word budget across sources by weight.

    A document sampled twice appears as two identical rows. A null source is treated as a separate
    source, null text has zero words, and duplicate rows are each sampled the same number of times.
    Documents are never split, so a very long text can make its source miss its target.
    """
    _configure_stage(spark)
    return mix_documents(
        docs, assign_round_robin_weights(docs), budget=1.5, max_epochs=2
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for every row; null text has no token ids.

    Long texts are not truncated, and duplicate rows are each encoded.
    """
    _configure_stage(spark)
    return encode_texts(
        docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_copy),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        # Delete each stage's intermediate tables as soon as its output is written.
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    with scratch_scope():
        run(session, arguments.tables).write.parquet(arguments.output)
