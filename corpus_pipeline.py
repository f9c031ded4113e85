"""Pipeline that turns raw documents into packed, tokenized training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last
preserve the input schema, including extra columns. Every stage processes texts of any length without
truncation, treats duplicate rows as separate documents, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shedflow.llm import language_id, mixing, queries, toxicity
from shedflow.llm.jaccard import JaccardJoin
from shedflow.llm.texts import use_small_batches
from shedflow.sources.scratch import scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages learned from ``docs``.

    Texts tied between two languages are kept; texts tied between three or more are dropped.
    """
    use_small_batches(spark)
    return language_id.filter_by_language(docs, queries.fit_language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts classified as toxic by a model trained on the corpus labels.

    A score of exactly 0.5 counts as toxic. Null and empty texts are kept.
    """
    use_small_batches(spark)
    return toxicity.drop_toxic(
        docs,
        queries.fit_toxicity_model(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per group of exact or near duplicates. Texts without words are always kept."""
    use_small_batches(spark)
    return JaccardJoin(docs).deduplicated()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so that every source, including null, meets its target.

    Null texts count as zero words. Ties between documents of equal size are broken by a seeded ordering.
    """
    return mixing.mix(
        docs, mixing.cyclic_weights(docs, queries.MIX_WEIGHTS), **queries.MIX_SETTINGS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequences with their token ids and document chunks. A document sampled twice is packed twice.

    Null texts are treated as empty and yield only the end token. Chunks of equal length are assigned in hash order.
    """
    use_small_batches(spark)
    return queries.training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the shared scratch directory under the stage's name. Its intermediate
    tables are deleted right after the write, so only one stage's intermediate tables exist at a time.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
