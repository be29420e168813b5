"""From raw documents to sharded training text, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on; :func:`run` writes each stage's result as Parquet and reads it again for
the next one, so a stage that fails can be repeated from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import decontamination, jobs, mixing, quality_rules, sharding, similarity_join
from turnstile.llm.words import count_words
from turnstile.session import checkpoint_dir, new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents with too little text, and those that rules learned from the labelled ones reject.

    A null text is an empty one and goes; equal rows share their fate.
    """
    checkpoint_dir(spark)
    labels = jobs.read(spark, data_dir, "labels").select(F.col("doc_id").alias("label_id"), "quality").where("quality is not null")
    labelled = docs.select("doc_id", "text").join(labels, F.col("doc_id") == F.col("label_id"))
    counted = quality_rules.text_statistics(labelled, "text").drop("text").checkpoint()
    rules = quality_rules.learn_rules(*quality_rules.count_labels(counted.where(~quality_rules.too_little_text()), "quality", "doc_id"))
    measured = quality_rules.text_statistics(docs.select(F.struct("*").alias("row"), "text"), "text").drop("text")
    # A filter isn't moved below a generator, so the statistics are computed once, not anew in every condition.
    judged = measured.select("row", F.inline(F.array(F.struct(*measured.drop("row").columns))))
    return judged.where(~quality_rules.too_little_text() & quality_rules.passes(rules)).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal and similar texts."""
    checkpoint_dir(spark)
    return similarity_join.keep_one_per_class(docs, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    checkpoint_dir(spark)
    items = jobs.benchmark_items(jobs.read(spark, data_dir, "benchmark"))
    # Ids may be null or shared by different texts.
    key = F.concat_ws(":", F.md5(F.coalesce("text", F.lit("")).cast("binary")), F.col("doc_id").cast("string"))
    keyed = docs.select(F.struct("*").alias("row"), "text", key.alias("key"))
    found = decontamination.find_benchmark_items(keyed, "key", "text", items, "item_id", "question", "answer")
    return keyed.join(found.select("key"), "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents until every source has its share of the mixture."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", count_words(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized, "source", "size", "doc_id", mixing.cycled_weights((5, 2, 1)), share=1.5, most_epochs=2)
    return mixed.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document a shard out of 40 and a slot in it."""
    return sharding.assign_shards(docs, "doc_id", 40)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = jobs.read(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
