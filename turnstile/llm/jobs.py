"""Jobs over a data folder, each taking ``(spark, data_dir)`` and returning its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    compression_model,
    decontamination,
    language,
    merkle,
    mixing,
    neighbour_quality,
    quality_rules,
    repeated_text,
    secret_ledger,
    sharding,
    similarity_join,
    source_audit,
    training_order,
)
from turnstile.llm.words import count_words, words
from turnstile.session import checkpoint_dir, new_run_dir
from turnstile.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the learned quality verdict of every document."""
    checkpoint_dir(spark)
    measured = quality_rules.text_statistics(read(spark, data_dir, "documents").select("doc_id", "text"), "text").drop("text").checkpoint()
    failed = quality_rules.too_little_text()
    labelled = measured.where(~failed).join(read(spark, data_dir, "labels").select("doc_id", "quality"), "doc_id")
    rules = quality_rules.learn_rules(*quality_rules.count_labels(labelled, "quality", "doc_id"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.passes(rules)).alias("kept"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, each distinct text scanned once."""
    ledger = new_run_dir(spark, "secret-ledger")
    found = secret_ledger.scan_versions(read(spark, data_dir, "documents").select("doc_id", "text"), "text", ledger)
    base = [rule.kind for rule in (secret_ledger.ASSIGNMENT, secret_ledger.ACCESS_KEY, secret_ledger.HEX_STRING)]

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter("findings", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of one and a half times the corpus takes of every document."""
    checkpoint_dir(spark)
    sized = read(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    mixed = mixing.mix_sources(sized, "source", "size", "doc_id", mixing.cycled_weights((5, 2, 1)), share=1.5, most_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard out of 40 and a slot in it for every document, shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(slim, "doc_id", 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and strength of the match.

    The benchmark has no separate answers, so the halves of an item stand in
    for question and answer.
    """
    checkpoint_dir(spark)
    return decontamination.find_benchmark_items(
        read(spark, data_dir, "documents"), "doc_id", "text", benchmark_items(read(spark, data_dir, "benchmark")), "item_id", "question", "answer"
    )


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items cut in two halves, ``question`` and ``answer``."""
    half = F.ceil(F.size("words") / 2).cast("int")
    return benchmark.select("item_id", words(F.col("text")).alias("words")).select(
        "item_id",
        F.array_join(F.slice("words", F.lit(1), half), " ").alias("question"),
        F.array_join(F.slice("words", half + 1, F.size("words")), " ").alias("answer"),
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, linked at a similarity of 0.8 over runs of five words."""
    checkpoint_dir(spark)
    return similarity_join.similarity_classes(read(spark, data_dir, "documents"), "doc_id", "text").drop("id", "component")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a byte model and a word model that learn from four fifths of them."""
    checkpoint_dir(spark)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    documents = read(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    scored = compression_model.score_documents(documents, "doc_id", "text", "learn")
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier strings of 100 bytes, and a digest of the rest."""
    checkpoint_dir(spark)
    cut = repeated_text.remove_repeated_text(read(spark, data_dir, "documents"), "doc_id", "text")
    size = F.octet_length("text").cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, learned from the documents' language labels."""
    checkpoint_dir(spark)
    return language.identify_languages(read(spark, data_dir, "pages"), "page_id", "url", "html", read(spark, data_dir, "documents"), "text", "lang")


def training_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as token sequences in training order; returns the index of the written shards.

    ``vocabulary`` is a ``.tiktoken`` file, by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    if vocabulary is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a .tiktoken file as vocabulary, or set TOKENIZER_DIR to the folder of byte_bpe_50k.tiktoken")
        vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = training_order.read_ranks(vocabulary)
    documents = read(spark, data_dir, "documents")
    return training_order.write_training_order(documents, "doc_id", "text", ranks, new_run_dir(spark, "training-order"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the 200 terms that each overuses most."""
    checkpoint_dir(spark)
    return source_audit.audit_sources(read(spark, data_dir, "documents"), "lang", "source", "text")


def dataset_manifest(spark: SparkSession, data_dir: str, block_levels: int = merkle.LEVELS) -> DataFrame:
    """A Merkle proof of every document, checked against texts of which a third have lost their capitals.

    Documents whose id's checksum is divisible by three are checked in lower
    case: the proof must fail where that changes the text.
    """
    checkpoint_dir(spark)
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 0
    leaves = read(spark, data_dir, "documents").select(
        "doc_id",
        F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang")).alias("tree"),
        merkle.field_digest(*map(F.col, fields), F.col("text")).alias("digest"),
        F.when(changed, merkle.field_digest(*map(F.col, fields), F.translate("text", capitals, capitals.lower()))).alias("claimed"),
    ).withColumn("claimed", F.coalesce("claimed", "digest"))
    text = lambda digest: F.lower(F.hex(digest))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(text(step["before"]), text(step["after"]))), "")
    return merkle.check_leaves(merkle.build_manifest(leaves, ["doc_id"], block_levels), "doc_id", "claimed").select(
        "doc_id",
        text(F.col("digest")).alias("leaf"),
        text(F.col("subroot")).alias("subroot"),
        text(F.col("root")).alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def neighbour_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by its labelled neighbours; a fifth of the labels is held out.

    Bad texts are rare, so a document counts as bad only if its score is under 0.3.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = read(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out)
    scored = neighbour_quality.score_quality(read(spark, data_dir, "documents"), labels, "doc_id", "text", "quality")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
