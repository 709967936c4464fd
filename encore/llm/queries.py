"""The corpus operators over a whole `documents` table, with production
settings. Each function takes (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    bpe, collocations, decontamination, language_model, mixing, quality, repeats, secret_scan, shards, simhash, token_store, toxicity,
)
from encore.sources.scratch import stored
from encore.sources.store import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its SimHash over three-word shingles and the smallest
    doc_id of its group; fingerprints link at two differing bits or fewer."""
    found = simhash.near_duplicates(documents(spark, folder), shingle_words=3, max_bits=2)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def rendezvous_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 24 equal shards and its shard if there were 25."""
    placed = shards.sharded(documents(spark, folder), 24)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.col("grown_shard").cast("int"),
    )


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts of the known kinds, a digest of
    their places, and all spans."""
    found = secret_scan.secret_spans(documents(spark, folder).select("doc_id", "text"), keep_text=False)
    known = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in 13-word windows of benchmark items,
    which items those are, and whether that makes it contaminated."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    found = decontamination.benchmark_hits(documents(spark, folder).select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "n_words", decontamination.hit_count().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def tokens_written_and_read(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, number and checksum of token ids, as read back
    from the compressed token files written for the whole table."""
    read = token_store.token_round_trip(documents(spark, folder), bpe.vocabulary_text(), end_id=1)
    return read.select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of BPE tokens, with digests of the ids and of
    the text they decode to."""
    done = bpe.with_round_trip(documents(spark, folder).select("doc_id", "text"), bpe.vocabulary_text())
    return done.drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality counts, whether it fails the basic limits on
    length and repetition, and whether it is kept."""
    found = quality.judged(documents(spark, folder).select("doc_id", F.col("text"))).drop("text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality",
    )


def fold(id_column: str = "doc_id") -> Column:
    """One of five parts that an id falls into, for held-out rows."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(5))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, by a model that has not
    seen the held-out fifth of the labels."""
    labels = spark.read.parquet(table_path(folder, "labels")).where(fold() != 0)
    model = toxicity.fit(documents(spark, folder), labels)
    scored = toxicity.with_ratio(documents(spark, folder).select("doc_id", "text"), model).drop("text")
    return scored.select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), toxicity.score(model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under a model of the corpus and under
    its word counts alone, both learned without one held-out fifth."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(fold() == 1, F.lit(False))
    found = language_model.scored(docs, docs.where(~held_out), trained=~held_out)
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes that repeat an earlier 100-byte string of the
    corpus, and a digest of the others."""
    found = repeats.with_repeats(documents(spark, folder).select("doc_id", "text"), length=100)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["start"])
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times
    the corpus, where sources weigh 5, 2 and 1 in turn and none is repeated
    more than twice."""
    rows = stored(documents(spark, folder).select("doc_id", "source", mixing.word_count().alias("size")), "sizes")
    found = mixing.mixed(rows, weights=(5, 2, 1), share=1.5, max_epochs=2)
    return found.select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most
    beyond chance."""
    docs = documents(spark, folder).select(F.col("lang").alias("language"), "text")
    found = collocations.collocations(docs, limit=2000, min_count=100, longest=5)
    return found.withColumnRenamed("language", "lang")
