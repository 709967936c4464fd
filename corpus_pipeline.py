"""From raw documents to token ids: toxic texts, near duplicates and benchmark
passages go, secrets are blanked, and what remains is encoded.

Each stage takes (spark, documents, folder of the tables) and returns a
DataFrame. Stages are written to shared storage one by one, so a stage that
fails can be run again from the last one's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, decontamination, secret_scan, simhash, toxicity
from encore.llm.queries import fold
from encore.sources.scratch import stored
from encore.sources.store import table_path


def set_apart(docs: DataFrame) -> DataFrame:
    """doc_id, text, and `others` with all other columns in it, so that none can
    clash with a name that a stage computes."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def put_back(found: DataFrame, columns: list[str], made: tuple[str, ...] = ()) -> DataFrame:
    """The columns of the table that was `set_apart`, in their order, and those
    `made` since."""
    own = [F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`").alias(c) for c in columns]
    return found.select(*own, *made)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    labels = spark.read.parquet(table_path(folder, "labels")).where(fold() != 0)
    model = toxicity.fit(docs, labels)
    return put_back(toxicity.with_ratio(set_apart(docs), model).where(toxicity.score(model) < 0.5), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return put_back(simhash.without_near_duplicates(set_apart(docs), shingle_words=3, max_bits=2), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    found = decontamination.benchmark_hits(set_apart(docs), benchmark)
    return put_back(found.where(~decontamination.contaminated()), docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret and n_chars to match."""
    found = secret_scan.secret_spans(set_apart(docs))
    blanked = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        counted = F.when(F.size("spans") > 0, length).otherwise(F.col("others.n_chars"))
        blanked = blanked.withColumn("others", F.col("others").withField("n_chars", counted))
    return put_back(blanked, docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their BPE token ids in `token_ids`, in place of any
    column of that name."""
    found = bpe.with_token_ids(set_apart(docs), bpe.vocabulary_text())
    return put_back(found, [c for c in docs.columns if c != "token_ids"], ("token_ids",))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table, each from the files of the last."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
