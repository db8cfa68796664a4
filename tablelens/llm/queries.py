"""The corpus operators applied to the tables of a folder.

Every function takes the session and the folder and returns one row for each
document (or page) with the operator's findings.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tablelens.llm import blob_ledger, bpe, importance, interpolation, mixing, orchard, page_wrappers, repetition, resharding, set_join, simhash, spotsigs, toxicity
from tablelens.llm.storage import saved, shared_folder

BASE_KINDS = ("assign", "access", "hex")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether it is varied enough to keep."""
    return repetition.repetition_report(_table(spark, folder, "documents"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest document id among its near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every draw of the documents in a mixture that evens out the sources, each repeated at most twice."""
    return mixing.mixture(_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = blob_ledger.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(text(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        text(F.col("found")).alias("spans"),
    )


def byte_pair_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = bpe.encode_and_decode(_table(spark, folder, "documents"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents moved from shards by source to eight shards of nearly equal bytes, as the new shards' files hold them."""
    docs = _table(spark, folder, "documents")
    docs = docs.withColumn("mark", F.xxhash64(*docs.columns))
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")
    old = F.pmod(F.xxhash64("source"), F.lit(8)).cast("int")
    placed = saved(resharding.reshard(saved(docs.select("doc_id", old.alias("shard"), size.alias("size"), "mark")), 8))
    shards = f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}"
    written = resharding.rewrite_affected(docs, placed, shards)
    schema = StructType([*docs.schema, StructField("slot", LongType()), StructField("new_shard", IntegerType())])
    rows = spark.read.schema(schema).parquet(shards)
    if len(written) < 8:  # the other shards stay where they are
        rows = rows.unionByName(resharding.placed_rows(docs, placed.where(~F.col("shard").isin(written))))
    return rows.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("new_shard").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies, and how alike a half-replaced copy and the next document are."""
    checked = spotsigs.edit_check(_table(spark, folder, "documents"))
    measured = checked.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        spotsigs.fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        spotsigs.likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        spotsigs.likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
        "spots",
    )
    grouped = spotsigs.near_copies(saved(measured)).withColumn("fingerprint", spotsigs.fingerprint(F.col("spots")))
    return grouped.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "group_id")


def _fold(folds: int) -> Column:
    """The documents' fold, from a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; one fold of four is held out of the fit."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(4) != 2))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability; one fold of five is held out of the counts."""
    docs = _table(spark, folder, "documents")
    rows = docs.select(F.col("doc_id").alias("row"), (_fold(5) != 1).alias("training"), "text")
    return interpolation.score_texts(rows).select(
        F.col("row").alias("doc_id"),
        (F.pmod(F.crc32(F.col("row").cast("string").cast("binary")), F.lit(5)) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    articles = page_wrappers.extract_articles(_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the tenth drawn."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def shingle_set_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of word shingles and the smallest document id among those that share nearly all of them."""
    return set_join.similar_sets(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance from its centroid, with the inertia of the cluster and of all."""
    return orchard.cluster(_table(spark, folder, "embeddings"))
