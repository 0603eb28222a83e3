"""Jobs over a folder of stored tables: each reads its whole table and returns one row for each document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import archives, filter_audit, languages, licenses, mixing, packing, private_data, quality, sharding
from pricelens.llm import exact_duplicates as exact
from pricelens.llm import near_duplicates as near
from pricelens.session import new_run_dir

#: Weights of the training mix by domain.
MIX = {"good": 0.85, "plain": 0.15, "toxic": 0.0}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents that share 80 percent of their four-word shingles."""
    return near.near_duplicates(_table(spark, tables_dir, "documents"), near.JoinSettings(words=4))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts, white space aside."""
    return exact.exact_duplicates(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents shuffled into 40 shards whose row counts differ by one at most."""
    shards = sharding.document_shards(_table(spark, tables_dir, "documents"), shards=40)
    return shards.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 ids."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), read_tokenizer(tokenizer_dir))
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, with the terms that give it away: counts and spans."""
    found = private_data.sanitised(_table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, private_data.KINDS[:4]), F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), count("term"))


def held_out() -> Column:
    """Whether a document is kept out of what models learn from: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, predicted by a model that learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    model = languages.fit_languages(docs.where(~held_out()))
    found = languages.predict_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What web archives hold of each page, after writing, normalising and reading them."""
    folder = new_run_dir(spark, "archives")
    archives.write_archives(_table(spark, tables_dir, "pages"), f"{folder}/streams")
    archives.normalise_archives(spark, f"{folder}/streams", f"{folder}/seekable")
    return archives.read_archives(spark, f"{folder}/seekable").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents as members of the domains good, plain and toxic."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return _table(spark, tables_dir, "labels").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should appear in a training mix of given domain weights."""
    return mixing.mixed_documents(_table(spark, tables_dir, "documents"), labelled_domains(spark, tables_dir), MIX)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source of documents, in every order of applying them."""
    return filter_audit.filter_interactions(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is, by a model that learned from the labels of three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out())
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels, metadata=("n_chars",)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.license_scan(_table(spark, tables_dir, "documents")).drop("blocks")
