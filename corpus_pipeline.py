"""From raw documents to packed training sequences, one stored table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import exact_duplicates as exact
from pricelens.llm import languages, mixing, packing, queries
from pricelens.llm import near_duplicates as near
from pricelens.llm.storage import stored, with_row_key

#: Domain weights: toxic documents go, the others keep their shares.
TARGETS = {"good": None, "plain": None, "toxic": 0.0}


def _by_key(keyed: DataFrame) -> DataFrame:
    """The rows with their keys in place of their ids, for operators that tell rows apart by ``doc_id``."""
    return keyed.withColumn("doc_id", F.col("row_key")).drop("row_key")


def _firsts(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of each group: that with the smallest id, then the smallest key. Rows without an id come last.

    ``groups`` has ``row_key`` and ``group`` for every row.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("group").agg(F.min(place).alias("first"))
    first = stored(first.select("first.row_key"), "firsts")
    return keyed.join(first, "row_key", "left_semi").drop("row_key")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be found. The labels that there are teach the model."""
    keyed = with_row_key(docs)
    found = languages.predict_languages(_by_key(keyed), languages.fit_languages(docs))
    dropped = stored(found.where(F.col("lang_pred") == languages.UNKNOWN).select(F.col("doc_id").alias("row_key")), "dropped")
    return keyed.join(dropped, "row_key", "left_anti").drop("row_key")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group with identical texts."""
    keyed = with_row_key(docs)
    found = exact.exact_duplicates(_by_key(keyed))
    return _firsts(keyed, found.select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group that similar five-word shingles link."""
    keyed = with_row_key(docs)
    found = near.near_duplicates(_by_key(keyed))
    return _firsts(keyed, found.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops or repeats documents so that domains have their target weights."""
    keyed = with_row_key(docs)
    labelled = keyed.select("row_key", "doc_id").join(queries.labelled_domains(spark, sf_dir), "doc_id")
    labelled = labelled.select(F.col("row_key").alias("doc_id"), "domain")
    rates = mixing.mixed_documents(_by_key(keyed), labelled, TARGETS, nearest=True)
    changed = stored(rates.where("copies != 1").select(F.col("doc_id").alias("row_key"), "copies"), "copies")
    times = F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))).alias("_copy")
    return keyed.join(changed, "row_key", "left").select(*(keyed[c] for c in docs.columns), times).drop("_copy")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 2048 ids."""
    return packing.packed(packing.token_pieces(docs, queries.read_tokenizer()))


STAGES = [
    ("language id", language_id),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the table of documents; each reads what the one before it has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
