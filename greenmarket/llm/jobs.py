"""One function per job: it reads its tables from a folder and returns the whole result."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmarket.llm import chat, codes, decontamination, forest, packing, quality, repeats, search, secrets, simhash, token_files, toxicity
from greenmarket.sources.warehouse import scratch_folder


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """The fold of a document, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    docs, labels = (_read(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.where(_fold(3) != 1))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs, labels = (_read(spark, folder, t) for t in ("documents", "labels"))
    model = quality.train(docs, labels.where(_fold(5) != 0))
    scored = quality.score(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it found."""
    return decontamination.contained_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a secret in the documents, with its score and verdict."""
    return secrets.scan(_read(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by inner product for every fiftieth vector."""
    vectors = search.quantised(_read(spark, folder, "embeddings"), "embedding", 256)
    return search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as chat training text from each speaker's point of view."""
    return chat.perspectives(_read(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 200 bytes that occur elsewhere are removed."""
    found = repeats.removed(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns each one's place, length and checksum from them."""
    path = scratch_folder(spark, "tokens")
    token_files.write(_read(spark, folder, "documents"), path)
    return token_files.digest(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return packing.pack(_read(spark, folder, "documents"), 2048)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by the share of five-word shingles in common, and the one to keep."""
    return forest.near_duplicates(_read(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every vector, its error, and the errors summed over vectors with the same label."""
    vectors = search.quantised(_read(spark, folder, "embeddings"), "embedding", 256, "label").checkpoint()
    books = codes.train(vectors)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = codes.encode(vectors, books).drop("vector").checkpoint()
    # A label can hold a large share of the rows, so rows meet their label's sum in one of several parts.
    parts = 32
    sums = (coded.groupBy("label").agg(F.sum("error").alias("label_error"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).alias("s"))
    dealt = coded.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).alias("c")
    return (dealt.join(sums, (F.col("c.part") == F.col("s.part")) & F.col("c.label").eqNullSafe(F.col("s.label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
