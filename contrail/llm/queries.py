"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.boilerplate_lines import remove_boilerplate_lines
from contrail.llm.mixing import repetitions, source_targets
from contrail.llm.near_duplicates import near_duplicates
from contrail.llm.packing import pack_sequences
from contrail.llm.quality import rate_quality
from contrail.llm.repeated_runs import collapse_runs
from contrail.llm.sharding import assign_shards
from contrail.llm.tables import stored, word_count
from contrail.llm.token_counts import count_tokens
from contrail.llm.toxicity import learn_grammar, score_toxicity
from contrail.llm.url_filter import judge_urls
from contrail.llm.vector_search import nearest_by_inner_product
from contrail.llm.whitening import covariance, fit_whitening, usable, vector_width
from contrail.session import read_table, scratch_path

SHARDS = 16
FOLDS = 5
TOKEN_LIMIT = 2048
WHITENED_COMPONENTS = 8
ALLOWED_ADDRESSES = ["com/", "www.example.com/en/"]
BLOCKED_ADDRESSES = ["example.com/en/", "net/es/", "net/fr/"]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near equal bytes; equal texts share a shard."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("text_hash"),
    )
    return assign_shards(docs, "doc_id", F.col("text_hash"), F.col("size"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = read_table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = repetitions(sized, source_targets(sized))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate_lines(docs).select("doc_id", "text", "n_lines", "n_removed")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document; the cache starts empty in the scratch folder.

    The tokenizer's folder is named by the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    counted = count_tokens(docs, tokenizer, scratch_path(spark, "token-cache"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of up to 4096 words that hold every document."""
    docs = read_table(spark, data_dir, "documents")
    return pack_sequences(docs.select("doc_id", word_count(F.col("text")).alias("length")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth vector id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(vectors, F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    rated = rate_quality(read_table(spark, data_dir, "documents"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def fold(doc_id: Column) -> Column:
    """One of five folds by the checksum of the id's decimal digits."""
    return F.crc32(doc_id.cast("string")) % FOLDS


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a grammar learned on four of five folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(fold(F.col("doc_id")) != 0)
    scored = score_toxicity(docs, learn_grammar(docs.join(labels, "doc_id")))
    return scored.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each.

    Entries are first turned into whole numbers, in steps of 1/1024, so that
    ``deviation``, the squared distance from the mean times n squared, is exact;
    it is null where it doesn't fit a long. Vectors with missing or non-finite
    entries are left out, as are those of another length than most. ``whitened``
    is null for components in which the vectors don't vary. ``identity_error``
    is measured on the result: how far its covariance is from the identity.
    """
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding").filter(usable(F.col("embedding")))
    width = vector_width(embeddings, "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000)
    vectors = stored(embeddings.filter(F.size("embedding") == width).select("vec_id", steps.alias("steps")), "embedding-steps")
    fitted = fit_whitening(vectors, "steps")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], schema)

    def exact(number: Column) -> Column:
        return number.cast("decimal(19,0)")

    sums = F.array(*[exact(F.lit(int(total))) for total in fitted.sums])
    gaps = F.zip_with("steps", sums, lambda step, total: (exact(step) * exact(F.lit(fitted.n)) - total).try_cast("decimal(19,0)"))
    zero = F.lit(0).cast("decimal(38,0)")
    deviation = F.aggregate(gaps, zero, lambda total, gap: (total + gap * gap).try_cast("decimal(38,0)")).try_cast("long")
    projected = fitted.transform(vectors.withColumn("deviation", deviation), "steps", WHITENED_COMPONENTS)
    projected = stored(projected, "whitened-embeddings")

    varying = fitted.varying(WHITENED_COMPONENTS)
    error = None
    if varying:
        means = np.array(projected.agg(*[F.avg(F.col("whitened")[i]) for i in range(varying)]).first(), float)
        values = projected.select(F.slice("whitened", 1, varying).alias("whitened"))
        error = float(np.abs(covariance(values, "whitened", fitted.n, means) - np.eye(varying)).max())
    explained = [None if np.isnan(share) else float(share) for share in fitted.explained()[:WHITENED_COMPONENTS]]
    shares = F.array(*[F.lit(share).cast("double") for share in explained])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each text in ``docs(doc_id, text)``, with checksums of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
    )))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")
    found = collapse_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def judged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by a short list of rules and by its words."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, ALLOWED_ADDRESSES, BLOCKED_ADDRESSES).select("page_id", "host", "path", "rule", "verdict", "score")
