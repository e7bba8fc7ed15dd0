"""Token counts of documents through a cache of already counted texts."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stored
from contrail.llm.text_arrays import chunks
from contrail.session import broadcast_if_small, path_exists

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
# Words whose token counts a worker process remembers, about 130 MB.
REMEMBERED_WORDS = 1_000_000

_remembered: dict[str, dict[bytes, int]] = {}


def words_to_counts(tokenizer, texts: list[str | None], known: dict[bytes, int]) -> list[int]:
    """Token count of each text, as the sum over its words.

    The tokenizer must replace white space by token boundaries, so that no
    token spans two words. ``known`` holds counts of words and is extended.
    """
    split = [(text or "").encode().split() for text in texts]
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    new = list({word for words in split for word in words} - known.keys())
    encoded = tokenizer.encode_batch([word.decode() for word in new], add_special_tokens=False)
    known.update(zip(new, map(len, encoded)))
    return [sum(map(known.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs(doc_id, text)``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that drops white space.
    No special tokens are added; special strings inside a text are handled as
    the file says, and nothing is truncated or padded. A null text is empty
    and has no tokens.

    ``cache_path`` is a Parquet table of counts by digest of the tokenizer
    file and digest of the text with white space normalised. Texts found
    there are not encoded; of the others, each distinct one is encoded once
    and appended. The table is made if it is missing. Appends that run at the
    same time may store a count twice, which changes no result.
    """
    spark = docs.sparkSession
    blob = Path(tokenizer_path).read_text(encoding="utf-8")
    version = hashlib.sha256(blob.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(blob)

    text = F.coalesce("text", F.lit(""))
    normal = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
    docs = docs.select("doc_id", text.alias("text"))
    digests = stored(
        docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("text").alias("exact"),
                    F.unhex(F.md5(F.trim(normal))).alias("content")),
        "text-digests",
    )

    def cached() -> DataFrame:
        found = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
        return found.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    chosen = digests.groupBy("content").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), "exact")).alias("of"))
    if path_exists(spark, cache_path):
        chosen = chosen.join(cached(), "content", "left_anti")
    misses = stored(chosen.select("of.*", "content"), "cache-misses")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        known = _remembered.setdefault(version, {})
        for batch in chunks(batches):
            counts = words_to_counts(tokenizer, batch.column("text").to_pylist(), known)
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    (
        docs.withColumns({"id": F.coalesce("doc_id", F.lit(-1)), "exact": F.xxhash64("text")})
        .join(broadcast_if_small(misses, misses.count()), ["id", "exact"])
        .select("content", "text").mapInArrow(encode, "content binary, n_tokens long")
        .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # repeated rows come more than once
        .select(F.lit(version).alias("tokenizer"), "content", "n_tokens")
        .write.mode("append").parquet(cache_path)
    )
    counts = cached()
    return digests.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
