"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns a DataFrame; all but the last return the columns of ``documents``.
``run`` applies them one after the other, writing each result as Parquet and
reading it again, so a lost executor never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.boilerplate_lines import remove_boilerplate_lines
from contrail.llm.mixing import repetitions, source_targets
from contrail.llm.near_duplicates import near_duplicates
from contrail.llm.packing import pack_sequences
from contrail.llm.tables import stored, word_count
from contrail.llm.toxicity import learn_grammar, score_toxicity
from contrail.session import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the clause grammar, learned from all labels, scores at 0.5 or more."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    grammar = learn_grammar(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, grammar, keep=COLUMNS).filter("score < 0.5").select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur on three or more sources; every document stays."""
    cleaned = remove_boilerplate_lines(docs.select(*COLUMNS))
    return cleaned.withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, of the document with the smallest id, of each group of near duplicates."""
    keys = ["doc_id", "text_hash"]
    decided = stored(near_duplicates(docs), "near-duplicates")
    dropped = decided.filter("not kept").select(*keys).distinct()
    repeated = stored(
        decided.filter("kept and n_shingles > 0 and doc_id is not null").groupBy(*keys).count().filter("count > 1").select(*keys),
        "repeated-rows",
    )
    rows = docs.select(*COLUMNS, F.xxhash64("text").alias("text_hash"))
    single = rows.join(dropped.union(repeated), keys, "left_anti").select(*COLUMNS)
    if repeated.isEmpty():
        return single
    return single.union(rows.join(repeated, keys, "left_semi").dropDuplicates(keys).select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights.

    Rows without an id are drawn by their text.
    """
    sized = docs.select(
        *COLUMNS, word_count(F.col("text")).alias("size"), F.coalesce("doc_id", F.xxhash64("text")).alias("key")
    )
    copies = repetitions(sized, source_targets(sized), "key").filter("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' words in training sequences of several lengths."""
    return pack_sequences(docs.select("doc_id", word_count(F.col("text")).alias("length")))


STAGES = [
    ("toxicity", drop_toxic),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
