"""Filters for page addresses: written rules first, learned words for the rest.

Host names often join words, as in ``cheappillsonline``. They are split again
into the most probable sequence of words, by how often each word stands alone in
other addresses. A naive Bayes model then weighs the words of host and path. It
learns from the addresses themselves: those that hold a word of ``UNWANTED`` are
examples of what to block, all others of what to allow. So it also finds blocked
addresses that hold none of these words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stored
from contrail.session import broadcast_if_small

# Words that mark gambling, pills, adult content, advertising and malware.
UNWANTED = """
    ads adserver adult betting bets casino cialis crack escort gambling hentai jackpot keygen
    lottery malware nude payday phishing pills poker porn roulette sex slots spam torrent viagra warez xxx
""".split()

LONGEST_WORD = 24
# A word that makes up more than this share of all words is frequent; there are at most 1 / share of them.
FREQUENT = 1e-4


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in small letters; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, else null; the earlier of equally long ones.

    A rule such as ``example.com/en/`` fits a host, its subdomains and the paths
    under it. Rules are a short, written list; they become one expression.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def words_of(text: Column) -> Column:
    """Runs of letters in small letters; digits and signs part words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def best_split(name: str, known: Sequence[tuple[int, int, float]], rare: float) -> list[str]:
    """The most probable words that make up ``name`` (Viterbi over word ends).

    ``known`` holds start, end and log probability of words inside it. Any other
    stretch may be an unknown word: as probable as a word seen once, ``rare``, and
    ten times less for each letter after the first.
    """
    ends: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in known:
        ends.setdefault(end, []).append((start, cost))
    best, unknown = [(0.0, 0)], (-math.inf, 0)
    for end in range(1, len(name) + 1):
        unknown = max((unknown[0] - math.log(10), unknown[1]), (best[end - 1][0] + rare, end - 1))
        best.append(max([(best[start][0] + cost, start) for start, cost in ends.get(end, [])] + [unknown]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _split(batches: Iterator[pa.RecordBatch], rare: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [
            best_split(row["name"], [(k["start"], k["end"], k["cost"]) for k in row["known"]], rare) for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))], ["name", "words"])


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, words`` for each distinct ``name``, by the word counts ``counts(word, n)``.

    Every stretch of a name that could be a word is looked up by a join, so the
    vocabulary may be of any size.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    named = names.select("name").filter(F.length("name") > 0).distinct()
    starts = named.select("name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start"))
    most = F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start"))
    stretches = starts.select("name", "start", F.explode(F.sequence(F.lit(1), most)).alias("length"))
    looked_up = stretches.withColumn("word", F.substring("name", F.col("start") + 1, F.col("length"))).join(
        counts.select("word", F.log(F.col("n") / F.lit(float(total))).alias("cost")), "word"
    )
    known = looked_up.groupBy("name").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end"), "cost")).alias("known")
    )
    empty = F.array().cast("array<struct<start:int,end:int,cost:double>>")
    rare = -math.log(total)
    return named.join(known, "name", "left").select("name", F.coalesce("known", empty).alias("known")).mapInArrow(
        lambda batches: _split(batches, rare), "name string, words array<string>"
    )


def word_counts(urls: DataFrame) -> DataFrame:
    """``word, n``: words that signs set apart in ``urls(host, path)``, and the unwanted ones.

    A label of a host that is a single run of letters may be several words, so
    only labels with a hyphen or digit count.
    """
    labels = F.filter(F.split("host", r"\."), lambda label: label.rlike(r"[^\p{L}]"))
    apart = urls.select(F.explode(F.concat(words_of(F.array_join(labels, " ")), words_of(F.col("path")))).alias("word"))
    listed = urls.sparkSession.createDataFrame([(word,) for word in UNWANTED], "word string")
    return apart.filter(F.length("word") <= LONGEST_WORD).union(listed).groupBy("word").agg(F.count("*").alias("n"))


def url_words(urls: DataFrame) -> DataFrame:
    """``host, path, n, words`` for each distinct host and path, with its number of rows."""
    distinct = stored(urls.groupBy("host", "path").agg(F.count("*").alias("n")), "url-parts")
    hosts = distinct.groupBy("host").agg(F.count("*").alias("paths"))
    names = hosts.select("host", F.posexplode(words_of(F.col("host"))).alias("place", "name"))
    pieces = stored(split_names(names, word_counts(distinct)), "host-words")
    split = names.join(pieces, "name").groupBy("host").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("place", "words"))), lambda p: p["words"])).alias("host_words")
    )
    split = stored(split, "split-hosts")
    found = distinct.join(broadcast_if_small(split, split.count()), "host", "left")
    words = F.concat(F.coalesce("host_words", F.array().cast("array<string>")), words_of(F.col("path")))
    return found.select("host", "path", "n", words.alias("words"))


def _with_weights(words: DataFrame, weights: DataFrame) -> DataFrame:
    """Join weights by word: frequent ones, which are few, by broadcast, the rest by shuffle."""
    frequent = words.join(F.broadcast(weights.filter("frequent").select("word", "weight")), "word", "left")
    rare = frequent.filter("weight is null").drop("weight").join(weights.filter("not frequent").select("word", "weight"), "word")
    return frequent.filter("weight is not null").select("id", "weight").union(rare.select("id", "weight"))


def score_urls(urls: DataFrame) -> DataFrame:
    """``host, path, score`` for each distinct pair in ``urls(host, path)``.

    The score is the log odds, by multinomial naive Bayes, that an address is
    unwanted; above 0 it more likely is. Every row counts when the model learns.
    Without any unwanted example nothing is blocked: all scores are minus infinity.
    """
    rows = url_words(urls).withColumn("bad", F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED))))
    rows = stored(rows.withColumn("id", F.xxhash64("host", "path")), "url-words")
    bad, good = rows.agg(
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)), F.coalesce(F.sum(F.when(~F.col("bad"), F.col("n"))), F.lit(0))
    ).first()
    if not bad:
        return rows.select("host", "path", F.lit(-math.inf).alias("score"))
    words = rows.select("id", "bad", "n", F.explode("words").alias("word"))
    counts = stored(words.groupBy("word").agg(
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"), F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n"))).alias("good")
    ), "url-word-counts")
    size, all_bad, all_good = counts.agg(F.count("*"), F.sum("bad"), F.sum("good")).first()
    weight = F.log((F.col("bad") + 1) / F.lit(float(all_bad + size))) - F.log((F.col("good") + 1) / F.lit(float(all_good + size)))
    frequent = F.col("bad") + F.col("good") > FREQUENT * (all_bad + all_good)
    weights = counts.select("word", weight.alias("weight"), frequent.alias("frequent"))
    scores = _with_weights(words.select("id", "word"), weights).groupBy("id").agg(F.sum("weight").alias("weight"))
    prior = math.log(bad + 1) - math.log(good + 1)
    return rows.join(scores, "id", "left").select("host", "path", (F.coalesce("weight", F.lit(0.0)) + prior).alias("score"))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], id: str = "page_id", url: str = "url") -> DataFrame:
    """``id, host, path, rule, score, verdict`` for every row of ``pages``.

    The longest fitting rule decides; where none fits, the address is blocked if
    its words are more probable among unwanted ones. Missing and malformed
    addresses have an empty host and path and are allowed. Other columns of
    ``pages`` are not used.
    """
    parts = stored(pages.select(F.col(id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")), "urls")
    scores = stored(score_urls(parts.filter("host != '' or path != ''")), "url-scores")
    rule = matching_rule(F.col("host"), F.col("path"), [*block, *allow])
    verdict = (
        F.when(F.col("rule").isin(list(block)), F.lit("block")).when(F.col("rule").isNotNull(), F.lit("allow"))
        .when(F.col("score") > 0, F.lit("block")).otherwise(F.lit("allow"))
    )
    return parts.join(scores, ["host", "path"], "left").withColumn("rule", rule).select(
        F.col("id").alias(id), "host", "path", "rule", "score", verdict.alias("verdict")
    )
