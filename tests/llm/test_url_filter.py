"""Address filter: parts of addresses, rules, splitting of names and learned words.

The addresses are made up for the tests; example domains belong to nobody.
"""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from contrail.llm.url_filter import best_split, host_of, judge_urls, matching_rule, path_of

ALLOW, BLOCK = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"]


def test_host_and_path(spark):
    cases = {
        "https://WWW.Example.com/En/a?b=/c#d": ("www.example.com", "/En/a"),
        "http://É.example/x": ("É.example".replace("E", "e"), "/x"),
        "http://a.example?q=http://b.example/": ("a.example", ""),
        "ftp://a.example#top": ("a.example", ""),
        "see\nhttp://a.example/b\nc": ("a.example", "/b\nc"),
        "no address": ("", ""), "": ("", ""), None: ("", ""), "://": ("", ""), ":///p": ("", "/p"),
    }
    df = spark.createDataFrame([(url,) for url in cases], "url string")
    found = df.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).collect()
    assert {r.url: (r.host, r.path) for r in found} == cases


def test_longest_rule_wins(spark):
    cases = {
        ("a.com", "/x"): "com/", ("com", "/"): "com/", ("telecom", "/"): None, ("a.com", ""): None,
        ("blog.example.com", "/en/1"): "example.com/en/", ("myexample.com", "/en/1"): "com/",
        ("m.www.example.com", "/en/1"): "www.example.com/en/", ("example.com", "/english"): "com/", ("a.net", "/es/"): "net/es/",
    }
    df = spark.createDataFrame(list(cases), "host string, path string")
    rules = matching_rule(F.col("host"), F.col("path"), [*BLOCK, *ALLOW])
    assert {(r.host, r.path): r.rule for r in df.select("host", "path", rules.alias("rule")).collect()} == cases


def test_best_split_equals_all_splits():
    costs = {"a": -2.0, "ab": -3.5, "b": -2.5, "ba": -3.0, "abba": -6.5, "cab": -4.0}
    rare = -9.0

    def cost(word):
        return max(costs.get(word, -math.inf), rare - len(word) * math.log(10) + math.log(10))

    for name in ("abba", "cabba", "xxab", "abxyba", "b", "zzzz", "bacabab"):
        known = [(i, j, costs[name[i:j]]) for i, j in itertools.combinations(range(len(name) + 1), 2) if name[i:j] in costs]
        splits = []
        for n in range(len(name)):
            for cuts in itertools.combinations(range(1, len(name)), n):
                splits.append([name[i:j] for i, j in zip((0, *cuts), (*cuts, len(name)))])
        best = max(sum(map(cost, words)) for words in splits)
        assert sum(map(cost, best_split(name, known, rare))) == pytest.approx(best)


def test_joined_names_are_judged_by_their_words(spark):
    clean = [f"https://{name}.example.org/{word}/{i}" for i in range(12) for name in ("garden", "newsroom", "riverside") for word in ("tea", "online", "win")]
    known = [f"https://{name}.example.org/x{i}" for i in range(4) for name in ("casino-win", "lucky-slots", "cheap-pills", "lucky-win-casino")]
    asked = ["http://cheappillsonline.example.net/a", "http://luckycasino.example.net", "http://gardentea.example.net/tea", "http://lucky-cheap.example.net/1"]
    rows = [(i, url) for i, url in enumerate([*clean, *known, *asked, None, "no address"])]
    rows += [(None, asked[0]), (0, clean[0])]
    df = spark.createDataFrame([(i, url, "a", 1) for i, url in rows], "page_id long, url string, host string, score int")
    result = judge_urls(df, ["com/"], ["net/es/"]).collect()
    assert len(result) == len(rows)
    blocked = {r.host for r in result if r.verdict == "block"}
    assert blocked == {url.split("/")[2] for url in known} | {f"{name}.example.net" for name in ("cheappillsonline", "luckycasino", "lucky-cheap")}
    assert {(r.host, r.rule, r.verdict) for r in result if not r.host} == {("", None, "allow")}


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "http://a.example/b"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in judge_urls(df, [], []).collect()} == {"allow"}
    assert judge_urls(df.limit(0), ALLOW, BLOCK).collect() == []
