"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers read a clause word by word, each following one aspect: is
someone addressed, is the statement negated, is it reported speech. Composed,
they turn every insult or threat into a match of a certain kind, such as an
insult that is aimed at someone, or one that is only reported. Insulting word
stems and the weights of the kinds are learned from labelled documents; a
document's score combines the weights of its matches. A plain insult or threat
with nobody addressed in its clause, as in "take out the trash", is a weak sign:
only several different ones make a document toxic.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stored
from contrail.llm.text_arrays import chunks

# Labelled documents that the grammar is learned from, at most about so many.
LABELLED_SAMPLE = 20_000
STEM_LETTERS = (4, 5, 6)
MOST_CANDIDATES = 2_000
# Toxic documents that a stem must explain beyond the stems before it.
LEAST_NEW = 3
# Weight of the assumed share of toxic documents for each kind, in documents.
PRIOR_DOCUMENTS = 5.0

# Most that one plain insult or threat counts if its clause addresses nobody.
# Labels don't raise it: toxic documents hold many such words, so their share
# says little about a single one.
LONE_SHARE = 0.3

# Plain insults in English, German, French and Spanish; labels add further stems.
INSULTS = (
    "idiot stupid moron loser scum trash clown pathetic worthless disgusting dumb imbecile jerk coward filth vermin "
    "dumm trottel versager abschaum widerlich erbärmlich idiote stupide crétin minable ordure dégoûtant "
    "estúpido imbécil basura patético asqueroso cobarde"
).split()
TARGETS = "you your yours he she they them du ihr dich euch sie tu toi vous ils elles tú usted ustedes ellos ellas".split()
NEGATIONS = "not no never isn't aren't wasn't nicht kein keine nie ne pas jamais aucun nunca jamás tampoco".split()
REPORTS = "said says called calls wrote claimed sagte sagt nannte schrieb dit disait appelle écrit dijo dice llamó escribió".split()
THREATS = "kill murder shoot stab strangle töten umbringen ermorden tuer assassiner étrangler matar asesinar estrangular".split()

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CLAUSE_END = tuple(".,;:!?")
_EDGES = string.punctuation


@dataclass(frozen=True)
class Transducer:
    """Moves by word class; a match is labelled with ``label`` in the second state."""

    label: str
    turns_on: str

    def step(self, state: int, symbol: str) -> int:
        return 0 if symbol == "end" else 1 if symbol == self.turns_on else state


ASPECTS = (Transducer("aimed", "target"), Transducer("negated", "negation"), Transducer("reported", "report"))


def compose(aspects: tuple[Transducer, ...]) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]]:
    """One transition table: (state, word class) to (next state, kind of match or '')."""
    start = (0,) * len(aspects)
    table, open_states = {}, [start]
    while open_states:
        state = open_states.pop()
        for symbol in ("target", "negation", "report", "insult", "threat", "stem", "end"):
            after = tuple(a.step(s, symbol) for a, s in zip(aspects, state))
            labels = [a.label for a, s in zip(aspects, state) if s]
            table[state, symbol] = after, " ".join([*labels, symbol]) if symbol in ("insult", "threat", "stem") else ""
            if (after, "end") not in table and after not in open_states:
                open_states.append(after)
    return table


_TABLE = compose(ASPECTS)
_CLASSES = {
    word: name
    for name, words in (("insult", INSULTS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS))
    for word in words
}


def is_lone(kind: str) -> bool:
    """Whether a kind is a plain insult or threat in a clause that addresses nobody."""
    labels = kind.split()
    return bool(labels) and "aimed" not in labels and "stem" not in labels


def assumed_share(kind: str) -> float:
    """Share of toxic documents assumed for a kind before any is seen."""
    labels = kind.split()
    share = LONE_SHARE if is_lone(kind) else 0.6 if "threat" in labels else 0.9
    return share * 0.5 ** (("negated" in labels) + ("reported" in labels))


@dataclass
class Grammar:
    """Learned insulting stems, and the toxic share of documents by kind of match ('' for none)."""

    stems: set[str] = field(default_factory=set)
    shares: dict[str, float] = field(default_factory=dict)

    def matches(self, text: str) -> Counter[str]:
        """Kinds of matched clauses in a text, with how often each occurs.

        An insult is aimed if its clause addresses someone before or after it.
        Of lone insults and threats, different words are counted.
        """
        start = (0,) * len(ASPECTS)
        state, clause, found, lone = start, [], Counter(), set()

        def close() -> None:
            for kind, bare in clause:
                if state[0] and not kind.startswith("aimed"):
                    kind = f"aimed {kind}"
                if not is_lone(kind):
                    found[kind] += 1
                elif bare not in lone:
                    lone.add(bare)
                    found[kind] += 1
            clause.clear()

        for word in _WORD.findall(text.lower()):
            bare = word.strip(_EDGES)
            symbol = _CLASSES.get(bare) or ("stem" if any(bare[:n] in self.stems for n in STEM_LETTERS) else None)
            if symbol:
                state, kind = _TABLE[state, symbol]
                if kind:
                    clause.append((kind, bare))
            if word.endswith(_CLAUSE_END):
                close()
                state = start
        close()
        return found

    def share(self, kind: str) -> float:
        share = self.shares.get(kind, assumed_share(kind))
        return min(share, LONE_SHARE) if is_lone(kind) else share

    def score(self, found: Counter[str]) -> float:
        """Chance that the document is toxic if matches are independent signs of it."""
        clean = 1 - self.shares.get("", 0.0)
        for kind, times in found.items():
            clean *= (1 - self.share(kind)) ** min(times, 8)
        return 1 - clean


def _stems(text: str) -> set[str]:
    words = {word.strip(_EDGES) for word in set(_WORD.findall(text.lower()))}
    return {word[:n] for word in words for n in STEM_LETTERS if len(word) >= n}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            (toxic if label else clean).update(_stems(text or ""))
    found = list(toxic.keys() | clean.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(found, pa.string()), pa.array([toxic[x] for x in found], pa.int64()), pa.array([clean[x] for x in found], pa.int64())],
        names=["stem", "toxic", "clean"],
    )


def cover(documents: list[set[str]], least_new: int = LEAST_NEW) -> set[str]:
    """Few stems that together occur in most of the documents, the most frequent first."""
    holders: dict[str, set[int]] = defaultdict(set)
    for i, stems in enumerate(documents):
        for stem in stems:
            holders[stem].add(i)
    chosen, left = set(), {i for i, stems in enumerate(documents) if stems}
    while holders:
        stem = max(holders, key=lambda s: (len(holders[s] & left), -len(s), s))
        new = holders.pop(stem) & left
        if len(new) < least_new:
            break
        chosen.add(stem)
        left -= new
    return chosen


def learn_grammar(labelled: DataFrame, sample: int = LABELLED_SAMPLE) -> Grammar:
    """Learn from ``labelled(doc_id, text, toxic)``, copies of a text counted once.

    Of larger tables, about ``sample`` documents are used, chosen by hash. A
    stem is a candidate if at least three toxic documents and hardly any
    clean ones hold it. Among candidates, the fewest are taken that cover the
    toxic documents that plain insults and threats don't explain, so that chance
    words of copied documents are left out. Plain words never become stems.
    """
    total = labelled.count()
    part = min(1.0, sample / max(total, 1))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(part * (1 << 20)))
    chosen = stored(
        chosen.filter("text is not null and toxic is not null").withColumn("same", F.xxhash64("text"))
        .dropDuplicates(["same"]).select("text", (F.col("toxic") > 0).alias("toxic")),
        "labelled-sample",
    )
    counts = chosen.mapInArrow(_count_stems, "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    telling = counts.filter((F.col("toxic") >= LEAST_NEW) & (50 * F.col("clean") <= F.col("toxic")))
    plain = {word[:n] for word in (*INSULTS, *THREATS) for n in STEM_LETTERS}
    candidates = {r.stem for r in telling.filter(~F.col("stem").isin(*plain)).orderBy(F.desc("toxic"), "stem").limit(MOST_CANDIDATES).collect()}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = Grammar()
            stems = [[] if known.score(known.matches(text)) >= 0.5 else list(_stems(text) & candidates) for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.list_(pa.string()))], names=["stems"])

    holders = chosen.filter("toxic").select("text").mapInArrow(held, "stems array<string>").collect()
    grammar = Grammar(cover([set(r.stems) for r in holders]))

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(grammar.matches(text)) or [""] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column("toxic")], names=["kinds", "toxic"])

    seen = (
        chosen.mapInArrow(kinds, "kinds array<string>, toxic boolean")
        .select("toxic", F.explode("kinds").alias("kind")).groupBy("kind").agg(F.count("*").alias("n"), F.count_if("toxic").alias("toxic")).collect()
    )
    for row in seen:
        assumed = assumed_share(row.kind) if row.kind else 0.01
        grammar.shares[row.kind] = (row.toxic + PRIOR_DOCUMENTS * assumed) / (row.n + PRIOR_DOCUMENTS)
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (by default ``doc_id``) and ``score``, from 0 to 1, for each row of ``docs``.

    Whole texts are read. A null or empty text gets the share of toxic
    documents among those without a match. Repeated rows score alike.
    """
    suspicious = re.compile("|".join(map(re.escape, sorted(grammar.stems | {*INSULTS, *THREATS}))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unmatched = grammar.score(Counter())
        for batch in chunks(batches):
            scores = [
                grammar.score(grammar.matches(text)) if text and suspicious.search(text.lower()) else unmatched
                for text in batch.column("text").to_pylist()
            ]
            columns = [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], names=[*keep, "score"])

    keep = keep or ["doc_id"]
    schema = docs.select(*keep).withColumn("score", F.lit(0.0)).schema
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, schema)
