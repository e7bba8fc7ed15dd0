"""Near-duplicate documents by SuperMinHash signatures.

1. A document's set holds its distinct shingles of five words. Documents with
   equal sets form a class, and only the class's first document goes on.
   Classes are numbered in the order of their first documents' ids, so texts
   that share an id stay apart.
2. SuperMinHash: each element gives every signature component a rank from a
   permutation of its own plus a random fraction, and a component keeps the
   least value. Ranks are dealt level by level, so a document is finished as
   soon as all its components are below the next level.
3. Bands of the signature form buckets. Each bucket's members are compared
   with its most central member, the one whose other buckets are fullest;
   this joins large groups of copies at a cost in proportion to their size.
4. Buckets whose members are still in several components get an exhaustive
   comparison of members in different components, in blocks of bounded size:
   first of their sketches, then of the full sets where sketches agree.
5. Every link is confirmed on the full sets; union-find joins the links.

Two documents at the threshold similarity share no band with a probability of
5e-6; at a similarity of 0.8 it is 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.tables import stored, with_position
from contrail.llm.text_arrays import Words, chunks, mix, split_words
from contrail.session import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COMPONENTS = 128
BANDS = 32
BLOCK = 500
# Five standard deviations under the matches expected at the threshold.
LEAST_MATCHES = 71

_STEP = 0xD1342543DE82EF95
_ID_BITS = 54


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle) of every distinct shingle, sorted by text."""
    h, first = words.hashes(), words.first
    counts = np.diff(first)
    rolled = np.zeros(len(h), np.uint64)
    brief = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = counts[brief].astype(np.uint64)
    for k in range(min(SHINGLE_WORDS, len(h))):
        factor = np.uint64(pow(_STEP, k + 1, 1 << 64))
        rolled[: len(h) - k] += h[k:] * factor
        longer = counts[brief] > k
        whole[longer] += h[first[brief[longer]] + k] * factor
    owner = words.text_of_word()
    complete = np.arange(len(h)) + SHINGLE_WORDS <= first[owner + 1]
    owner = np.concatenate([owner[complete], brief]).astype(np.uint64)
    ids = mix(np.concatenate([rolled[complete], whole])) >> np.uint64(64 - _ID_BITS)
    packed = np.sort(owner << np.uint64(_ID_BITS) | ids)
    packed = packed[np.diff(packed, prepend=~packed[:1]) != 0]
    return (packed >> np.uint64(_ID_BITS)).astype(np.int64), packed & np.uint64((1 << _ID_BITS) - 1)


def super_minhash(owner: np.ndarray, ids: np.ndarray, texts: int) -> np.ndarray:
    """Signatures, one row of ``COMPONENTS`` values for each text.

    Element ranks are odd-step walks through the components: each element
    visits every component once, at a uniformly distributed level.
    """
    signature = np.full((texts, COMPONENTS), np.iinfo(np.uint32).max, np.uint32)
    flat = signature.reshape(-1)
    seed = mix(ids + np.uint64(1))
    place = (seed & np.uint64(COMPONENTS - 1)).astype(np.int64)
    step = (seed >> np.uint64(7) & np.uint64(COMPONENTS - 1)).astype(np.int64) | 1
    for level in range(COMPONENTS):
        fraction = mix(seed + np.uint64((level + 1) * _STEP % (1 << 64))) >> np.uint64(39)
        value = fraction.astype(np.uint32) | np.uint32(level << 25)
        np.minimum.at(flat, owner * COMPONENTS + place, value)
        open_texts = signature.max(axis=1) >= np.uint32(min(level + 1, 127) << 25)
        going = open_texts[owner]
        if level + 1 == COMPONENTS or not going.any():
            return signature
        if not going.all():
            owner, seed, place, step = owner[going], seed[going], place[going], step[going]
        place = place + step & COMPONENTS - 1
    return signature


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        n = batch.num_rows
        owner, ids = shingle_sets(split_words(batch.column("text")))
        counts = np.bincount(owner, minlength=n)
        sums = []
        for salt in (3, 5):
            total = np.zeros(len(ids) + 1, np.uint64)
            np.cumsum(mix(ids + np.uint64(salt << 56)), out=total[1:])
            ends = np.cumsum(counts)
            sums.append((total[ends] - total[ends - counts]).view(np.int64))
        signature = super_minhash(owner, ids, n)
        parts = signature.astype(np.uint64).reshape(n, BANDS, -1)
        keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(n, 0)
        for i in range(parts.shape[2]):
            keys = mix(keys * np.uint64(_STEP) + parts[:, :, i])
        filled = counts > 0
        bounds = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
        sketch = (signature & np.uint32(255)).astype(np.uint8)
        width = np.arange(n + 1, dtype=np.int32) * COMPONENTS
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(name) for name in ("row", "doc_id", "text_hash")), pa.array(counts, pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[filled].reshape(-1).view(np.int64))),
                pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(width), pa.py_buffer(sketch.tobytes())]),
            ],
            names=["row", "doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands", "sketch"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        owner, ids = shingle_sets(split_words(batch.column("text")))
        bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), sets], names=["id", "shingles"])


def _candidates(members: pa.StructArray, key: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each member, later ones of other components whose sketches agree often enough.

    Of the buckets that two members share, only the first in band order counts.
    """
    n = len(members)
    component = members.field("component").to_numpy()
    sketch = np.frombuffer(b"".join(members.field("sketch").to_pylist()), np.uint8).reshape(n, COMPONENTS)
    bands = members.field("bands").flatten().to_numpy().reshape(n, BANDS)
    band = np.argmax(bands[0] == key)
    for i in range(n - 1):
        others = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
        matches = (sketch[others] == sketch[i]).sum(axis=1)
        near = others[matches >= LEAST_MATCHES]
        yield i, near[~(bands[near, :band] == bands[i, :band]).any(axis=1)]


def _members_with_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, lo, hi, members in zip(*(batch.column(name).to_pylist() for name in ("key", "lo", "hi")), batch.column("members")):
            ids = members.values.field("id").to_numpy()
            near = [np.append(others, i) for i, others in _candidates(members.values, key) if len(others)]
            rows += [(key, lo, hi, id_) for id_ in np.unique(ids[np.concatenate(near)]).tolist()] if near else []
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "lo", "hi", "id"])


def _links_between_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirm candidates on their full sets; of each bucket, links that join components."""
    for batch in batches:
        links = []
        for key, members in zip(batch.column("key").to_pylist(), batch.column("members")):
            members = members.values
            ids, group = members.field("id").to_pylist(), members.field("component").to_numpy().copy()
            sets = [frozenset(x) for x in members.field("shingles").to_pylist()]
            for i, others in _candidates(members, key):
                for j in others.tolist():
                    if group[i] == group[j]:
                        continue
                    shared = len(sets[i] & sets[j])
                    if 100 * shared >= SIMILARITY_PERCENT * (len(sets[i]) + len(sets[j]) - shared):
                        links.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    shared = F.size(F.array_intersect("set_of_a", "set_of_b"))
    union = F.size("set_of_a") + F.size("set_of_b") - shared
    return (
        pairs.join(sets.toDF("a", "set_of_a"), "a").join(sets.toDF("b", "set_of_b"), "b")
        .filter(100 * shared >= SIMILARITY_PERCENT * union).select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked when their sets of five-word shingles (lower-cased
    A-Z; the whole sequence if there are fewer words) have a Jaccard
    similarity of 0.75 or more. ``component_id`` is the smallest ``doc_id``
    that links lead to, and ``kept`` marks that document. Texts that are null
    or have no words are linked with nothing and kept. Repeated rows each get
    the same result. Different texts with the same ``doc_id`` are documents of
    their own, told apart by ``text_hash``; if both are in a group whose
    smallest id is theirs, only one of them is kept. Rows without a ``doc_id``
    are linked with nothing, have no ``component_id`` and are kept. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    signed = stored(
        docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            _sign,
            "row long, doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary",
        ),
        "signatures",
    )
    equal = ["set_a", "set_b", "n_shingles"]
    linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    firsts = signed.filter(linkable).groupBy(*equal).agg(F.min(F.struct("doc_id", "text_hash", "row")).alias("first"))
    classes = stored(with_position(firsts, F.col("first")).withColumnRenamed("position", "id"), "classes")
    members = stored(
        signed.filter(linkable).join(classes, equal)
        .select("id", "doc_id", "text_hash", "n_shingles", (F.col("row") == F.col("first.row")).alias("leads"), "bands", "sketch"),
        "members",
    )
    leaders = members.filter("leads")

    keyed = leaders.select("id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"))
    buckets = stored(keyed.join(shared.filter("lo < hi").select("key", "n"), "key"), "buckets")
    wanted = stored(
        leaders.select("id", "doc_id", "text_hash").join(buckets.select("id").distinct(), "id", "left_semi"), "compared"
    )
    compared = wanted.count()
    sets = stored(
        docs.join(broadcast_if_small(wanted, compared), ["doc_id", "text_hash"]).select("id", "text")
        .mapInArrow(_sets, "id long, shingles array<long>"),
        "shingle-sets",
    )
    if sets.count() > compared:
        sets = stored(sets.dropDuplicates(["id"]), "shingle-sets")

    fullness = buckets.groupBy("id").agg(F.sum(F.round(1000 * F.log2("n")).cast("long")).alias("fullness"))
    central = buckets.join(fullness, "id").groupBy("key").agg(F.max(F.struct("fullness", "id"))["id"].alias("centre"))
    pairs = (
        buckets.join(central, "key").filter("id <> centre")
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    )
    links = stored(_confirmed(pairs, sets), "links")
    joined = stored(connected_components(links), "components")

    placed = stored(
        buckets.join(joined, F.col("id") == F.col("node"), "left")
        .select("key", "id", F.coalesce("component", "id").alias("component")),
        "placed",
    )
    split = (
        placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n"))
        .filter("lo < hi").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    described = leaders.select("id", "sketch", "bands")
    described = placed.join(split, "key").join(described, "id")

    def gathered(rows: DataFrame, *more: str) -> DataFrame:
        members = F.collect_list(F.struct("id", "component", "sketch", "bands", *more)).alias("members")
        return rows.groupBy("key", "lo", "hi").agg(members)

    blocks = described.withColumn("block", block).select(
        "key", "id", "component", "sketch", "bands", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")})
    undecided = stored(
        gathered(blocks).mapInArrow(_members_with_candidates, "key long, lo int, hi int, id long"), "undecided"
    )
    rest = undecided.join(described.drop("blocks"), ["key", "id"]).join(sets, "id")
    more = stored(gathered(rest, "shingles").mapInArrow(_links_between_components, "a long, b long"), "more-links")
    if not more.isEmpty():
        joined = stored(connected_components(links.union(more)), "components")

    tops = stored(
        joined.select(F.col("component").alias("id")).distinct().join(classes, "id")
        .select(F.col("id").alias("component"), F.struct("first.doc_id", "first.text_hash").alias("top")),
        "component-tops",
    )
    linked = joined.join(broadcast_if_small(tops, tops.count()), "component").select(F.col("node").alias("id"), "top")
    first = F.coalesce("top", F.struct("first.doc_id", "first.text_hash"))
    decided = classes.join(linked, "id", "left").select("id", first.alias("top"))
    return members.join(decided, "id").select(
        "doc_id", "text_hash", "n_shingles", F.col("top.doc_id").alias("component_id"),
        (F.struct("doc_id", "text_hash") == F.col("top")).alias("kept"),
    ).union(
        signed.filter(~linkable).select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    )
