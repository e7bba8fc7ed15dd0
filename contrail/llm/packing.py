"""Best-fit packing of documents into sequences of several permitted lengths."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stored

CAPACITIES = (512, 1024, 2048, 4096)
PIECES_PER_GROUP = 5_000
# Length at which attention costs as much as the rest of the model.
ATTENTION_LENGTH = 16_384


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention."""
    return capacity * (1 + capacity / ATTENTION_LENGTH)


def trial_fill(room: int, counts: list[int], present: int) -> int:
    """Units of ``room`` that remaining lengths fill, the longest that fits first.

    ``counts`` has the number of pieces by length, and bit n of ``present`` is
    set while there are pieces of length n.
    """
    left = room
    while fitting := present & ((2 << left) - 1):
        length = fitting.bit_length() - 1
        left -= length * min(counts[length], left // length)
        present = fitting ^ 1 << length
    return room - left


def best_fit(lengths: list[int], capacities: tuple[int, ...]) -> list[tuple[int, int, int]]:
    """(bin, offset, capacity) of each length; all lengths are at most the largest capacity.

    Lengths are placed from long to short in the open bin that they fill
    best. If none has room, a bin opens with the capacity whose cost is least
    for each unit that a trial with the remaining lengths fills. Other bins may
    receive some of these later, so at the end every bin shrinks to the
    smallest capacity that holds its contents.
    """
    capacities = tuple(sorted(capacities))
    counts = [0] * (capacities[-1] + 1)
    for size in lengths:
        counts[size] += 1
    present = sum(1 << n for n, count in enumerate(counts) if n and count)
    room: list[int] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while a bin has r units of room
    used: list[int] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[i]
        counts[size] -= 1
        if size and not counts[size]:
            present ^= 1 << size
        if fitting := rooms >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            target = with_room[space].pop()
            if not with_room[space]:
                rooms ^= 1 << space
        else:
            space = min(
                (c for c in capacities if c >= size),
                key=lambda c: (sequence_cost(c) / max(1, size + trial_fill(c - size, counts, present)), c),
            )
            target = len(room)
            room.append(space)
            used.append(0)
        placed[i] = (target, used[target])
        used[target] += size
        if space > size:
            with_room[space - size].append(target)
            rooms |= 1 << (space - size)
    final = [next(c for c in capacities if c >= n) for n in used]
    return [(target, offset, final[target]) for target, offset in placed]


def pack_sequences(items: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Place ``items(doc_id, length)`` in training sequences.

    Returns ``doc_id, start, length, sequence, offset, capacity``: units
    ``start`` to ``start + length`` of the document lie at ``offset`` of the
    sequence. Documents longer than the largest capacity are cut into full
    pieces and a rest; other documents stay whole. Null, zero and negative
    lengths give one piece of length 0. Repeated rows are placed once each.

    Pieces are dealt by hash into groups of about ``PIECES_PER_GROUP``, packed
    independently; only a group's last few sequences can be badly filled.
    """
    most = max(capacities)
    size = F.greatest(F.coalesce("length", F.lit(0)).cast("long"), F.lit(0))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(size - 1, F.lit(0)), F.lit(most).cast("long"))
    pieces = stored(
        items.select("doc_id", size.alias("size"), F.explode(starts).alias("start"))
        .select("doc_id", "start", F.least(F.col("size") - F.col("start"), F.lit(most)).alias("length")),
        "pieces",
    )
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))

    def pack(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        found = pd.DataFrame(best_fit(group["length"].tolist(), capacities), columns=["bin", "offset", "capacity"], index=group.index)
        group["sequence"] = found["bin"] * groups + key[0]
        return group.assign(offset=found["offset"], capacity=found["capacity"])[
            ["doc_id", "no_id", "start", "length", "sequence", "offset", "capacity"]
        ]

    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)))
        # pandas would turn a column with nulls into floats and round large ids.
        .withColumns({"no_id": F.col("doc_id").isNull(), "doc_id": F.coalesce("doc_id", F.lit(0))})
        .groupBy("group")
        .applyInPandas(pack, "doc_id long, no_id boolean, start long, length long, sequence long, offset long, capacity int")
        .select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "start", "length", "sequence", "offset", "capacity")
    )
