"""Best-fit packing: as few sequences as possible, and only documents that are too long are cut.

The packing is planned on the histogram of piece lengths, which has at most
``capacity`` entries whatever the size of the corpus.  Lengths are placed longest
first, each into the sequences whose room it fills best, many sequences of equal
room at a time.  Pieces then take the planned slots by their rank among the
pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

from pyspark.sql import DataFrame

from turnstile.llm.packing import Placement, pack


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Best fit over counts: what item-by-item best fit does with the lengths in descending order."""
    placements: list[Placement] = []
    rooms: list[int] = []  # different amounts of room, ascending
    alike: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: runs of sequences, as first and number
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            fits = bisect_left(rooms, length)
            if fits < len(rooms):
                room = rooms[fits]
                first, number = alike[room].pop()
                if not alike[room]:
                    rooms.pop(fits)
            else:
                room, first, number = capacity, sequences, total
            # A sequence that takes one piece has less room than its like, so it takes the next, too.
            each = min(room // length, total - rank)
            used = min(number, (total - rank) // each)
            if room == capacity:
                sequences += used
            elif used < number:
                _open(rooms, alike, room, (first + used, number - used))
            placements.append(Placement(length, rank, rank + used * each, each, first, capacity - room))
            rank += used * each
            if room > each * length:
                _open(rooms, alike, room - each * length, (first, used))
    return placements


def _open(rooms: list[int], alike: dict[int, list[tuple[int, int]]], room: int, run: tuple[int, int]) -> None:
    if not alike[room]:
        insort(rooms, room)
    alike[room].append(run)


def pack_best_fit(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``.

    Other columns stay, but for earlier ones of these two names.  Ties and
    repeated rows take any of the slots of their length; an empty table stays empty.
    """
    return pack(pieces, capacity, plan_best_fit)
