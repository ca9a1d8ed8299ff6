"""Find passages that repeat themselves over and over, and leave one copy of each.

A run is a stretch of words with a period: each word equals the one a period
further on.  Runs are found with a suffix automaton, whose suffix links form a
tree.  As each word is appended, the path from its prefix to the root is accessed
as in a link-cut tree: it becomes one path that knows where its strings ended
last, and cuts off what remains of the paths it takes from.  Each segment it
takes tells that suffixes of up to some length ended a distance earlier, too.  A
distance within that length is a square, and the length tells how far left the
period holds; the last word for which the same start and period come up ends the
run.

The tree is complete before the first access, so the segments lie in stacks on
its heavy paths rather than in splay trees; what an access yields is the same.
Only passages that can hold a run at all go through the automaton: there, each
pair of words must come again within a fraction of the passage's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.texts import slices

SPACE = r"[\x20\x09-\x0D]+"
#: Periods that a run must hold at least, and its least number of words.
EXPONENT, LEAST_WORDS = 4, 6

RUNS = "runs array<struct<start:long,length:long,period:long>>"


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest lengths, and the state of each prefix."""
    steps, link, length, prefixes = [{}], [-1], [0], []
    last = 0
    for word in words:
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            found = steps[at][word]
            if length[found] > length[at] + 1:
                part = len(steps)
                steps.append(steps[found].copy())
                length.append(length[at] + 1)
                link.append(link[found])
                link[found] = part
                while at >= 0 and steps[at].get(word) == found:
                    steps[at][word] = part
                    at = link[at]
                found = part
            link[state] = found
        prefixes.append(state)
        last = state
    return link, length, prefixes


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The uppermost state of each state's heavy path."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    head = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            head[state] = head[link[state]]
    return head


def find_runs(words: list[int], exponent: int = EXPONENT, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``exponent`` periods and ``least`` words, in order."""
    link, length, prefixes = _automaton(words)
    head = _heavy_paths(link, length)
    # On each heavy path, from the bottom up: how long the strings of a segment are at most, and where they ended last.
    segments: list[list[tuple[int, int]]] = [[] for _ in link]
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        told = -1
        while state > 0:
            top = head[state]
            stack, longest, size = segments[top], length[state], 0
            while stack and size < longest:
                size, before = stack[-1]
                # A segment may go on over several heavy paths; its lowest part tells how long its strings are.
                if before != told:
                    told, period, held = before, end - before, min(size, longest)
                    if held + period >= least and held >= (exponent - 1) * period:
                        ends[before - held + 1, period] = end
                if size <= longest:
                    stack.pop()
            stack.append((longest, end))
            state = link[top]
    return sorted((start, end + 1 - start, period) for (start, period), end in ends.items())


def passages(words: np.ndarray, at: np.ndarray, exponent: int = EXPONENT) -> np.ndarray:
    """First and last word (exclusive) of the passages that may hold runs, one row each; every run lies within one.

    ``at`` are the texts' offsets in ``words``.  In a run of period q, the pair
    at each of at least (exponent - 1) * q - 1 neighbouring words comes again
    within q words.  Words for which that cannot be are dropped until all hold.
    """
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = np.flatnonzero(text[1:] == text[:-1]) if len(text) else np.zeros(0, np.int64)
    pair = words[inside].astype(np.int64) * (int(words.max(initial=0)) + 1) + words[inside + 1]
    order = np.argsort(pair, kind="stable")
    near, far = inside[order[:-1]], inside[order[1:]]
    again = (pair[order[:-1]] == pair[order[1:]]) & (text[near] == text[far])
    gap = np.zeros(len(words), np.int64)
    gap[near[again]] = (far - near)[again]
    live = np.flatnonzero(gap)
    while True:
        stretch = np.cumsum(np.diff(live, prepend=-2) > 1) - 1
        size = np.bincount(stretch)
        keep = gap[live] * (exponent - 1) <= size[stretch] + 1
        if keep.all():
            break
        live = live[keep]
    if not len(live):
        return np.zeros((0, 2), np.int64)
    first = live[np.flatnonzero(np.diff(stretch, prepend=-1))]
    last = np.minimum(first + size + (size + 1) // (exponent - 1) + 1, at[text[first] + 1])
    reach = np.maximum.accumulate(last)
    fresh = np.flatnonzero(np.append(True, first[1:] >= reach[:-1]))
    return np.stack([first[fresh], reach[np.append(fresh[1:] - 1, len(reach) - 1)]], axis=1)


def collapse(texts: pa.StringArray) -> tuple[list[list[tuple[int, int, int]]], pa.StringArray]:
    """The runs of each text, and its words, one space apart, without those that a run repeats."""
    spaced = pc.utf8_trim(pc.replace_substring_regex(texts, SPACE, " "), " ")
    split = pc.split_pattern(spaced, " ")
    flat = split.flatten()
    at = split.offsets.to_numpy().astype(np.int64)
    at -= at[0]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    words = flat.dictionary_encode().indices.to_numpy()
    drop = np.zeros(len(words), bool)
    for lo, hi in passages(words, at).tolist():
        text = int(np.searchsorted(at, lo, side="right")) - 1
        for start, length, period in find_runs(words[lo:hi].tolist()):
            runs[text].append((int(lo + start - at[text]), length, period))
            drop[lo + start + period : lo + start + length] = True
    changed = np.flatnonzero([bool(r) for r in runs])
    if not len(changed):
        return runs, spaced
    kept = flat.filter(pa.array(~drop))
    ends = np.concatenate([[0], np.cumsum(~drop)])[at].astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), kept), " ")
    return runs, pc.if_else(pa.array([bool(r) for r in runs]), joined, spaced)


def with_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``collapsed`` for rows of ``doc_id`` and ``text``.

    ``collapsed`` are the words one space apart, where each run is cut down to
    its first period.  Null and empty texts have no words and no runs; repeated
    rows stay; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in slices(batches):
            runs, collapsed = collapse(batch["text"])
            rows = [[dict(zip(("start", "length", "period"), run)) for run in sorted(some, key=lambda r: (r[0], r[2]))] for some in runs]
            yield pa.record_batch({"doc_id": batch["doc_id"], "runs": pa.array(rows, kind), "collapsed": collapsed})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(find, f"doc_id long, {RUNS}, collapsed string")
