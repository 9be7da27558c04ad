"""Passages that repeat across a corpus, removed wherever they come later.

A text is a sequence of units: words, or lines. A window is a fixed number of
consecutive units, and a unit goes if any window that covers it stands earlier
in the corpus too. To find such windows without sending every one of them by
its own key, each window is filed under an anchor, the smallest hash among the
shorter runs of units inside it (winnowing). Equal windows have equal anchors,
and neighbouring windows mostly share theirs, so one row carries many. Rows
that meet under an anchor are read in corpus order as a stream, so an anchor
that stands in a large part of the corpus needs no more memory than its
distinct windows. Runs of lines shorter than a window count if they have
enough words; they are filed under their own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm.corpus import read_documents, whole_texts

SMALLEST_ID = -(1 << 63)
#: Bytes kept of each window's hash beside the eight of its anchor.
WINDOW_BYTES = 5
#: Stands for the last window in rows whose windows are still to be compared,
#: less the units by which they are shorter than others.
TO_COMPARE = -1000


class Units(NamedTuple):
    """How text falls into units, and how many of them make a window."""

    separators: bytes
    window: int
    #: Units in the runs among which an anchor is chosen.
    run: int
    #: Fewer units than a window count too if they have so many words.
    least_words: int | None = None

    def spans(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte offsets at which units start and end."""
        between = np.isin(np.arange(256), list(self.separators))[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], between, [True]))))
        return edges[::2], edges[1::2]


WORDS = Units(b" \t\n\v\f\r", window=20, run=6)
LINES = Units(b"\n", window=3, run=2, least_words=20)

MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    factors = np.full((2, size), [[MULTIPLIER], [pow(MULTIPLIER, -1, 1 << 64)]], dtype=np.uint64)
    factors[:, 0] = 1
    up, down = np.multiply.accumulate(factors, axis=1)
    return up, down


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for all spans at once, as differences
    of a running polynomial."""
    up, down = powers(1 << max(len(values), 1).bit_length())
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored_windows(text: bytes, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, the first window filed under each, whether the text has had
    the windows from there on before, and the hashes of all windows."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = units.spans(data)
    if len(starts) < units.window:
        none = np.zeros(0, dtype=np.uint64)
        return none, none.astype(np.int64), none.astype(bool), none
    hashes = run_hashes(BYTE_VALUES[data], starts, ends)
    at = np.arange(len(hashes))
    runs = run_hashes(hashes, at[: len(at) - units.run + 1], at[units.run - 1 :] + 1)
    anchors = smallest_within(runs, units.window - units.run + 1)
    windows = run_hashes(hashes, at[: len(anchors)], at[units.window - 1 :] + 1)
    again = np.ones(len(anchors), dtype=bool)
    again[np.unique(windows, return_index=True)[1]] = False
    changes = (again[1:] != again[:-1]) | ((anchors[1:] != anchors[:-1]) & ~again[1:])
    first = np.flatnonzero(np.concatenate(([True], changes)))
    return anchors[first], first, again[first], windows


def short_windows(text: bytes, units: Units) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of fewer units than a window, but of ``least_words`` or more: by
    how many units they are shorter, their hashes, their first units, and
    whether the text has had them before."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = units.spans(data)
    hashes = run_hashes(BYTE_VALUES[data], starts, ends)
    words = WORDS.spans(data)[0]
    before, after = np.searchsorted(words, starts), np.searchsorted(words, ends)
    for size in range(1, min(units.window - 1, len(starts)) + 1):
        first = np.flatnonzero(after[size - 1 :] - before[: len(before) - size + 1] >= units.least_words)
        windows = run_hashes(hashes, first, first + size)
        again = np.ones(len(first), dtype=bool)
        again[np.unique(windows, return_index=True)[1]] = False
        yield units.window - size, windows, first, again


def file_windows(units: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of windows by anchor. Windows that the same text has had before
    need no comparison: their rows hold no hashes but the ``last`` window, and
    go anywhere, so a text that says one thing over and over fills no group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {"anchor": [], "place": [], "version": [], "first": [], "last": []}
            windows: list[bytes] = []
            for place, version, text in zip(*(batch[c].to_pylist() for c in ("place", "version", "text"))):
                anchors, first, again, hashes = anchored_windows(text.encode(), units)
                data = hashes.view(np.uint8).reshape(-1, 8)[:, :WINDOW_BYTES].tobytes()
                ends = np.append(first[1:], len(hashes))
                spread = mixed((first + place).astype(np.uint64))
                columns["anchor"].append(np.where(again, spread, anchors).view(np.int64))
                columns["place"].append(np.full(len(first), place))
                columns["version"].append(np.full(len(first), version, dtype=np.int32))
                columns["first"].append(first.astype(np.int32))
                columns["last"].append(np.where(again, ends - 1, TO_COMPARE).astype(np.int32))
                windows += [
                    b"" if a else data[i * WINDOW_BYTES : j * WINDOW_BYTES]
                    for i, j, a in zip(first.tolist(), ends.tolist(), again.tolist())
                ]
                for shorter, hashes, first, again in short_windows(text.encode(), units) if units.least_words else ():
                    spread = mixed((first + place).astype(np.uint64))
                    columns["anchor"].append(np.where(again, spread, hashes + np.uint64(shorter)).view(np.int64))
                    columns["place"].append(np.full(len(first), place))
                    columns["version"].append(np.full(len(first), version, dtype=np.int32))
                    columns["first"].append(first.astype(np.int32))
                    columns["last"].append((np.where(again, first, TO_COMPARE) - shorter).astype(np.int32))
                    windows += [b"" if a else h.tobytes()[:WINDOW_BYTES] for h, a in zip(hashes, again.tolist())]
            if windows:
                rows = {k: np.concatenate(v) for k, v in columns.items()}
                yield pa.RecordBatch.from_pydict(rows | {"windows": pa.array(windows, pa.binary())})

    return run


def later_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows ordered by anchor, place, version and first window: the runs
    of windows that stand in an earlier text, or further up in the same."""
    last_anchor, seen = None, np.zeros((0, 4), dtype=np.int64)
    for batch in batches:
        anchor, place, version, first = (
            batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("anchor", "place", "version", "first")
        )
        if not len(anchor):
            continue
        last = batch["last"].to_numpy()
        within = batch.filter(pc.greater(batch["last"], TO_COMPARE // 2)).select(["place", "version", "first", "last"])
        if within.num_rows:
            yield within
        alike = anchor[1:] == anchor[:-1]
        shared = np.concatenate(([anchor[0] == last_anchor], alike)) | np.concatenate((alike, [True]))
        rows = np.flatnonzero(shared)
        windows = batch["windows"].take(pa.array(rows)).to_pylist()
        counts = np.array([len(w) // WINDOW_BYTES for w in windows])
        row = np.repeat(rows, counts)
        start = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        padded = np.zeros((len(row), 8), dtype=np.uint8)
        padded[:, :WINDOW_BYTES] = np.frombuffer(b"".join(windows), dtype=np.uint8).reshape(-1, WINDOW_BYTES)
        window = padded.view(np.uint64).ravel()
        key = mixed(anchor[row].view(np.uint64) + window * np.uint64(MULTIPLIER)).view(np.int64)
        known = seen if anchor[0] == last_anchor else seen[:0]
        found = np.concatenate((known, np.stack((key, place[row], version[row], start), axis=1)))
        _, index, inverse = np.unique(found[:, 0], return_index=True, return_inverse=True)
        repeated = (found[:, 1:] != found[index[inverse], 1:]).any(axis=1)[len(known) :]
        going_on = np.concatenate((np.full(len(known), anchor[0] == anchor[-1]), anchor[row] == anchor[-1]))
        firsts = np.zeros(len(found), dtype=bool)
        firsts[index] = True
        last_anchor, seen = anchor[-1], found[firsts & going_on]
        hit = np.flatnonzero(repeated)
        if len(hit):
            opens = np.concatenate(([True], (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)))
            closes = np.concatenate((opens[1:], [True]))
            yield pa.RecordBatch.from_pydict({
                "place": place[row[hit[opens]]],
                "version": version[row[hit[opens]]].astype(np.int32),
                "first": start[hit[opens]].astype(np.int32),
                "last": (start[hit[closes]] + last[row[hit[closes]]] - TO_COMPARE).astype(np.int32),
            })


def repeated_runs(texts: DataFrame, units: Units) -> DataFrame:
    """For each ``place`` and ``version`` with repeats, ``runs``: first and
    last window of every run that stands earlier in the corpus too."""
    filed = texts.mapInArrow(
        file_windows(units), "anchor bigint, place bigint, version int, first int, last int, windows binary"
    )
    ordered = filed.repartition("anchor").sortWithinPartitions("anchor", "place", "version", "first")
    repeats = ordered.mapInArrow(later_repeats, "place bigint, version int, first int, last int")
    return repeats.groupBy("place", "version").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def covered(runs: list[dict] | None, n_units: int, window: int) -> list[bool]:
    """Which units the windows of ``runs`` cover."""
    change = np.zeros(n_units + 1, dtype=np.int64)
    for run in runs or ():
        change[run["first"]] += 1
        change[run["last"] + window] -= 1
    return (np.cumsum(change[:-1]) > 0).tolist()


def kept_words(text: str, runs: list[dict] | None) -> tuple[int, int, str]:
    words = text.encode().split()
    gone = covered(runs, len(words), WORDS.window) if runs else []
    kept = [w for w, g in zip(words, gone) if not g] if runs else words
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def kept_lines(text: str, runs: list[dict] | None) -> tuple[int, int, str]:
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line]
    gone = {i for i, g in zip(filled, covered(runs, len(filled), LINES.window)) if g} if runs else ()
    return len(filled), len(gone), "\n".join(line for i, line in enumerate(lines) if i not in gone)


def without_repeats(docs: DataFrame, units: Units, keep: Callable[[str, list[dict] | None], tuple[int, int, str]]) -> DataFrame:
    """``doc_id, n_units, n_removed, kept`` for every row.

    Earlier means a smaller id, or further up in the same text. A null text
    counts as empty. A null id comes before all others. Repeated rows are one
    document and get the same result; different texts under one id are
    different documents, in a fixed order."""
    texts = whole_texts(docs).select(
        "doc_id", "text",
        F.coalesce("doc_id", F.lit(SMALLEST_ID)).alias("place"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 24)).cast("int").alias("version"),
    )
    runs = repeated_runs(texts.select("place", "version", "text"), units)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [keep(text, runs) for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_units": pa.array([n for n, _, _ in kept], pa.int64()),
                "n_removed": pa.array([n for _, n, _ in kept], pa.int64()),
                "kept": pa.array([text for _, _, text in kept], pa.string()),
            })

    joined = texts.join(runs, ["place", "version"], "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(run, "doc_id bigint, n_units bigint, n_removed bigint, kept string")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word in a passage of 20 words or more that stands earlier."""
    return without_repeats(docs, WORDS, kept_words)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove every run of three lines or more that stands earlier, and of one
    or two lines if it has 20 words or more; empty lines don't count and stay."""
    return without_repeats(docs, LINES, kept_lines)


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts of every document before and after, and a digest of what
    stays."""
    kept = without_repeated_passages(read_documents(spark, source_dir))
    return kept.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", digest(F.col("kept")).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without line runs that stand earlier."""
    kept = without_repeated_lines(read_documents(spark, source_dir))
    return kept.select("doc_id", F.col("n_units").alias("n_lines"), "n_removed", F.col("kept").alias("text"))
