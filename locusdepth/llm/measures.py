"""Surface measures of whole texts for quality rules, computed in Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from locusdepth.llm import words as W

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters",
            "n_capitals", "n_marks", "n_punctuation")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?|{}[]\\=~^_"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
WINDOW = 3


def _of(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(chars)] = 1
    return table


_COUNTED = {
    "n_symbols": _of(SYMBOLS), "n_marks": _of(MARKS), "n_punctuation": _of(PUNCTUATION),
    "n_capitals": _of(bytes(range(65, 91))), "n_letters": _of(bytes([*range(65, 91), *range(97, 123)])),
    # every UTF-8 character has one byte that does not continue another
    "word_chars": np.array([W._IS_WORD[b] and b & 0xC0 != 0x80 for b in range(256)], np.int64),
}


def _seen_before(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (row, key): whether an equal pair stands earlier, and whether one stands anywhere else."""
    together = W.mix(keys + W.mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(together, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = together[order][1:] == together[order][:-1]
    earlier, elsewhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order] = same[:-1]
    elsewhere[order] = same[:-1] | same[1:]
    return earlier, elsewhere


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text of a column; a null text has none of anything."""
    data, offsets = W.text_bytes(column)
    rows = len(offsets) - 1
    words, first, starts, _ = W.word_hashes(data, offsets)
    out = {"n_words": np.diff(first)}
    for name, table in _COUNTED.items():
        out[name] = np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets])

    # Lines, each with the hash of its exact bytes; only lines with a word count.
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    cuts = cuts[cuts < len(data)]
    ends = np.append(cuts[1:], len(data))
    held = np.searchsorted(starts, ends) > np.searchsorted(starts, cuts)
    if len(cuts):
        coded = np.where(data == 10, np.uint64(0), W._MIXED[data])
        sums = np.add.reduceat(coded * W._power(W._STEP, len(data)), cuts) * W._power(W._BACK, len(data))[cuts]
    else:
        sums = np.zeros(0, np.uint64)
    line_row = np.searchsorted(offsets, cuts, "right") - 1
    line_row, sums = line_row[held], sums[held]
    out["n_lines"] = np.bincount(line_row, minlength=rows)
    out["n_dup_lines"] = np.bincount(line_row[_seen_before(sums, line_row)[0]], minlength=rows)

    # Words inside a window of three that stands at least twice in the text.
    row_of = np.repeat(np.arange(rows), out["n_words"])
    windows, begin = W.shingles(words, first, WINDOW, short=False)
    window_row = np.repeat(np.arange(rows), np.diff(begin))
    place = np.arange(len(windows)) - begin[window_row] + first[window_row]
    place = place[_seen_before(windows, window_row)[1]]
    covered = np.zeros(len(words) + WINDOW, bool)
    for j in range(WINDOW):
        covered[place + j] = True
    out["n_repeat_words"] = np.bincount(row_of[covered[:len(words)]], minlength=rows)
    return out


def with_measures(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (all by default) and a last column ``measures`` with :data:`MEASURES`.

    A column of ``docs`` named ``measures`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "measures"]
    held = [f for f in docs.schema if f.name in keep]
    struct = T.StructType([T.StructField(n, T.LongType()) for n in MEASURES])
    schema = T.StructType([*held, T.StructField("measures", struct)])
    text = "_text"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                found = measure(part.column(text))
                found = pa.StructArray.from_arrays([pa.array(found[n], pa.int64()) for n in MEASURES], list(MEASURES))
                columns = [part.column(i) for i in range(len(held))]
                yield pa.RecordBatch.from_arrays([*columns, found], [*(f.name for f in held), "measures"])

    return docs.select(*(docs[f.name] for f in held), docs[text_col].alias(text)).mapInArrow(run, schema)
