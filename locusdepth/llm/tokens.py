"""Exact token counts of byte-level BPE tokenizers with finite-state transducers.

Counting runs two deterministic machines over the characters. The first splits
text into pieces; it has eight states, so a chunk of text is a map from the state
before it to the state after it. Chunks are mapped side by side, and a parallel
prefix scan composes the maps into the state at every chunk's start. The second
reads the characters of a piece; the transition that closes the piece emits its
number of tokens. Its states are named by a running hash of the characters since
the piece began, and a transition is compiled from the vocabulary's merges when a
text first takes it.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from locusdepth.llm import words as W

STATES = 8
CHUNK = 64
TABLE_BITS = 20

_BETWEEN, _LETTERS, _NUMBERS, _OTHERS, _PREFIX, _BLANKS, _ONE_MORE, _TWO_MORE = range(STATES)
#: Symbols: letter, number, other, last blank of a run (space or not), earlier blank, and an
#: apostrophe that may open 's 't 'm 'd or 're 've 'll.
_L, _N, _O, _SPACE, _BREAK, _INNER, _SHORT, _LONG = range(8)
_FIRST = 8  #: added to the symbol of a text's first character


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece begins) for each ``state * 16 + symbol``."""
    begin = {_L: _LETTERS, _N: _NUMBERS, _O: _OTHERS, _SPACE: _PREFIX, _BREAK: _BETWEEN, _INNER: _BLANKS,
             _SHORT: _ONE_MORE, _LONG: _TWO_MORE}
    goes_on = {(_LETTERS, _L): _LETTERS, (_NUMBERS, _N): _NUMBERS, (_BLANKS, _INNER): _BLANKS,
               (_PREFIX, _L): _LETTERS, (_PREFIX, _N): _NUMBERS}
    goes_on |= {(state, symbol): _OTHERS for state in (_OTHERS, _PREFIX) for symbol in (_O, _SHORT, _LONG)}
    goes_on |= {(_ONE_MORE, symbol): _BETWEEN for symbol in begin} | {(_TWO_MORE, symbol): _ONE_MORE for symbol in begin}
    follow, new = np.zeros(STATES * 16, np.uint8), np.ones(STATES * 16, bool)
    for state in range(STATES):
        for symbol, fresh in begin.items():
            follow[state * 16 + symbol] = goes_on.get((state, symbol), fresh)
            new[state * 16 + symbol] = (state, symbol) not in goes_on
            follow[state * 16 + _FIRST + symbol] = fresh
    return follow, new


_NEXT, _BEGINS = _machine()


@lru_cache(1)
def _classes() -> np.ndarray:
    """The symbol of every character on its own."""
    kinds = {"L": _L, "N": _N}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _O) for c in range(sys.maxunicode + 1)], np.uint8)
    # Unicode's white space.
    table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _INNER
    return table


def symbols(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The symbol of each character of texts that begin at ``starts``, from it and up to two that follow."""
    out = _classes()[chars]
    last = np.zeros(len(chars), bool)
    last[np.append(starts[1:], len(chars)) - 1] = True
    blank = out == _INNER
    final = np.flatnonzero(blank[:-1] & ~blank[1:] & ~last[:-1])
    out[final] = np.where(chars[final] == 0x20, _SPACE, _BREAK)
    quote = np.flatnonzero((chars[:-1] == 0x27) & ~last[:-1])
    after = chars[quote + 1]
    out[quote[np.isin(after, [ord(c) for c in "stmd"])]] = _SHORT
    quote = quote[quote + 2 < len(chars)]
    quote = quote[~last[quote + 1]]
    pair = chars[quote + 1].astype(np.int64) << 32 | chars[quote + 2]
    out[quote[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = _LONG
    out[starts] += _FIRST
    return out


def piece_starts(symbol: np.ndarray) -> np.ndarray:
    """Where the pieces begin: chunk maps, their prefix scan, then all chunks from their true states."""
    rows = -(-len(symbol) // CHUNK)
    columns = np.full(rows * CHUNK, _FIRST, np.uint8)
    columns[:len(symbol)] = symbol
    columns = np.ascontiguousarray(columns.reshape(rows, CHUNK).T)
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (rows, 1))
    for column in columns:
        maps = _NEXT.take(maps << 4 | column[:, None])
    reach = 1
    while reach < rows:  # afterwards each map covers all chunks up to its own
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), axis=1)
        reach *= 2
    state = np.concatenate([[_BETWEEN], maps[:-1, _BETWEEN]]).astype(np.uint8)
    begins = np.empty(columns.shape, bool)
    for column, out in zip(columns, begins):
        at = state << 4 | column
        _BEGINS.take(at, out=out)
        state = _NEXT.take(at)
    return np.flatnonzero(begins.T.ravel()[:len(symbol)])


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of a ``tokenizers`` JSON file would emit them.

    No begin or end tokens are added. An added token's string inside a text counts
    as that one token, which is the library's default.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        held = json.loads(definition)
        split = held["pre_tokenizer"] or {}
        added = held["added_tokens"]
        if (split.get("type"), split.get("use_regex", True), split.get("add_prefix_space")) != ("ByteLevel", True, False) \
                or held["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only byte-level BPE with the standard split and plain added tokens can be compiled")
        self.added = re.compile("|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))) if added else None
        self.strings = [t["content"] for t in added]
        split["use_regex"] = False
        self.pieces = Tokenizer.from_str(json.dumps(held | {"added_tokens": [], "truncation": None, "padding": None}))
        self.names = np.zeros(1 << TABLE_BITS, np.uint64)
        self.emitted = np.zeros(1 << TABLE_BITS, np.int64)

    def emit(self, names: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: str) -> np.ndarray:
        """Tokens that the closing transition of each piece emits; unknown ones are compiled."""
        slot = (names >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        out = self.emitted[slot]
        unknown = np.flatnonzero(self.names[slot] != names)
        if len(unknown):
            _, first, inverse = np.unique(names[unknown], return_index=True, return_inverse=True)
            first = unknown[first]
            found = self.pieces.encode_batch_fast([text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())],
                                                  add_special_tokens=False)
            count = np.array([len(x) for x in found], np.int64)
            out[unknown] = count[inverse]
            self.names[slot[first]], self.emitted[slot[first]] = names[first], count
        return out

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null and empty ones have none."""
        owner, extra = np.arange(len(column)), np.zeros(len(column), np.int64)
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if any(pc.any(pc.match_substring(column, s)).as_py() for s in self.strings):
            parts = [self.added.split(t) for t in column.to_pylist()]
            extra = np.array([len(p) - 1 for p in parts])
            owner = np.repeat(owner, extra + 1)
            column = pa.array([x for p in parts for x in p], pa.large_string())
        data, offsets = W.text_bytes(column)
        if not len(data):
            return extra
        text = data.tobytes().decode()
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(chars) != len(data):
            offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        held = np.flatnonzero(np.diff(offsets))
        starts = piece_starts(symbols(chars, offsets[:-1][held]))
        ends = np.append(starts[1:], len(chars))
        run = (chars.astype(np.uint64) + np.uint64(1)) * W._power(W._STEP, len(chars))
        names = W.mix(np.add.reduceat(run, starts) * W._power(W._BACK, len(chars))[starts])
        total = np.concatenate([[0], np.cumsum(self.emit(names, starts, ends, text))])
        count = np.diff(total[np.searchsorted(starts, offsets)])
        return extra + np.bincount(owner, count, len(extra)).astype(np.int64)


@lru_cache(2)
def _compiled(definition: str) -> TokenCounter:
    """One counter a worker process, so that transitions compiled for one task serve the next."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (all by default) with the text's ``n_tokens`` as last column.

    The tokenizer file is read where this is called and sent to the tasks. A column
    of ``docs`` named ``n_tokens`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    keep = [c for c in (docs.columns if keep is None else keep) if c != "n_tokens"]
    schema = T.StructType([*docs.select(*keep).schema, T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _compiled(shared.value)
        for batch in batches:
            for part in W.slices(batch, "_text"):
                count = pa.array(counter.count(part.column("_text")), pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], count], names=schema.names)

    return docs.select(*keep, docs[text_col].alias("_text")).mapInArrow(run, schema)
