"""Count the tokens of a byte-level BPE vocabulary with finite-state transducers.

Two machines replace the tokenizer.  The splitter reads characters and marks where the vocabulary's pattern cuts a
text into pieces.  It has nine states, so a chunk of text is a map from nine entry states to exit states; the
chunks of many texts are mapped at once, and a parallel prefix scan that composes neighbouring maps tells each
chunk the state it starts in.  The counter is compiled from the vocabulary.  It reads the bytes of a piece, and each of
its transitions says which token ends there and so how many tokens there are by then.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.staging import read_table
from cohortlab.llm.textbytes import POWERS, mix, text_runs

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
#: Characters of a chunk that the splitter maps, and bytes after which the counter opens a new lane at the next piece.
CHUNK, LANE = 128, 256
#: The counter remembers for up to two to this power pairs of tokens whether they stay side by side.
PAIR_BITS = 21
#: Bytes of a piece up to which equal ones are looked for.
SHORT = 32
#: Bytes of text that are counted together.
RUN = 4 << 20

# Kinds of characters: those that a contraction can hold ('s 't 'm 'd, 're 've, 'll) are told apart.
SPACE, BLANK, LETTER, STMD, RV, L, E, NUMBER, OTHER, QUOTE, PADDING = range(11)
# States: what the piece so far is.  CUT: the next character opens a piece.  AFTER_RV, AFTER_L: a quote and such a letter.
CUT, IN_SPACE, IN_BLANK, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_QUOTE, AFTER_RV, AFTER_L = range(9)
#: Unicode's white space beyond category Z.
CONTROLS = "\t\n\x0b\x0c\r\x85"


def _splitter_step(state: int, kind: int) -> tuple[int, bool, bool]:
    """Next state, whether a piece opens at this character, and whether one opens at the character before."""
    if kind == PADDING:
        return state, False, False
    if state == AFTER_QUOTE and kind in (STMD, RV, L):
        return {STMD: CUT, RV: AFTER_RV, L: AFTER_L}[kind], False, False
    if (state, kind) in ((AFTER_RV, E), (AFTER_L, L)):
        return CUT, False, False
    late = state in (AFTER_RV, AFTER_L)  # no contraction after all: the letter belongs to a word
    state = IN_LETTERS if late else state
    if kind in (SPACE, BLANK):
        return (IN_SPACE if kind == SPACE else IN_BLANK), state not in (IN_SPACE, IN_BLANK), late
    piece = IN_NUMBERS if kind == NUMBER else IN_OTHERS if kind in (OTHER, QUOTE) else IN_LETTERS
    if state == IN_SPACE:
        return piece, False, True
    if state == piece or (state, piece) == (AFTER_QUOTE, IN_OTHERS):
        return piece, False, late
    return (AFTER_QUOTE if kind == QUOTE else piece), True, late or state == IN_BLANK


@cache
def _splitter() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind of every code point; next states and marks (1: here, 2: before) by state and kind."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for i in range(0x110000):
        group = unicodedata.category(chr(i))[0]
        if group in "LNZ":
            kinds[i] = {"L": LETTER, "N": NUMBER, "Z": BLANK}[group]
    for letters, kind in ((" ", SPACE), (CONTROLS, BLANK), ("stmd", STMD), ("rv", RV), ("l", L), ("e", E), ("'", QUOTE)):
        kinds[[ord(c) for c in letters]] = kind
    steps = [_splitter_step(state, kind) for state in range(9) for kind in range(11)]
    return kinds, np.array([s[0] for s in steps], np.uint8), np.array([s[1] + 2 * s[2] for s in steps], np.uint8)


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and code point of each character of valid UTF-8."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    point = data[lead].astype(np.int32)
    for low, high, size in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0xF8, 4)):
        wide = np.flatnonzero((point >= low) & (point < high) & (data[lead] >= 0xC0))
        code = data[lead[wide]].astype(np.int32) & (0x7F >> size)
        for i in range(1, size):
            code = code << 6 | (data[lead[wide] + i] & 0x3F)
        point[wide] = -code
    return lead, np.abs(point)


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether a piece opens at each byte, for the texts between ``starts`` (the last is the number of bytes)."""
    kinds, step, marks = _splitter()
    lead, point = _code_points(data)
    begin = np.searchsorted(lead, starts)
    sizes = np.diff(begin)
    chunks = -(-sizes // CHUNK)
    lanes = int(chunks.sum())
    opens = np.zeros(len(data), bool)
    if not lanes:
        return opens
    text = np.repeat(np.arange(len(sizes)), chunks)
    nth = np.arange(lanes) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    at = begin[text] + nth * CHUNK
    size = np.minimum(CHUNK, begin[text + 1] - at)
    kind = np.append(kinds[point], np.zeros(CHUNK, np.uint8))
    grid = np.ascontiguousarray(kind[at[:, None] + np.arange(CHUNK)].T)
    grid[np.arange(CHUNK)[:, None] >= size] = PADDING
    state = np.repeat(np.arange(9, dtype=np.uint8)[:, None], lanes, axis=1)
    state[:, nth == 0] = CUT
    for row in grid:
        state = step[state * np.uint8(11) + row]
    reach = 1
    while reach < chunks.max():  # each map becomes the composition of twice as many chunks
        state[:, reach:] = np.take_along_axis(state[:, reach:], state[:, :-reach], axis=0)
        reach *= 2
    entry = np.append(np.uint8(CUT), state[0, :-1])
    entry[nth == 0] = CUT
    found = np.zeros((CHUNK, lanes), np.uint8)
    for i, row in enumerate(grid):
        code = entry * np.uint8(11) + row
        found[i] = marks[code]
        entry = step[code]
    i, lane = np.nonzero(found)
    mark, character = found[i, lane], at[lane] + i
    opens[lead[character[mark & 1 > 0]]] = True
    opens[lead[character[mark & 2 > 0] - 1]] = True
    unfinished = np.isin(entry, (AFTER_RV, AFTER_L)) & (nth == chunks[text] - 1)
    opens[lead[(at + size - 1)[unfinished]]] = True
    return opens


def _byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for bytes: themselves, or else from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    """The counter, for a vocabulary in the JSON format of byte-level BPE tokenizers.

    Its states are the beginnings of tokens: the longest one that the piece's bytes so far end in.  Each state lists the tokens
    that could end there.  Exactly one of them is what BPE would leave next to the last token before it, and the transition
    changes the count from that of the place where this token begins.  Which tokens stay side by side is
    worked out by applying the merges, once for each two that meet.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letter = _byte_letters()
        raw = lambda token: bytes(letter[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        order = lambda token: self.made[token][0] if token in self.made else -1
        #: Whether every token has one merge, later than those of its parts; then merges happen in the order of their ranks.
        self.ordered = len(self.made) == len(self.ranks) and all(r > max(order(a), order(b)) for r, a, b in self.made.values())
        self.alone: dict[bytes, bool] = {}
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.names = sorted({t[:i] for t in tokens for i in range(len(t) + 1)}, key=lambda t: (len(t), t))
        number = {t: i for i, t in enumerate(self.names)}
        n = len(self.names)
        self.length = np.array([len(t) for t in self.names])
        self.next = np.zeros((n, 256), np.int32)
        ends = np.zeros(n, np.int32)  # the longest token that the state ends in
        self.shorter = np.zeros(n, np.int32)  # for a token, the next shorter one that it ends in
        suffix = [0] * n
        level = np.flatnonzero(np.append(True, self.length[1:] != self.length[:-1])).tolist() + [n]
        for begin, end in zip(level[1:], level[2:]):  # a state's row starts as that of its longest suffix, a shorter state
            for i in range(begin, end):
                name = self.names[i]
                before = number[name[:-1]]
                suffix[i] = int(self.next[suffix[before], name[-1]]) if before else 0
                self.shorter[i] = ends[suffix[i]]
                ends[i] = i if name in tokens else ends[suffix[i]]
            for i in range(begin, end):
                self.next[number[self.names[i][:-1]], self.names[i][-1]] = i
            self.next[begin:end] = self.next[suffix[begin:end]]
        self.ends = ends
        self.window = 1 << int(self.length.max()).bit_length()
        self.known = np.full(1 << PAIR_BITS, -1, np.int64)
        self.stay = np.zeros(1 << PAIR_BITS, bool)

    def merged(self, piece: bytes) -> list[bytes]:
        """The piece's tokens, by applying the merges."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether BPE turns the bytes of two tokens into just these (of ``b`` alone, if ``a`` is empty).

        Seen backwards, the merges that made the tokens undo one by one.  The parts x and y that meet at the border at each time
        must have no merge of their own that comes before the one by which x or y grew.
        """
        if b not in self.alone:
            self.alone[b] = self.merged(b) == [b]
        if not a or not self.alone[b]:
            return self.alone[b]
        if not self.ordered:
            return self.merged(a + b) == [a, b]
        never = len(self.ranks)
        x, y, x_grows, y_grows = a, b, never, never
        while True:
            rank = self.ranks.get((x, y), never)
            if rank < x_grows and rank <= y_grows and rank < never:
                return False
            x_made, y_made = self.made.get(x), self.made.get(y)
            if x_made and (not y_made or x_made[0] > y_made[0]):
                x_grows, _, x = x_made
            elif y_made:
                y_grows, y, _ = y_made
            else:
                return True

    def _side_by_side(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether BPE leaves the tokens next to each other; before is 0 where a piece begins."""
        pair = before.astype(np.int64) * len(self.names) + token
        slot = (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        known = self.known[slot] == pair
        found = self.stay[slot]
        if not known.all():
            new, back = np.unique(pair[~known], return_inverse=True)
            names = [(self.names[p // len(self.names)], self.names[p % len(self.names)]) for p in new.tolist()]
            stay = np.array([self._stay_apart(a, b) for a, b in names])[back]
            found[~known] = stay
            # Of two pairs that fall on one slot, the last stays known.
            last = {s: i for i, s in enumerate(slot[~known].tolist())}
            at = np.fromiter(last.values(), np.int64)
            slots = slot[~known][at]
            self.known[slots], self.stay[slots] = pair[~known][at], stay[at]
        return found

    def counts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens of each text between ``starts``."""
        texts = len(starts) - 1
        specials = self._specials(data, starts)
        edges = np.unique(np.concatenate([starts, specials.reshape(-1)]))
        opens = piece_starts(data, edges)
        # No piece, and so no lane, opens inside a special string.
        depth = np.zeros(len(data) + 2, np.int64)
        np.add.at(depth, specials[:, 0] + 1, 1)
        np.add.at(depth, specials[:, 1], -1)
        opens &= np.cumsum(depth[: len(data)]) <= 0
        opens[edges[:-1]] = True
        piece = np.flatnonzero(opens)
        size = np.diff(np.append(piece, len(data)))
        special = np.isin(piece, specials[:, 0])
        # Of equal short pieces, one is counted for all.
        short = np.flatnonzero((size <= SHORT) & ~special)
        long = np.flatnonzero((size > SHORT) & ~special)
        place = np.minimum(np.arange(len(data)) - np.repeat(piece, size), SHORT)
        with np.errstate(over="ignore"):
            value = mix(np.add.reduceat((data + np.uint64(1)) * POWERS[place], piece)) if len(piece) else piece
        _, first, same = np.unique(value[short], return_index=True, return_inverse=True)
        once = np.concatenate([short[first], long])
        begin = np.append(0, np.cumsum(size[once]))
        found = self._piece_counts(data[np.repeat(piece[once] - begin[:-1], size[once]) + np.arange(begin[-1])], begin)
        tokens = np.ones(len(piece), np.int64)
        tokens[short], tokens[long] = found[: len(first)][same], found[len(first) :]
        return np.bincount(np.searchsorted(starts[:-1], piece, "right") - 1, tokens, texts).astype(np.int64)

    def _piece_counts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens of each piece between ``starts``; none is empty."""
        piece = starts[:-1]
        opens = np.zeros(len(data), bool)
        opens[piece] = True
        # A lane opens at the first piece after every so many bytes.
        later = np.searchsorted(piece, np.arange(0, len(data), LANE))
        first = np.unique(piece[later[later < len(piece)]])
        size = np.diff(np.append(first, len(data)))
        order = np.argsort(-size, kind="stable")
        lane, size = first[order], size[order]
        running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
        wrap, n = self.window - 1, len(lane)
        # For the latest places of each lane: the token that ends there, and the tokens up to there.
        token, count = np.zeros((self.window, n), np.int32), np.zeros((self.window, n), np.int32)
        state, begin = np.zeros(n, np.int32), np.zeros(n, np.int64)
        total = np.zeros(len(data) + 1, np.int32)  # the tokens of a lane up to each place
        for i, n in enumerate(running):
            at = lane[:n] + i
            new = opens[at]
            begin[:n][new] = i
            state[:n] = self.next[np.where(new, 0, state[:n]), data[at]]
            row, last = np.arange(n), self.ends[state[:n]]
            while len(row):
                place = i + 1 - self.length[last]
                before = np.where(place == begin[row], 0, token[place & wrap, row])
                fits = self._side_by_side(before, last)
                done = row[fits]
                token[(i + 1) & wrap, done] = last[fits]
                count[(i + 1) & wrap, done] = count[place[fits] & wrap, done] + 1
                row, last = row[~fits], self.shorter[last[~fits]]
            total[at + 1] = count[(i + 1) & wrap, :n]
        return total[starts[1:]] - np.where(np.isin(piece, first), 0, total[piece])

    def _specials(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """First and end byte of each special string inside a text; each is one token."""
        found, raw = [], data.tobytes()
        for name in self.special:
            at = raw.find(name)
            while at >= 0:
                inside = np.searchsorted(starts, at, "right") == np.searchsorted(starts, at + len(name), "left")
                if inside:
                    found.append((at, at + len(name)))
                at = raw.find(name, at + (len(name) if inside else 1))
        return np.array(found, np.int64).reshape(-1, 2)


@cache
def _counter(vocabulary: str) -> TokenCounter:
    """The counter that a worker process compiles once and uses for all its tasks."""
    return TokenCounter(vocabulary)


def _counted(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            for first, end, data, starts in text_runs(batch.column(1), RUN):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(starts)), pa.array(counter.counts(data, starts))],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )
    return run


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_bytes (in UTF-8) and n_tokens of every row of ``docs`` (doc_id, text; other columns are not read).

    ``vocabulary`` is the path of a byte-level BPE tokenizer in JSON, read on the driver.  Special strings inside a text are one
    token each, none are added.  Null and empty texts have no bytes and no tokens.  Rows are counted one by one,
    repeated ones too; texts of any length are read whole.
    """
    with open(vocabulary, encoding="utf-8") as file:
        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _counted(file.read()), "doc_id long, n_bytes long, n_tokens long"
        )


def _appended(vocabulary: str):
    """Append to each batch, whose first column is the text, the texts' tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            found = [np.zeros(0, np.int64), *(counter.counts(data, starts) for _, _, data, starts in text_runs(batch.column(0), RUN))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(found))], names=[*batch.schema.names, "n_tokens"]
            )
    return run


def with_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with n_tokens, counted as in ``token_counts``; a column of that name is replaced."""
    docs = docs.drop("n_tokens")
    rows = docs.select(F.col("text").cast("string"), *(c for c in docs.columns if c != "text"))
    with open(vocabulary, encoding="utf-8") as file:
        counted = rows.mapInArrow(_appended(file.read()), T.StructType([*rows.schema.fields, T.StructField("n_tokens", T.LongType())]))
    return counted.select(*docs.columns, "n_tokens")


def default_vocabulary() -> str:
    """Path of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed a context of 512 tokens."""
    counts = token_counts(read_table(spark, folder, "documents"), default_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
