"""Align the tokens of two tokenizers by merging the byte offsets at which they end.

The ends of the first tokenizer's tokens (A) and those of the second's (B) are two sorted lists.  Their merge is cut into
pieces of equal work: a binary search along each diagonal finds how many ends of either list lie before the cut.
All pieces are then merged side by side, each on its own, and mark the places where an A end meets an equal B end.
Such a place closes a group; counting the marks across pieces stitches groups that a cut divides.

How often two tokens are linked is counted over the whole collection, and each document is compared with these counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.staging import read_table, staged

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Merged ends of a piece.
PIECE = 512
#: Characters of text that are tokenized and merged together; a longer text is a run of its own.
RUN = 1 << 20
#: A single space between two words: no token reaches across the place before it.
SEAM = re.compile(r"(?<=\S) (?=\w)")
#: Words that byte-level patterns keep in one piece.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: Words of up to so many characters are remembered with their tokens, and so many of them in a task, the first ones it meets.
WORD, WORDS = 32, 1 << 17
#: Up to so many linked id pairs are sent to every executor to look up their counts; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
COLUMNS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>"


def merge_cuts(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonals`` merged values come from ``a``; of equal values, that of ``a`` goes first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # With only `middle` values of a, the last value taken from b would be this one.
        taken = np.zeros(len(diagonals), bool)
        taken[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def group_numbers(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A and each B token, from the ends of both in ascending order.

    A group ends where both have a token end.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, piece)
    i = merge_cuts(a, b, diagonal)
    j = diagonal - i
    left, right = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    from_a, closes = np.zeros(total, bool), np.zeros(total, bool)
    for step in range(min(piece, total)):
        n = len(diagonal) if diagonal[-1] + step < total else len(diagonal) - 1  # only the last piece may be shorter
        at, x, y = diagonal[:n] + step, i[:n], j[:n]
        take = left[x] <= right[y]
        from_a[at] = take
        closes[at] = ~take & (x > 0) & (left[x - 1] == right[y])
        x += take
        y += ~take
    group = np.cumsum(closes) - closes
    return group[from_a], group[~from_a]


class Tokenizers:
    """Both tokenizers with the bytes of all their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.b.get_piece_size())
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ]
        self.a_size, self.b_size = (np.array([len(t) for t in x], np.int64) for x in (self.a_bytes, self.b_bytes))
        # A token that holds a space after a visible character could reach across a seam.
        self.seams = not any(re.search(r"\S ", t.decode(errors="replace")) for t in self.a_bytes + self.b_bytes)
        # The byte-level pattern keeps a space and the letters after it together, so the merges can start at once.
        self.keeps_words = self.a.normalizer is None and isinstance(self.a.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        self.letters = {b: c for c, b in letters.items()}
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        # Each id as text, followed by what may stand after it in a list of groups.
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids by both tokenizers; none where either does not give back a space and the text.

        Texts are cut at their seams, and equal words are tokenized once.
        """
        cut = [(SEAM.split(t) if self.seams else [t]) if t else [] for t in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        self.known.update(zip(new, self._word_tokens(new)))
        ids = [], []
        for words in cut:
            found = [self.known[w] for w in words]
            if None in found:
                found = []
            for side, out in enumerate(ids):
                out.append(np.frombuffer(b"".join([f[side] for f in found]), np.int32))
        room = WORDS - len(self.known) + len(new)
        for i, w in enumerate(new):
            if i >= room or len(w) > WORD:
                del self.known[w]
        return ids

    def _word_tokens(self, words: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Ids of a space and each word by both tokenizers, 4 bytes each, or None where either does not give the text back."""
        plain = [self.keeps_words and LETTERS.fullmatch(w) is not None for w in words]
        others = iter(self.a.encode_batch_fast([" " + w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        merge = self.a.model.tokenize
        for word, p, b in zip(words, plain, self.b.encode(words, num_threads=1)):
            raw = b" " + word.encode()
            a = [t.id for t in merge(raw.decode("latin-1").translate(self.letters))] if p else next(others).ids
            same = b"".join([self.a_bytes[t] for t in a]) == raw and b"".join([self.b_bytes[t] for t in b]) == raw
            yield (array("i", a).tobytes(), array("i", b).tobytes()) if same else None


@cache
def _tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    """Loaded once by a worker process, for all its tasks."""
    return Tokenizers(byte_level, pieces)


def _linked(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> np.ndarray:
    """A id and B id, in one number, of every two tokens that share a group."""
    groups = int(group_b[-1]) + 1
    size = np.bincount(group_b, minlength=groups)
    first = np.cumsum(size) - size
    each = size[group_a]
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return (np.repeat(a, each) << 32) | b[np.repeat(first[group_a], each) + nth]


def _aligned(byte_level: str, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(byte_level, pieces)
        tools.known.clear()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            begin = 0
            while begin < len(ids):
                part, size = [], 0
                while begin + len(part) < len(ids) and (not part or size < RUN):
                    part.append(texts[begin + len(part)].as_py() or "")
                    size += len(part[-1])
                rows = _rows(tools, part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(part)), pa.int64()), pa.array(ids[begin : begin + len(part)], pa.int64()), *rows],
                    names=[c.split()[0] for c in COLUMNS.split(", ")],
                )
                row, begin = row + len(part), begin + len(part)
    return run


def _rows(tools: Tokenizers, texts: list[str]) -> list[pa.Array]:
    """All columns but the ids, for texts whose ends are merged as one list."""
    first, second = tools.tokens(texts)
    n_a, n_b = (np.array([len(t) for t in x], np.int64) for x in (first, second))
    a, b = (np.concatenate(x).astype(np.int64) for x in (first, second))
    n_groups, n_links = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    digests, pairs, links = [""] * len(texts), [[]] * len(texts), [[]] * len(texts)
    if len(a):
        # Both tokenizers cover the same bytes, so each text ends with a group.
        group_a, group_b = group_numbers(np.cumsum(tools.a_size[a]), np.cumsum(tools.b_size[b]))
        end_a, end_b = np.cumsum(n_a), np.cumsum(n_b)
        # What follows a token: 0 more of its side, 1 the B side, 2 the next group.
        after_a = np.append(group_a[1:] != group_a[:-1], True).astype(np.int64)
        after_b = np.append(group_b[1:] != group_b[:-1], True) * 2
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        codes = np.concatenate([a * 3 + after_a, b * 3 + after_b])[order]
        for i in np.flatnonzero(n_a).tolist():
            sa, sb = slice(end_a[i] - n_a[i], end_a[i]), slice(end_b[i] - n_b[i], end_b[i])
            written = "".join([tools.written[c] for c in codes[sa.start + sb.start : sa.stop + sb.stop].tolist()])
            digests[i] = hashlib.sha256(written[:-1].encode()).hexdigest()
            base = group_a[sa.start]
            n_groups[i] = group_a[sa.stop - 1] - base + 1
            found = _linked(a[sa], b[sb], group_a[sa] - base, group_b[sb] - base)
            n_links[i] = len(found)
            pairs[i], links[i] = np.unique(found, return_counts=True)
    long_lists = pa.list_(pa.int64())
    return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links), pa.array(digests, pa.string()),
            pa.array(pairs, long_lists), pa.array(links, long_lists)]


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers correspond in every row of ``docs`` (doc_id, text; other columns are not read).

    ``byte_level`` is the path of a byte-level BPE tokenizer in JSON (A), which reads a space and the text;
    ``pieces`` that of a sentencepiece model (B), which adds the space itself.  Both files are read on the driver.
    Per row: doc_id, n_a and n_b tokens, n_groups of tokens between common ends, n_links between the A and B tokens of one group,
    n_best links whose id pair occurs in as many documents as any pair of its A id, count_sum of these numbers of documents
    over all links, and groups_sha256 of the groups' ids written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that either tokenizer does not give back byte for byte, have zeros and an empty digest.
    Repeated rows count as documents of their own; texts of any length are read whole.
    """
    with open(byte_level, encoding="utf-8") as one, open(pieces, "rb") as two:
        run = _aligned(one.read(), two.read())
    rows = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, COLUMNS))
    counts = staged(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")))
    # One A id has at most as many pairs as B has tokens.
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", F.col("documents") == highest)
    few = counts.count() <= broadcast_pairs
    linked = rows.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("l")).select("row", F.col("l.pairs").alias("pair"), "l.links")
    # Beyond the limit, Spark splits the partitions of frequent pairs while it joins.
    joined = linked.join(F.broadcast(counts) if few else counts.hint("merge"), "pair")
    sums = joined.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum")
    )
    return rows.drop("pairs", "links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of all documents, with the tokenizers in the folder that TOKENIZER_DIR names."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return aligned_tokens(read_table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_LEVEL), os.path.join(tokenizers, PIECES))
