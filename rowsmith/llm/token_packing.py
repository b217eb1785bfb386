"""Pack tokenised documents into sequences of fixed length with hardly any unused room.

Each task cuts its documents into pieces, fills sequences by best fit and then
improves them by local search: a document moves to, or one is exchanged for one or
two of, another underfull sequence whenever the sum of squared fills grows.  Emptied
sequences vanish.  Packing needs no shuffle: a task works through its documents in
windows and passes its few underfull sequences on to the next window.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rowsmith.llm.words import BASE, BASE_INVERSE, U64, mix, powers, slices
from rowsmith.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
#: Smaller partitions are joined until a task has about so many bytes of text.
TASK_BYTES = 16 << 20
LETTER, NUMBER, SPACE = 1, 2, 3
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    import regex

    everything = "".join(map(chr, range(0x110000)))
    table = np.zeros(0x110000, np.uint8)
    for value, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, everything):
            table[found.start():found.end()] = value
    return table


def token_words(chars: np.ndarray, at: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the words that byte-level vocabularies split text into begin.

    A word is a run of letters, of numbers or of other signs with the space before
    it; the last white-space character before a word stands apart from earlier ones.
    """
    n = len(chars)
    kind = classes[chars]
    new_text = np.zeros(n + 1, bool)
    new_text[at] = True
    run = new_text[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    begins = run.copy()
    after = np.flatnonzero(run[1:] & space[:-1] & ~new_text[1:n]) + 1
    begins[after - 1] = True
    begins[after] = chars[after - 1] != 32
    quotes = np.flatnonzero((chars == 39) & begins & run)
    for q in quotes[kind[np.minimum(quotes + 1, n - 1)] == LETTER].tolist():
        if new_text[q + 1]:
            continue
        for tail in CONTRACTIONS:
            end = q + 1 + len(tail)
            if end <= n and not new_text[q + 1:end].any() and (chars[q + 1:end] == [ord(c) for c in tail]).all():
                begins[q + 1] = False
                if end < n and kind[end] == LETTER:
                    begins[end] = True
                break
    return np.flatnonzero(begins)


def byte_ranks(vocabulary: str) -> dict[bytes, int]:
    """Token ids by the tokens' bytes, from a byte-level BPE file whose merges are in the order of ids."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    plain = {b: b for b in shown} | {256 + k: b for k, b in enumerate(hidden)}
    model = json.loads(vocabulary)["model"]
    merged = [model["vocab"]["".join(x if isinstance(x, list) else x.split(" "))] for x in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's merges are not in the order of its ids")
    return {token.translate(plain).encode("latin-1"): number for token, number in model["vocab"].items()
            if all(ord(c) in plain for c in token)}


class TokenIds:
    """Token ids of texts; each distinct word is encoded once while it stays in the cache."""

    def __init__(self, ranks: dict[bytes, int], most: int = 1_000_000):
        import tiktoken

        self.encode_word = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.classes, self.most = character_classes(), most
        self.powers = self.inverses = np.ones(1, U64)
        self.clear()

    def clear(self) -> None:
        """Word 0 is the mark that ends a document, id 0."""
        self.known: dict[int, int] = {}
        self.ids, self.starts, self.counts = np.zeros(1, np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)

    def learn(self, keys: list[int], words: list[str]) -> None:
        found = [self.encode_word(word.encode()) for word in words]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(keys, range(len(self.starts), len(self.starts) + len(keys)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, counts.sum())])

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by id 0, and the offsets of the texts in them."""
        n = len(data)
        before = np.zeros(n + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=before[1:])
        at = before[at]
        text = data.tobytes().decode()
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        n = len(chars)
        if len(self.powers) < n:
            self.powers, self.inverses = powers(BASE, n), powers(BASE_INVERSE, n)
        starts = token_words(chars, at, self.classes) if n else np.empty(0, np.int64)
        ends = np.append(starts[1:], n) if n else starts
        sums = np.zeros(n + 1, U64)
        np.cumsum((chars.astype(U64) + U64(1)) * self.powers[:n], out=sums[1:])
        keys, first, which = np.unique(mix((sums[ends] - sums[starts]) * self.inverses[starts]), return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > self.most:
            self.clear()
        listed = keys.tolist()
        if new := [i for i, key in enumerate(listed) if key not in self.known]:
            a, b = starts[first[new]].tolist(), ends[first[new]].tolist()
            self.learn([listed[i] for i in new], [text[i:j] for i, j in zip(a, b, strict=True)])
        numbers = np.fromiter(map(self.known.__getitem__, listed), np.int64, len(listed))
        words = np.insert(numbers[which] if n else np.empty(0, np.int64), np.searchsorted(starts, at[1:]), 0)
        counts = self.counts[words]
        total = np.zeros(len(words) + 1, np.int64)
        np.cumsum(counts, out=total[1:])
        ids = self.ids[np.repeat(self.starts[words] - total[:-1], counts) + np.arange(total[-1])]
        last = np.flatnonzero(words == 0)
        return ids, np.concatenate([[0], total[last + 1]])


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Item numbers by bin: longest first, each into the fullest bin that can take it."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(room + 1)]
    gaps = 0  # bit g is set while a bin with a gap of g exists
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        fitting = gaps >> sizes[i]
        if fitting:
            gap = sizes[i] + (fitting & -fitting).bit_length() - 1
            number = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
            bins[number].append(i)
        else:
            gap, number = room, len(bins)
            bins.append([i])
        gap -= sizes[i]
        if gap:
            by_gap[gap].append(number)
            gaps |= 1 << gap
    return bins


def improve(bins: list[list[int]], sizes: list[int], room: int, look: int = 64) -> list[list[int]]:
    """Local search that empties bins; every step raises the sum of squared fills, so it ends.

    As many of the emptiest bins as the free room could absorb give items away, each to
    the ``look`` next emptier-first bins.  A step moves one item, or exchanges one for one
    or two for one, so that the fuller bin gets fuller.
    """
    fill = [sum(sizes[i] for i in items) for items in bins]
    under = sorted((b for b in range(len(bins)) if fill[b] < room), key=fill.__getitem__)

    def step(low: int, high: int) -> bool:
        gap, best = room - fill[high], (0, (), ())
        pairs = [(i, j) for k, i in enumerate(bins[low]) for j in bins[low][:k]]
        for taken in [(), *((i,) for i in bins[high])]:
            for given in [*((i,) for i in bins[low]), *(pairs if taken else ())]:
                gain = sum(sizes[i] for i in given) - sum(sizes[i] for i in taken)
                if best[0] < gain <= gap:
                    best = gain, given, taken
        gain, given, taken = best
        if gain:
            bins[low] = [i for i in bins[low] if i not in given] + list(taken)
            bins[high] = [i for i in bins[high] if i not in taken] + list(given)
            fill[low] -= gain
            fill[high] += gain
        return gain > 0

    for place, low in enumerate(under[:sum(room - fill[b] for b in under) // room + 1]):
        for high in under[place + 1:place + 1 + look]:
            while bins[low] and fill[low] <= fill[high] < room and step(low, high):
                pass
    return [items for items in bins if items]


def pack_task(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], room: int, window: int) -> Iterator[pa.RecordBatch]:
    """Cut, tokenise and pack one task's documents; see ``pack_documents``."""
    tokens = TokenIds(ranks)
    sequence = TaskContext.get().partitionId() << 33
    full: list[list[tuple]] = []
    held: list[tuple] = []

    def rows(sequences: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
        nonlocal sequence
        placed = []
        for items in sequences:
            offset = 0
            for item in items:
                placed.append((*item, sequence, offset))
                offset += item[3]
            sequence += 1
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        names = [field.split()[0] for field in PIECES.split(", ")]
        for k in range(0, len(placed), 2048):
            columns = zip(*placed[k:k + 2048], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names=names)

    def pack(last: bool) -> list[list[tuple]]:
        """Sequences that are done; the emptiest ones, of at most half a window, wait for more documents."""
        nonlocal held
        sizes = [x[3] for x in held]
        bins = improve(best_fit(sizes, room), sizes, room)
        bins.sort(key=lambda items: sum(sizes[i] for i in items))
        keep, waiting = 0, 0
        while not last and keep < len(bins) and sum(sizes[i] for i in bins[keep]) < room - room // 64 \
                and waiting + len(bins[keep]) <= window // 2:
            waiting += len(bins[keep])
            keep += 1
        done = [[held[i] for i in items] for items in bins[keep:]]
        held = [held[i] for items in bins[:keep] for i in items]
        return done

    for batch in batches:
        names = batch.column("doc_id").to_pylist()
        for i, j, data, at in slices(batch.column("text"), 1 << 19):
            ids, ends = tokens.encode(data, at)
            for doc, begin, end in zip(names[i:j], ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                a, piece = begin, 0
                while a < end:
                    b = a + ((end - a) % room or room)
                    item = (doc, piece, a - begin, b - a, ids[a:b].tobytes())
                    if b - a == room:
                        full.append([item])
                    else:
                        held.append(item)
                    a, piece = b, piece + 1
            if len(full) + len(held) >= window:
                yield from rows(full)
                full = []
                if len(held) >= window:
                    yield from rows(pack(False))
    yield from rows(full)
    yield from rows(pack(True))


def pack_documents(docs: DataFrame, tokenizer_file: str, room: int = 2048, window: int = 8192) -> DataFrame:
    """Place all documents' tokens in sequences of at most ``room`` tokens.

    A document is the token ids of its text and then id 0, so an empty or null text has one
    token.  Only documents longer than ``room`` are cut: their first piece may be short, all
    others are full.  Returns one row per piece: doc_id, piece, start (tokens of the document
    before it), length, ids (unsigned 32-bit, little endian), sequence_id and offset (place in
    the sequence; pieces lie side by side from 0).  Repeated rows and null ids are packed like
    any others; other columns play no part; no documents give no rows.

    A task holds at most ``window`` waiting pieces, and leaves at most one or a few sequences
    underfull.  Small partitions are joined first, without a shuffle, so that this is one sequence
    in some thousands however finely the table is divided.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(byte_ranks(file.read()))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.coalesce(1 + size // TASK_BYTES)
    return rows.mapInArrow(lambda batches: pack_task(batches, ranks.value, room, window), PIECES)


def packed_pieces(spark, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents of ``folder`` packed into 2048-token sequences, with a checksum in place of the ids."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
