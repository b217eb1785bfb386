"""Find documents whose sets of five-word shingles are nearly equal, and group them.

Prefix filtering: if shingles have one order for all documents, two similar sets share a signature
among their first shingles.  Rare shingles come first and are signatures by themselves.  Frequent ones,
from passages that many documents hold, come last; pairs of them are the signatures, and the prefix is
longer by what pairs can miss.

Sets that share a signature and have similar outlines, directly or through others, form a family.  In it,
the outlines rule out most pairs.  The likeliest links that could join the family are verified on the whole texts first;
after that only pairs that these links have not joined are left to verify.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from rowsmith.llm.graph import components
from rowsmith.llm.words import U64, WordHasher, mix, slices, spaced_words, text_shingles
from rowsmith.session import work_root
from rowsmith.sources.tables import read_table

#: How many of the most frequent shingles are known as such; only speed depends on it, not the result.
FREQUENT = 1 << 17
#: From so many documents on, a shingle is a signature only together with another.
PAIRED = 32
#: Shingles in a class, at most, of whose frequent ones pairs are made; a document has the fewest pairs with small classes.
CLASS = 5
#: Bits of a filter that tells which texts a verification needs, or which documents stay.
FILTER_BITS = 1 << 23
LOW = U64(0xFFFFFFFF)
#: Sets of a family that are compared with each other, or with as many others, at once.
BLOCK = 1024
#: Members that one comparison group holds beside its hub.
GROUP = 64


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    hasher = WordHasher(spaced_words())
    for _, _, data, at in slices(column):
        yield from text_shingles(*hasher.hash(data, at))


def set_key(shingles: np.ndarray) -> int:
    """One number for a set of shingles; equal sets have equal keys."""
    return int(mix(np.array([np.sum(mix(shingles), dtype=U64) + U64(len(shingles))], U64)).view(np.int64)[0])


def outline(shingles: np.ndarray) -> bytes:
    """For each of 2 to 4 times as many slots as shingles, whether an odd number of shingles falls into it.

    Where two outlines differ, so do the sets: they never show more differences than there are.  The number
    of slots is a power of two, at least 1024, so a longer outline can be folded to a shorter one's length.
    """
    slots = max(1024, 2 << len(shingles).bit_length())
    return np.packbits(np.bincount((shingles & U64(slots - 1)).astype(np.int64), minlength=slots).astype(np.uint8) & 1).tobytes()


def differences(outlines: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many slots differ between outlines a[i] and b[i]."""
    lengths = np.array([len(x) // 8 for x in outlines])
    shorter, found = np.minimum(lengths[a], lengths[b]), np.zeros(len(a), np.int64)
    for length in np.unique(shorter).tolist():
        pairs = np.flatnonzero(shorter == length)
        used, place = np.unique(np.concatenate([a[pairs], b[pairs]]), return_inverse=True)
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(outlines[i], U64).reshape(-1, length)) for i in used.tolist()])
        left, right = place[:len(pairs)], place[len(pairs):]
        step = max(1, (1 << 20) // length)
        for k in range(0, len(pairs), step):
            found[pairs[k:k + step]] = np.bitwise_count(bits[left[k:k + step]] ^ bits[right[k:k + step]]).sum(1, dtype=np.int64)
    return found


def summarise(batches: Iterator[pa.RecordBatch], block: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """A row per document, and rows of shingles that several distinct sets of a block of documents hold."""
    names = ["doc_id", "text_key", "n", "node", "outline", "shingles", "counts"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    seen: set[int] = set()
    held: list[np.ndarray] = []
    size = 0

    def repeated() -> pa.RecordBatch:
        values = np.concatenate([np.empty(0, U64), *held])
        held.clear()
        values.sort()  # in place, as a block is most of what this task holds
        again = np.append(values[1:] == values[:-1], False)
        first = np.flatnonzero(again & np.append(True, ~again[:-1]))
        last = np.flatnonzero(~again & np.append(False, again[:-1]))
        cells = [None] * 5 + [values[first].view(np.int64), (last - first + 1).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(cells, kinds, strict=True)], names=names)

    for batch in batches:
        sizes, nodes, outlines = [], [], []
        for found in shingle_sets(batch.column("text")):
            node = set_key(found)
            sizes.append(len(found))
            nodes.append(node)
            outlines.append(outline(found))
            if node not in seen:
                seen.add(node)
                held.append(found)
                size += len(found)
            if size > block:
                yield repeated()
                seen, size = set(), 0
        empty = [None] * len(sizes)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, kinds[2]), pa.array(nodes, kinds[3]),
                                          pa.array(outlines, kinds[4]), pa.array(empty, kinds[5]), pa.array(empty, kinds[6])], names=names)
    if held:
        yield repeated()


def signatures(tokens: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Signatures of one set; any set with a Jaccard similarity of at least 0.8 to it shares one.

    ``rank`` is 0 for rare shingles and else the logarithm of their frequency.  ``missing`` is how many
    shingles a set may have that a similar one lacks, plus one: so many of its first ones can't all be
    missing.  Frequent shingles fall into classes; two sets that share no pair of a class share at most
    one shingle of it, so one shingle of each class doesn't count towards the prefix.  Small classes make a longer
    prefix but far fewer pairs.
    """
    n = len(tokens)
    order = np.sort((rank.astype(U64) << U64(60)) | (tokens >> U64(4)))
    missing = n - (4 * n + 4) // 5 + 1
    rare = int(np.searchsorted(order, U64(int(np.log2(PAIRED))) << U64(60)))
    found = [order[:min(rare, missing)]]
    if rare < missing:
        frequent = order[rare:]
        band = n.bit_length()
        for b in (band, band + 1) if 5 * n >= 4 << band else (band,):  # sets of up to 5/4 the size reach the next band
            classes = (mix(frequent) % U64(max(1, (1 << b) // CLASS))).astype(np.int64)
            by_class = np.argsort(classes, kind="stable")
            first = np.ones(len(frequent), bool)
            first[by_class[1:]] = classes[by_class[1:]] != classes[by_class[:-1]]
            length = int(np.searchsorted(np.cumsum(~first), missing - rare)) + 1
            by_class = by_class[by_class < length]
            for step in range(1, len(by_class)):
                left, right = by_class[:-step], by_class[step:]
                same = classes[left] == classes[right]
                if not same.any():
                    break
                pair = mix(frequent[left[same]] + U64(b)) * U64(3) + frequent[right[same]]
                found.append(mix(pair))
    return np.concatenate(found)


def meeting_points(found: np.ndarray) -> np.int64:
    """Hashes of two of a set's signatures, 32 bits each, which similar sets mostly choose too."""
    first, second = mix(found), mix(found + U64(1))
    return (first.min() & LOW | second.min() << U64(32)).view(np.int64)


def meet_elsewhere(own: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two sets with meeting points ``a`` and ``b`` share one that is another signature than ``own``.

    The first meeting point counts before the second, so exactly one of the signatures that they share is left.
    """
    own, both = own.view(U64), (a ^ b).view(U64)
    first, second = mix(own) & LOW != a.view(U64) & LOW, mix(own + U64(1)) & LOW != a.view(U64) >> U64(32)
    return np.where(both & LOW == 0, first, (both >> U64(32) == 0) & second)


def signature_rows(batches: Iterator[pa.RecordBatch], known: np.ndarray, ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        rows: list[tuple] = []
        for tokens in shingle_sets(batch.column("text")):
            if len(tokens) < 2 or (node := set_key(tokens)) in seen:
                continue
            seen.add(node)
            rank = np.zeros(len(tokens), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                rank = np.where(known[at] == tokens, ranks[at], 0)
            found = signatures(tokens, rank)
            rows.append((found, np.full(len(found), node), np.full(len(found), len(tokens)), np.full(len(found), meeting_points(found))))
            if len(rows) == 512:
                yield as_batch(rows, ["signature", "node", "n", "met"])
                rows = []
        if rows:
            yield as_batch(rows, ["signature", "node", "n", "met"])


def as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*rows, strict=True)] if rows else [np.empty(0, np.int64)] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], names=names)


def relatives(batches: Iterator[pa.RecordBatch], kinds: int = 1) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and node: the first node of each signature with every other one.

    ``kind`` is the signature's remainder by ``kinds``.
    """
    signature, first = None, 0
    for batch in batches:
        if batch.num_rows:
            own, node = (x.to_numpy() for x in batch.columns)
            new = np.ones(len(own), bool)
            new[1:] = own[1:] != own[:-1]
            new[0] = own[0] != signature
            starts = np.maximum.accumulate(np.where(new, np.arange(len(own)), -1))
            hub = np.where(starts < 0, first, node[starts])
            signature, first = own[-1], hub[-1]
            keep = hub != node
            yield as_batch([tuple(np.unique(np.stack([hub[keep], node[keep], own[keep] % kinds]), axis=1))], ["hub", "node", "kind"])


def sharing_sets(batches: Iterator[pa.RecordBatch], limit: int, kinds: int = 1, meeting: bool = False) -> Iterator[pa.RecordBatch]:
    """Pairs of sets that share a signature, from rows sorted by signature and node.

    Up to ``limit`` sets with one signature give each pair whose sizes allow a link (star = 0).  More than
    that give their first set with every other one (star = 1), so rows grow only with the signatures.
    Small groups pair sets with a common meeting point (``met``, used if ``meeting``) under that signature only, not
    again under each other one that they share.  ``kind`` is the signature's remainder by ``kinds``.
    """
    held, is_star = [np.empty(0, np.int64)] * 4, False
    for batch in itertools.chain(batches, [None]):
        columns = held if batch is None else [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns, strict=True)]
        if not len(columns[0]):
            continue
        own, node = columns[:2]
        fresh = np.append(True, (own[1:] != own[:-1]) | (node[1:] != node[:-1]))
        own, node, n, met = (x[fresh] for x in columns)
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        sizes = np.diff(np.append(starts, len(own)))
        large = sizes > limit
        large[0] |= is_star
        is_star = bool(large[-1])
        end = len(own)
        if batch is not None:  # the last signature may go on in the next batch
            kept = slice(starts[-1], starts[-1] + 1 if is_star else None)
            held = [own[kept], node[kept], n[kept], met[kept]]
            end = end if is_star else int(starts[-1])
        in_large = np.repeat(large, sizes)
        hub = np.repeat(node[starts], sizes)
        star = np.flatnonzero(in_large & (hub != node))
        found = [(hub[star], node[star], np.ones(len(star), np.int64), own[star] % kinds)]
        own, node, n, met, small = own[:end], node[:end], n[:end], met[:end], ~in_large[:end]
        for step in range(1, min(limit, end)):
            same = small[step:] & (own[step:] == own[:-step])
            if not same.any():
                break
            a = np.flatnonzero(same & (5 * np.minimum(n[step:], n[:-step]) >= 4 * np.maximum(n[step:], n[:-step])))
            if meeting:
                a = a[~meet_elsewhere(own[a], met[a], met[a + step])]
            found.append((np.minimum(node[a], node[a + step]), np.maximum(node[a], node[a + step]), np.zeros(len(a), np.int64), own[a] % kinds))
        yield as_batch([tuple(np.unique(np.concatenate([np.stack(x) for x in found], axis=1), axis=1))], ["hub", "node", "star", "kind"])


def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose outlines allow a link."""
    for batch in batches:
        for k in range(0, batch.num_rows, 512):
            rows = batch.slice(k, 512)
            size = rows.num_rows
            outlines = rows.column("hub_outline").to_pylist() + rows.column("outline").to_pylist()
            total = rows.column("hub_n").to_numpy() + rows.column("n").to_numpy()
            keep = 9 * differences(outlines, np.arange(size), np.arange(size, 2 * size)) <= total
            yield rows.select(["hub", "node"]).filter(pa.array(keep))


def family_links(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (hub, node) that hold families together: each similar pair lies in one family.

    Two unlike texts often share a rare phrase by chance.  Their outlines tell them apart here; else such
    chains would join most of a large corpus into one family.  Outlines are large, so each set is compared with
    one partner first, and then only pairs that these links have not joined.
    """
    hubs = sets.select(F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("outline").alias("hub_outline"))

    def by_outline(pairs: DataFrame) -> DataFrame:
        both = pairs.join(hubs, "hub").join(sets, "node").select("hub", "node", "hub_n", "n", "hub_outline", "outline")
        return both.mapInArrow(alike, "hub long, node long")

    pairs = shared.where("star = 0").select("hub", "node")
    links = by_outline(pairs.groupBy("node").agg(F.min("hub").alias("hub"))).union(shared.where("star = 1").select("hub", "node")).checkpoint()
    roots = components(links)
    apart = pairs.join(roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hub", "left").join(roots, "node", "left").where(
        F.coalesce("hub_root", "hub") != F.coalesce("root", "node"))
    return links.union(by_outline(apart.select("hub", "node")))


def family_pairs(batches: Iterator[pa.RecordBatch], tree: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of different roots whose outlines allow a link, from rows sorted by group.

    With ``tree``, only the likeliest pairs that connect what can be connected.
    """
    names = ("part", "second", "node", "root", "n", "outline")
    held: list[list] = [[] for _ in names]

    def pairs() -> tuple[np.ndarray, np.ndarray]:
        second, node, root, n = (np.array(x) for x in held[1:5])
        left = np.flatnonzero(second == 0)
        right = np.flatnonzero(second == 1) if second.any() else left
        found = []
        for k in range(0, len(left), 256):
            rows = left[k:k + 256]
            total = n[rows][:, None] + n[right]
            fits = (5 * np.minimum(n[rows][:, None], n[right]) >= 4 * np.maximum(n[rows][:, None], n[right])) & (root[rows][:, None] != root[right])
            if right is left:
                fits &= rows[:, None] < right
            a, b = np.nonzero(fits)
            differ = differences(held[5], rows[a], right[b])
            keep = 9 * differ <= total[a, b]
            found.append((rows[a[keep]], right[b[keep]], differ[keep] / total[a[keep], b[keep]]))
        a, b, differ = (np.concatenate(x) for x in zip(*found, strict=True))
        if tree and len(a):
            above = list(range(len(n)))

            def top(x: int) -> int:
                while above[x] != x:
                    above[x] = x = above[above[x]]
                return x

            chosen = []
            for k in np.argsort(differ, kind="stable").tolist():
                x, y = top(int(a[k])), top(int(b[k]))
                if x != y:
                    above[x] = y
                    chosen.append(k)
            a, b = a[chosen], b[chosen]
        return np.minimum(node[a], node[b]), np.maximum(node[a], node[b])

    rows = []
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in names]
        part, start = columns[0], 0
        while start < len(part):
            if held[0] and held[0][0] != part[start]:
                if len(held[0]) > 1:
                    rows.append(pairs())
                held = [[] for _ in names]
            end = bisect.bisect_right(part, part[start], start)
            for own, new in zip(held, columns, strict=True):
                own += new[start:end]
            start = end
        yield as_batch(rows, ["hub", "node"])
        rows = []
    if len(held[0]) > 1:
        yield as_batch([pairs()], ["hub", "node"])


def likely_pairs(families: DataFrame, tree: bool) -> DataFrame:
    """``family_pairs`` over families (family, node, root, n, outline), large ones in blocks of about BLOCK sets.

    Each two blocks of a family meet in one group, so a large family spreads over many tasks.
    """
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = families.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    met = own.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = met.select(F.xxhash64("family", F.least("own", "met"), F.greatest("own", "met")).alias("part"),
                        (F.col("own") > F.col("met")).cast("int").alias("second"), "node", "root", "n", "outline")
    return groups.repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda batches: family_pairs(batches, tree), "hub long, node long").distinct()


def key_filter(keys: DataFrame) -> DataFrame:
    """A filter of FILTER_BITS bits that holds every key of a frame's only column, and some others by chance.

    One row (word, bits) for each 64 bits, FILTER_BITS / 64 rows at most.
    """
    key = F.col(keys.columns[0])
    return keys.where(key.isNotNull()).select(key.bitwiseAND(FILTER_BITS - 1).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))


def with_filter(rows: DataFrame, key: str, bits: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that tells whether a filter may hold their ``key``."""
    word = F.broadcast(bits.select(F.col("word").alias("_word"), F.col("bits").alias("_bits")))
    held = F.expr(f"coalesce(shiftright(_bits, cast({key} & 63 as int)) & 1 = 1, false)")
    return rows.join(word, F.shiftright(F.col(key).bitwiseAND(FILTER_BITS - 1), 6) == F.col("_word"), "left").withColumn(name, held).drop("_word", "_bits")


def distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (text_key, text), each once per task."""
    seen: set[int] = set()
    for batch in batches:
        keep = [i for i, key in enumerate(batch.column("text_key").to_pylist()) if not (key in seen or seen.add(key))]
        if keep:
            yield batch.take(pa.array(keep))


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar pairs from groups of a hub's text and then its partners' texts."""
    group, hub, shingles = None, 0, np.empty(0, U64)
    for batch in batches:
        pairs = []
        for own, node, first, found in zip(batch.column("part").to_pylist(), batch.column("node").to_pylist(), batch.column("first").to_pylist(),
                                           shingle_sets(batch.column("text")), strict=True):
            if first == 0:
                group, hub, shingles = own, node, found
            elif own == group:
                at = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
                both = int(np.count_nonzero(shingles[at] == found))
                if 100 * both >= 80 * (len(shingles) + len(found) - both):
                    pairs.append((hub, node))
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["hub", "node"])


def texts_by_hub(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of pairs (hub, node): rows of one ``part`` lie together, the hub's text (first = 0) before its partners'.

    ``nodes`` gives each node's text_key, and ``texts`` has text_key and text.  A hub's partners are split into groups of about GROUP, each with its own copy of the hub's text, so a
    hub that very many documents resemble spreads over many tasks.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    members = pairs.join(parts, "hub").select("hub", F.pmod(F.xxhash64("node"), "parts").alias("k"), "node", F.lit(1).alias("first"))
    hubs = parts.select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("k"), F.col("hub").alias("node"), F.lit(0).alias("first"))
    requests = members.union(hubs).join(nodes, "node").select(F.xxhash64("hub", "k").alias("part"), "node", "first", "text_key").checkpoint()
    needed = with_filter(texts, "text_key", key_filter(requests.select("text_key")), "wanted").where("wanted").select("text_key", "text").mapInArrow(
        distinct_texts, "text_key long, text string")
    groups = requests.join(needed, "text_key").select("part", "first", "node", "text")
    return groups.repartition("part").sortWithinPartitions("part", "first")


def verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (hub, node) whose texts are similar."""
    return texts_by_hub(pairs, nodes, texts).mapInArrow(compare, "hub long, node long").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least 0.8 between their shingle sets.

    Words are what white space divides, with A-Z in lower case.  A text of fewer than five words is one
    shingle; an empty or null text has none and is linked with nothing.  Returns one row per row of
    ``docs``: doc_id, text_key (hash of the text), n_shingles, component_id, the smallest doc_id
    reachable by links (null if no document of the class has one), and root, a number of the class.  Documents with equal sets are one
    node, so copies cost no comparisons.  Uses doc_id and text only.
    """
    spark = docs.sparkSession
    work_root(spark)
    texts = docs.select(F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    summary = rows.mapInArrow(summarise, "doc_id long, text_key long, n long, node long, outline binary, shingles array<long>, counts array<int>").checkpoint()
    members = summary.where("shingles is null").select("doc_id", "text_key", "n", "node")
    nodes = members.groupBy("node").agg(F.min("text_key").alias("text_key"))
    counted = summary.where("shingles is not null").select(F.explode(F.arrays_zip("shingles", "counts")).alias("x"))
    top = counted.groupBy(F.col("x.shingles").alias("shingle")).agg(F.sum("x.counts").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    known, counts = top["shingle"].to_numpy().view(U64), top["n"].to_numpy()
    order = np.argsort(known)
    table = spark.sparkContext.broadcast((known[order], np.minimum(15, np.log2(np.maximum(counts[order], 1)).astype(np.int64))))

    found = texts.select("text").mapInArrow(lambda batches: signature_rows(batches, *table.value), "signature long, node long, n long, met long")
    limit = PAIRED
    shared = found.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(
        lambda batches: sharing_sets(batches, limit, meeting=True), "hub long, node long, star long, kind long").select("hub", "node", "star").distinct().checkpoint()
    sets = summary.where("shingles is null").groupBy("node").agg(F.first("n").alias("n"), F.first("outline").alias("outline"))
    families = components(family_links(shared, sets)).withColumnRenamed("root", "family")
    families = families.join(sets, "node").withColumn("root", F.col("node")).checkpoint()

    first = likely_pairs(families, True).checkpoint()
    links = verified(first, nodes, texts).checkpoint()
    families = families.drop("root").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()
    open_ones = families.groupBy("family").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most").select("family")
    rest = likely_pairs(families.join(open_ones, "family"), False).join(first, ["hub", "node"], "left_anti").checkpoint()
    if not rest.isEmpty():
        links = links.union(verified(rest, nodes, texts)).checkpoint()

    roots = members.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = roots.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return roots.join(smallest, "root", "left").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"), "root")


def row_key(doc_id: Column, text_key: Column) -> Column:
    """One number for a document's id and text; a null id is a value of its own."""
    return F.xxhash64(doc_id.isNull(), F.coalesce(doc_id, F.lit(0)), text_key)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with the smallest id.

    Repeated rows are copies too.  Documents without words belong to no class and all stay.

    Most documents are told to stay or to go by filters of a fixed size; only those that the filters
    leave open are joined with the list of what stays, so few texts move.
    """
    found = similar_documents(docs).select("root", "doc_id", "text_key", "n_shingles", row_key(F.col("doc_id"), F.col("text_key")).alias("row_key")).checkpoint()
    first = found.where("n_shingles > 0").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"), F.col("row_key"))).alias("x"))
    kept = first.select("x.row_key", F.lit(True).alias("single")).union(
        found.where("n_shingles = 0").select("row_key", F.lit(False)).distinct()).checkpoint()
    rows = found.groupBy("row_key").agg(F.count("*").alias("n")).join(kept, "row_key", "left")
    gone = rows.where("single is null or single and n > 1").select("row_key")
    keyed = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key"))
    keyed = with_filter(with_filter(keyed, "row_key", key_filter(kept.select("row_key")), "may_stay"), "row_key", key_filter(gone), "may_go")
    number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    looked_up = keyed.where("may_stay and may_go").join(kept, "row_key").withColumn("number", number).where("number = 1 or not single")
    return keyed.where("not may_go").select("row.*").union(looked_up.select("row.*"))


def near_copies(spark, folder: str) -> DataFrame:
    """Every document's number of shingles and its class of near copies."""
    return similar_documents(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
