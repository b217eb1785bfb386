"""Text operators against plain versions of their rules, on small made-up documents."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowsmith.llm import license_scan, pseudonyms, quality_model, sharding, shingle_join, source_mixing, token_packing
from rowsmith.llm.graph import components

SCHEMA = "doc_id long, text string, source string, score string, root string"


def changed(words: list[str], rng: random.Random, share: float) -> list[str]:
    return [f"new{rng.random()}" if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made up for the test: copies, near copies, a shared passage, short, empty, null and very long texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    base = [[word() for _ in range(n)] for n in (6, 40, 120, 300, 2500)]
    rows = [" ".join(changed(b, rng, share)) for b in base for share in (0, 0, 0.004, 0.01, 0.02, 0.05) for _ in range(4)]
    passage = " ".join(word() for _ in range(60))
    rows += [" ".join(word() for _ in range(80)) + " " + passage + " " + word() for _ in range(40)]
    rows += ["", "  \n", "one", "One", "one two three four", "a b c d e", "A\tb\nc d  e", "x" * 50_000, "MIT License, mit license", None, None]
    docs = [(i * 3, t, f"s{i % 3}", "clash", "clash") for i, t in enumerate(rows)]
    return docs + [docs[0], docs[0], (None, rows[1], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5).cache()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def near_classes(texts) -> list[tuple]:
    sets = []
    for _, text, *_ in texts:
        w = split(text)
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    above = list(range(len(sets)))

    def top(x):
        while above[x] != x:
            x = above[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                above[top(i)] = top(j)
    least = defaultdict(list)
    for i, row in enumerate(texts):
        if row[0] is not None:
            least[top(i)].append(row[0])
    return [(row[0], len(sets[i]), min(least[top(i)], default=None) if sets[i] else row[0]) for i, row in enumerate(texts)]


def test_near_copies_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 7)  # several blocks in a family
    monkeypatch.setattr(shingle_join, "PAIRED", 4)  # pairs of frequent shingles as signatures
    found = shingle_join.similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == Counter(near_classes(texts))


def test_one_of_each_class_stays(docs, texts):
    kept = shingle_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    want = [(i, n, c) for i, n, c in near_classes(texts)]
    empties = sum(n == 0 for _, n, _ in want)
    assert kept.count() == len({c for _, n, c in want if n}) + empties


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (40, 50), (7, 7), (60, 61)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(21)} | {(40, 40), (50, 40), (60, 60), (61, 60)}


def test_licenses(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a new copy of this software and associated documentation files"
    rows = [(1, "x MIT License; the mit-license"), (2, "GNU General Public License"), (3, notice), (4, None), (5, "license mit"), (5, "license mit")]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["labels"]) == (2, 1, 4, "mit")
    assert got[2]["base_labels"] == "gpl" and got[3]["labels"] == "mit" and got[3]["base_labels"] == ""
    assert got[4]["n_words"] == 0 and got[4]["score"] == 0 and got[5]["labels"] == ""


def test_notices_with_any_word_changed(spark):
    """Each notice keeps its label when one of its words is another, as comparing all words at every place finds."""
    rows, want = [], []
    for notice, label in license_scan.NOTICES.items():
        words = notice.split()
        for i in range(len(words) if len(words) > 8 else 0):
            rows.append("some text before " + " ".join(words[:i] + ["changed"] + words[i + 1:]) + " and after")
            want.append(label)
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [label in r["labels"].split(",") for r, label in zip(found, want, strict=True)] == [True] * len(want)


def test_licence_texts_without_their_opening(spark):
    """A whole text is known by the rest when its first words are missing, and isn't taken for another licence."""
    wanted = license_scan.TEXTS
    rows = ["copyright someone " + " ".join(text.split()[len(text.split()) // 8:]) for text in wanted]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == list(wanted.values())


def test_licence_labels_need_the_deciding_word(spark):
    rows = ["CC BY, CC BY-SA", "public license, public license", "by nc, cc by", "CC BY, CC BY-NC", "Mozilla Public License"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == {0: "cc-by-sa", 1: "", 2: "", 3: "cc-by-nc", 4: "mpl"}
    assert {r["doc_id"]: r["score"] for r in found}[1] < 0.8


def test_packing_restores_all_tokens(docs, texts):
    import numpy as np
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = tokenizers.Tokenizer.from_file(path)
    pieces = token_packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, room=256, window=40).collect()
    ids, places = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], np.uint32).tolist()
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, text, *_ in texts:
        if doc is not None:
            assert sum((x for _, x in sorted(ids[doc].items())), []) == encoder.encode(text or "", add_special_tokens=False).ids + [0]
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256


def test_packing_wastes_no_sequence_per_partition(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.range(900).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', 5 + cast(id * 37 % 200 as int))").alias("text"))
    for n in (1, 150):
        tokens, sequences = token_packing.pack_documents(rows.repartition(n), path).agg(F.sum("length"), F.countDistinct("sequence_id")).first()
        assert sequences == -(-tokens // 2048)


def test_packed_table_has_checksums_of_the_ids(spark, docs, texts, tmp_path):
    import zlib

    import numpy as np
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    encoder = tokenizers.Tokenizer.from_file(path)
    want = Counter()
    for doc, text, *_ in texts:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        want.update((doc, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for piece, (a, b) in enumerate(zip(cuts, cuts[1:])))
    found = token_packing.packed_pieces(spark, str(tmp_path), path).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert Counter(map(tuple, found)) == want


def test_words_of_the_vocabulary(spark):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = tokenizers.Tokenizer.from_file(path)
    odd = ["it's 'tis 's  'll we'll''s", "a  b \n\n c\n", "don't 've", "'", "漢字 ١٢ ½   x y 'S", " \n", "it'd've 'llama''ll"]
    rows = token_packing.pack_documents(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), path).collect()
    for row in rows:
        assert memoryview(row["ids"]).cast("I").tolist() == encoder.encode(odd[row["doc_id"]], add_special_tokens=False).ids + [0]


def test_shard_table_has_sizes_and_checksums(spark, docs, texts, tmp_path, monkeypatch):
    import zlib

    monkeypatch.setattr(sharding, "BUCKETS", 3)
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 10)  # the row count decides on the number of buckets
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = sharding.document_shards(spark, str(tmp_path)).collect()
    data = [(doc, (text or "").encode()) for doc, text, *_ in texts]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter((doc, len(text) + 1, zlib.crc32(text)) for doc, text in data)
    assert sorted(16 * r["slot"] + r["shard"] for r in found) == list(range(len(texts)))


def test_shards_are_even_and_reproducible(docs):
    first = sharding.shard_rows(docs, 7).select("doc_id", "text", "shard", "slot").collect()
    again = sharding.shard_rows(docs.repartition(3), 7).select("doc_id", "text", "shard", "slot").collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    slots = defaultdict(list)
    for r in first:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_source_weights(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    found = {r["source"]: r["count"] for r in source_mixing.mix_sources(rows, {"rare": 3, "common": 1}).groupBy("source").count().collect()}
    assert abs(found["rare"] - 4500) < 300 and abs(found["common"] - 1500) < 200
    assert source_mixing.mix_sources(rows.limit(0)).count() == 0


def test_mixing_is_the_same_with_very_many_sources(docs, monkeypatch):
    """Rates too large for sending are joined by source, with the same copies of the same documents."""
    few = source_mixing.mix_sources(docs, volume=3.0).collect()
    monkeypatch.setattr(source_mixing, "SENT_BYTES", 0)
    assert Counter(map(tuple, source_mixing.mix_sources(docs, volume=3.0).collect())) == Counter(map(tuple, few))
    assert {r["source"] for r in few} >= {None, "s0", "s1", "s2"} and max(r["copy"] for r in few) > 1


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    text = 'card 4111 1111 1111 1111, +1 (212) 555-0100, 10.1.2.3, born 1980-02-29, ann.b@mail.example.com, password=abcdef123456'
    rows = spark.createDataFrame([(1, text), (2, "so " + text), (3, None), (4, ""), (5, "version 1.2.3 of 2026-02-30")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(rows).collect()}
    assert got[2] == "so " + got[1] and got[3] is None and got[4] == "" and got[5] == "version 1.2.3 of 2026-02-30"
    for private in ("4111 1111 1111 1111", "555-0100", "10.1.2.3", "1980-02-29", "ann.b@", "abcdef123456"):
        assert private not in got[1]
    digits = [int(d) for d in re.search(r"card ([\d ]+)", got[1])[1].replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_only_valid_numbers_get_pseudonyms(spark):
    """Made-up numbers; those of the first list can't be private."""
    stay = ["order 1700000000000", "ISBN 9780306406157", "000-00-0000", "666-12-3456", "912-12-3456", "123-00-4567", "4111 1111 1111 1112", "2026-02-30"]
    change = ["219-09-9999", "+44 20 7946 0958", "+33 1 23 45 67 89", "+49 30 1234567", "4111-1111-1111-1111", "378282246310005", "5555555555554444 27"]
    rows = spark.createDataFrame(list(enumerate(stay + change)), "doc_id long, text string")
    got = [r["text"] for r in pseudonyms.pseudonymise(rows, "one key").orderBy("doc_id").collect()]
    assert got[:len(stay)] == stay
    assert all(a != b and re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) for a, b in zip(got[len(stay):], change, strict=True))
    assert got[-1].endswith(" 27") and got[-1].startswith("55") and got[len(stay) + 1].startswith("+44 ")
    again = lambda key: [r["text"] for r in pseudonyms.pseudonymise(rows, key).orderBy("doc_id").collect()]
    assert again("one key") == got and again("another") != got and again(None) != again(None)


def test_social_numbers_are_permuted_among_valid_ones(spark):
    numbers = spark.range(3000).select(F.concat(F.lpad((F.col("id") % 899 + 1).cast("string"), 3, "0"), F.lit("-12-"), F.lpad((F.col("id") + 1).cast("string"), 4, "0")).alias("text"))
    numbers = numbers.where("text not like '666%'")
    found = [r["text"] for r in pseudonyms.pseudonymise(numbers, "k").select("text").collect()]
    assert len(set(found)) == len(found) == numbers.count()
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in found)


def test_pseudonyms_are_a_permutation(spark):
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert digits.select(pseudonyms.permuted_digits(F.col("d"), F.lit("k"))).distinct().count() == 1000


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choice("abcdefg") for _ in range(4)) + ("$$$" if i % 3 == 0 else "") for _ in range(60)), int(i % 3 != 0)) for i in range(600)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows] + [(None, None)], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels.where("doc_id < 400"))
    wrong = quality_model.score_quality(docs, model).join(labels, "doc_id").where("doc_id >= 400 and (score >= 0.5) != (quality = 1)").count()
    assert wrong <= 4
    assert quality_model.score_quality(docs, quality_model.learn_quality(docs, labels.limit(0))).where("score = 0.5").count() == 601


def test_frequent_shingles_have_few_signatures():
    draws = np.random.default_rng(4)  # a made-up set
    tokens = np.unique(draws.integers(0, 1 << 63, 480).astype(np.uint64))
    rare, frequent = (len(shingle_join.signatures(tokens, np.full(len(tokens), rank))) for rank in (0, 6))
    assert frequent <= 3 * rare


def test_similar_sets_of_frequent_shingles_share_a_signature():
    draws = np.random.default_rng(5)  # made-up sets
    for n in (5, 9, 30, 103, 127, 256, 480, 900):
        tokens = np.unique(draws.integers(0, 1 << 63, n + n // 4).astype(np.uint64))
        large, small = tokens, np.sort(draws.permutation(tokens)[:-(-4 * len(tokens) // 5)])
        ranks = draws.integers(5, 9, len(tokens))
        found = [shingle_join.signatures(x, ranks[np.searchsorted(tokens, x)]) for x in (large, small)]
        assert len(np.intersect1d(*found)), n


def test_similar_sets_are_paired_only_where_they_meet():
    """Tasks hold different signatures, so a pair that is found under all of them would be moved once by every task."""
    draws = np.random.default_rng(6)  # made-up sets
    pairs, tasks = 0, 0
    for _ in range(50):
        tokens = np.unique(draws.integers(0, 1 << 63, 400).astype(np.uint64))
        sets = [np.sort(draws.permutation(tokens)[:380]) for _ in range(2)]
        rows = []
        for node, own in enumerate(sets):
            found = shingle_join.signatures(own, np.zeros(len(own), np.int64))
            rows += [(s, node, len(own), int(shingle_join.meeting_points(found))) for s in found.view(np.int64).tolist()]
        by_signature = defaultdict(list)
        for row in rows:
            by_signature[row[0]].append(row)
        shared = [group for group in by_signature.values() if len(group) == 2]
        batches = [pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*group)], names=["signature", "node", "n", "met"]) for group in shared]
        counts = [sum(b.num_rows for b in shingle_join.sharing_sets(iter([batch]), 32, meeting=True)) for batch in batches]
        assert sum(counts) >= 1
        pairs, tasks = pairs + sum(counts), tasks + len(shared)
    assert 5 * pairs < tasks


def test_counting_shared_shingles_takes_little_memory_beside_them():
    words = np.random.default_rng(3).integers(0, 1 << 30, (4000, 250)).astype(str)
    batch = pa.RecordBatch.from_arrays([pa.array(range(4000)), pa.array(range(4000)), pa.array([" ".join(row) for row in words])], names=["doc_id", "text_key", "text"])
    tracemalloc.start()
    try:
        rows = list(shingle_join.summarise(iter([batch, batch.slice(0, 10)])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [x.num_rows for x in rows] == [4000, 10, 1]
    assert peak < 3.5 * 8 * words.size
