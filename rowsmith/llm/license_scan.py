"""Find licence names and notices in texts by diagonal voting.

Every run of two (names) or four (notices) words of a text is looked up among the templates' runs.  Each hit
votes for a diagonal: its place in the text less its place in the template.  A template that stands in the text
gathers its votes on one diagonal, or on neighbouring ones if words were added or left out.  Where neighbouring
diagonals together cover a notice, the words that stand there are compared with the notice's own.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rowsmith.llm.license_texts import TEXTS
from rowsmith.llm.words import U64, WordHasher, plain_words, slices, window_hashes
from rowsmith.session import work_root
from rowsmith.sources.tables import read_table

#: Licence names; every place counts.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Further names, the opening words of well-known notices, and whole licence texts.
NOTICES = {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    **TEXTS,
}
#: A notice's words are compared where this share of its runs lies on diagonals at most NEAR apart.
COMPARED, NEAR = 0.3, 3
#: A notice matches with this share of its words.
COVERED = 0.8


def template_rows(names: Mapping[str, str], notices: Mapping[str, str]) -> list[tuple]:
    """One row per run of words: its hash and width, the template's number, label, kind and size, and the place in it."""
    hasher, rows = WordHasher(plain_words()), []
    for number, (text, label) in enumerate([*names.items(), *notices.items()]):
        for _, _, data, at in slices(pa.array([text])):
            words, _ = hasher.hash(data, at)
            width = 4 if len(words) > 8 else 2
            grams = window_hashes(words, width).view(np.int64).tolist()
            rows += [(gram, width, number, label, text in names and number < len(names), len(grams), place) for place, gram in enumerate(grams)]
    return rows


def word_runs(batches: Iterator[pa.RecordBatch], known: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each text's number of words, and its word runs that templates have: hash, place, and the words there and NEAR more."""
    hasher = WordHasher(plain_words())
    small = {}
    for width, grams in known.items():
        small[width] = np.zeros(1 << 16, bool)
        small[width][(grams & U64(0xFFFF)).astype(np.int64)] = True
    for batch in batches:
        counts, hits = [], []
        for _, _, data, at in slices(batch.column("text")):
            words, first = hasher.hash(data, at)
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            found = []
            for width, grams in known.items():
                runs = window_hashes(words, width)
                places = np.flatnonzero(small[width][(runs & U64(0xFFFF)).astype(np.int64)])
                places = places[np.isin(runs[places], grams) & (text[places] == text[places + width - 1])]
                around = places[:, None] + np.arange(width + NEAR)
                near = np.where(around < first[text[places] + 1][:, None], words[np.minimum(around, len(words) - 1)], U64(0)).view(np.int64)
                found += zip(text[places].tolist(), runs[places].view(np.int64).tolist(), (places - first[text[places]]).tolist(), near.tolist(), strict=True)
            own: list[list] = [[] for _ in range(len(first) - 1)]
            for number, gram, place, near in found:
                own[number].append({"gram": gram, "place": place, "words": near})
            counts += np.diff(first).tolist()
            hits += own
        kind = pa.list_(pa.struct([("gram", pa.int64()), ("place", pa.int64()), ("words", pa.list_(pa.int64()))]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()), pa.array(hits, kind)],
                                         names=["doc_id", "text_key", "n_words", "hits"])


def words_found(template: np.ndarray, text: np.ndarray) -> float:
    """One less the share of ``template``'s words to change, drop or add until it stands in ``text``."""
    at = np.arange(len(text) + 1)
    edits = np.zeros(len(text) + 1, np.int64)
    for word in template:
        changed = edits + 1
        changed[1:] = np.minimum(changed[1:], edits[:-1] + (text != word))
        edits = np.minimum.accumulate(changed - at) + at
    return (len(template) - int(edits.min())) / len(template)


def checked_spans(batches: Iterator[pa.RecordBatch], templates: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Spans with hits get the share of the template's words found there; one changed word spoils several runs, but is one word."""
    for batch in batches:
        shares = []
        for template, share, hits in zip(*(batch.column(name).to_pylist() for name in ("template", "share", "hits")), strict=True):
            if hits:
                start = min(hit["place"] for hit in hits)
                text = np.zeros(max(hit["place"] + len(hit["words"]) for hit in hits) - start, np.int64)
                for hit in hits:
                    text[hit["place"] - start:][:len(hit["words"])] = hit["words"]
                share = words_found(templates[template], text)
            shares.append(share)
        rest = batch.drop_columns(["share", "hits"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(shares, pa.float64())], names=[*rest.schema.names, "share"])


def scan_licenses(docs: DataFrame, names: Mapping[str, str] = NAMES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Licences that texts name or quote: one row per row of ``docs``.

    Words are runs of digits, letters and anything beyond ASCII, A-Z in lower case.  Returns doc_id, n_words,
    n_base (all places of ``names``), first_word and last_word (where the first and the last of them start, else
    null), base_labels (of ``names``) and labels (of notices as well), each sorted and joined by commas, and score:
    the largest share of a template that was found.  A null or empty text has no words and a score of 0.

    Texts are read whole, however long; only their matching runs leave the task.  Equal texts are compared once, and
    repeated rows each get their row.
    """
    spark = docs.sparkSession
    work_root(spark)
    rows = template_rows(names, notices)
    known = {width: np.unique(np.array([r[0] for r in rows if r[1] == width], np.int64).view(U64)) for width in {r[1] for r in rows}}
    templates = spark.createDataFrame(rows, "gram long, width int, template int, label string, base boolean, size int, at int")
    hasher = WordHasher(plain_words())
    wordings = [hasher.hash(data, at)[0].view(np.int64) for text in [*names, *notices] for _, _, data, at in slices(pa.array([text]))]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    texts = docs.mapInArrow(lambda batches: word_runs(batches, known),
                            "doc_id long, text_key long, n_words long, hits array<struct<gram: long, place: long, words: array<long>>>").checkpoint()

    # equal texts have equal hits, so one of them votes for all
    hits = texts.where("size(hits) > 0").groupBy("text_key").agg(F.first("hits").alias("hits")).select("text_key", F.explode("hits").alias("hit"))
    votes = hits.join(F.broadcast(templates), F.col("hit.gram") == F.col("gram"))  # one row per word of the templates
    diagonals = votes.groupBy("text_key", "template", "label", "base", "size", (F.col("hit.place") - F.col("at")).alias("start")).agg(
        F.collect_set("at").alias("places"), F.collect_list(F.when(~F.col("base"), F.struct("hit.place", "hit.words"))).alias("hits"))
    order = Window.partitionBy("text_key", "template").orderBy("start")
    apart = F.when(F.col("base"), 0).otherwise(NEAR)
    new = F.coalesce((F.col("start") - F.lag("start").over(order) > apart).cast("int"), F.lit(1))
    spans = diagonals.withColumn("new", new).withColumn("span", F.sum("new").over(order)).groupBy("text_key", "template", "label", "base", "size", "span").agg(
        F.min("start").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_places"), F.flatten(F.collect_list("hits")).alias("hits"))
    share = F.col("n_places") / F.col("size")
    spans = spans.select("text_key", "template", "label", "base", "start", share.alias("share"), F.when(share >= COMPARED, F.col("hits")).alias("hits")).mapInArrow(
        lambda batches: checked_spans(batches, wordings), "text_key long, template int, label string, base boolean, start long, share double")
    whole = F.col("share") >= F.when(F.col("base"), 1.0).otherwise(COVERED)
    place = F.when(whole & F.col("base"), F.col("start"))
    joined = lambda test: F.array_join(F.array_sort(F.collect_set(F.when(test, F.col("label")))), ",")
    found = spans.groupBy("text_key").agg(F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
                                          joined(whole & F.col("base")).alias("base_labels"), joined(whole).alias("labels"), F.max("share").alias("score"))
    return texts.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark, folder: str) -> DataFrame:
    """Licence names and notices in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
