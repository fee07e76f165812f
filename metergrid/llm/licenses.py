"""Finds license phrases and notices by voting on diagonals.

All pairs of neighbouring words of a text are joined with the word pairs of
the templates.  A match votes for the diagonal on which the text's position
and the template's position differ by the same offset.  A phrase stands where
all its pairs vote for one diagonal.  Longer notices may have words added or
left out, which moves the rest to a neighbouring diagonal: such diagonals are
merged, and the span counts when it covers enough of the notice.  Notices of
related licenses differ in a word or two; of those found in one place, the best
covered one stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that are found word for word, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Passages of common notices and licenses, with their labels: openings, and parts by which a body without its opening is known.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu library general public license": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "this work is licensed under a creative commons attribution": "cc-notice",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise": "mit",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "the software is provided as is and the author disclaims all warranties with regard to this software": "isc",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache-2.0",
    "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license": "apache-2.0",
    "each contributor hereby grants you a world wide royalty free non exclusive license": "mpl-2.0",
    "the licenses for most software are designed to take away your freedom to share and change it": "gpl-notice",
    "the gnu general public license is a free copyleft license for software and other kinds of works": "gpl-notice",
    "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license": "lgpl",
    "the gnu affero general public license is a free copyleft license for software and other kinds of works": "agpl",
    "you accept and agree to be bound by the terms and conditions of this creative commons attribution": "cc-notice",
}
#: Share of a notice's word pairs that a span must hold.
COVERAGE = 0.7
#: Diagonals at most this far apart may belong to one notice.
DRIFT = 3
#: Notices whose middles are at most this many words apart stand in one place.
SAME_PLACE = 4


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; every character beyond ASCII counts as a letter."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def template_pairs(spark: SparkSession) -> DataFrame:
    """pair, template, label, phrase, place and length (in pairs): a fixed, small table."""
    rows = [(t, label, t in PHRASES, i, len(w) - 1, *w[i : i + 2]) for t, label in (PHRASES | NOTICES).items() for w in [t.split()] for i in range(len(w) - 1)]
    table = spark.createDataFrame(rows, "template string, label string, phrase boolean, place int, length int, a string, b string")
    return table.select(F.xxhash64("a", "b").alias("pair"), "template", "label", "phrase", "place", "length")


def license_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place of a phrase or notice: doc_id, text_hash, label, phrase, first and last (words from 0), coverage."""
    text = F.coalesce(text_col, F.lit(""))
    cut = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), words(text).alias("words"))
    placed = cut.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
    pairs = placed.select("doc_id", "text_hash", "at", F.xxhash64("word", F.get("words", F.col("at") + 1)).alias("pair"))
    votes = pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "pair").withColumn("diagonal", F.col("at") - F.col("place"))
    document = ["doc_id", "text_hash", "template", "label", "phrase", "length"]
    # Repeated rows vote for the same places, which count once.
    lines = votes.groupBy(*document, "diagonal").agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    along = Window.partitionBy(*document).orderBy("diagonal")
    apart = F.col("phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    spans = lines.withColumn("span", F.sum(apart.cast("int")).over(along)).groupBy(*document, "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    enough = F.when(F.col("phrase"), F.col("length")).otherwise(F.col("length") * COVERAGE)
    verified = spans.where((F.col("places") >= enough) & (F.col("last") - F.col("first") < 2 * F.col("length")))
    covered = verified.withColumn("coverage", F.col("places") / F.col("length"))
    near = Window.partitionBy("doc_id", "text_hash").orderBy(F.col("first") + F.col("last")).rangeBetween(-2 * SAME_PLACE, 2 * SAME_PLACE)
    best = covered.withColumn("best", F.max(F.when(~F.col("phrase"), F.col("coverage"))).over(near)).where(F.col("phrase") | (F.col("coverage") == F.col("best")))
    return best.select("doc_id", "text_hash", "label", "phrase", "first", (F.col("last") + 1).alias("last"), "coverage")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    `n_base` counts the places of phrases; `first_word` and `last_word` are the
    smallest and the largest word number at which one starts, null without any.  `base_labels` lists
    the labels of phrases and `labels` those of notices too, sorted and joined
    by commas.  `score` is the best coverage of any, 0 without.  Null texts count as
    empty.  Every row gives one row, so repeated rows repeat.
    """
    text = F.coalesce(text_col, F.lit(""))
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.size(words(text)).cast("long").alias("n_words"))
    phrase_start = F.when(F.col("phrase"), F.col("first"))
    found = license_places(docs, id_col, text_col).groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.count_if("phrase").alias("n"),
        F.min(phrase_start).cast("long").alias("first_word"),
        F.max(phrase_start).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("all"),
        F.max("coverage").alias("best"),
    )
    joined = own.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
    empty = lambda c, value: F.coalesce(c, F.lit(value))
    return joined.select("doc_id", "n_words", empty("n", 0).alias("n_base"), "first_word", "last_word", empty("base", "").alias("base_labels"), empty("all", "").alias("labels"), empty("best", 0.0).alias("score"))
