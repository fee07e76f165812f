"""Corpus operators against plain versions of what they compute, on small rows that hold odd cases."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from metergrid.llm import exact_dedup, languages, licenses, mixing, partenum, pieces, quality, queries, secrets, similarity_join, token_counts, vector_search
from metergrid.sources.tables import read_table

# Texts made up for the tests: empty, blank, very long, repeated, and with signs of several scripts.
WORDS = "the river runs past old mills and every wheel turns slowly under grey skies while miners sing".split()
LONG = " ".join(random.Random(1).choices(WORDS, k=30_000))
ODD = [None, "", "  \n\t ", "a", "ΟΔΟΣ É ﬁ 漢字 😀 'S x▁y", "12 34 -- !!", LONG, "same  text", "same\ttext", "Same text"]
SCHEMA = "doc_id long, text string, lang string, source string, probability double, row string"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a null id, a repeated row, null labels, and columns named like those operators make."""
    rows = [(i, t, "en" if i % 2 else None, None, 0.5, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[7], (None, "same text", "en", "s", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return queries.vocabulary(name)


def test_secrets_match_plain_patterns():
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)

    def plain(text):
        found = [(*m.span(), "assign") for m in assign.finditer(text) if len(m[1]) >= 8]
        found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        return sorted(found, key=lambda x: (x[0], secrets.KINDS.index(x[2])))

    # Made-up credentials.
    parts = ["password", "TOKEN", "api_key", "apikey", " ", "  ", "=", ":", '"', "'", "abcdefgh1", "x", "\n", "AKIA1234567890ABCD", "0123456789abcdef" * 2, "secret", "K", "é", "my_"]
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert [x for x in secrets.find_secrets(text) if x[2] in secrets.BASE_KINDS] == plain(text), text


def test_secrets_follow_constants():
    # Made-up credentials.
    text = 'k = "Zx9$kfj39fkQ"\nclient_secret = k\ntitle = "An ordinary title"\ndb_pwd = "changeme123"'
    assert [(text[a:b], kind) for a, b, kind in secrets.find_secrets(text)] == [("Zx9$kfj39fkQ", "constant")]


def test_secrets_in_configuration_files():
    found = lambda text: [text[a:b] for a, b, _ in secrets.find_secrets(text)]
    # Made-up credentials.
    key = "".join(random.Random(8).choices("ABCDEFGHIJKLmnopqrstuvw0123456789+/", k=1600))
    for value in ("Zx9$kfj39fkQ", "wJ4lrXUtnFEMI/K7MDENG/bPxRfiCYq", "p,9;Kd&:fj3=9fQ"):
        for line in ("SECRET_KEY={}", "export AWS_SECRET_ACCESS_KEY={}\n", "DB_PWD={} # set by hand", "[db]\ndb.pwd = {}\n", "db:\n  pwd: {}\n", "Host=db;Pwd={};Port=1", "{{pwd: {}, port: 1}}"):
            assert found(line.format(value)) == [value], line
    assert found(f'{{"private_key_b64": "{key}"}}') == found(f"private_key_b64: {key}") == [key]
    pem = f"-----BEGIN PRIVATE KEY-----\\n{key}\\n-----END PRIVATE KEY-----"
    assert found(f'"private_key": "{pem}"') == [pem]
    code = "db_pwd = os.environ['DB_PWD']\nsecret_key = settings.SECRET_KEY\ndb_pwd = decode(value + salt)\ncredentials: GoogleCredentials\nsecret_date: 2024-03-15T17:48:29Z"
    assert found(code) == []


def test_secrets_take_time_in_proportion():
    # Texts made up to be read again and again.
    for part in ("=", "pwd=", "pwd:a,", 'pwd="', "a='", "secret=a$"):
        assert len(secrets.find_secrets(part * 100_000)) <= 100_000


def test_codewords_differ():
    for n in (2, 3, 4, 5, 9):
        code = languages.codewords(n)
        assert len({tuple(row) for row in code}) == n and (abs(code.sum(0)) < n).all()


def test_token_counts_match_library(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    found = token_counts.count_tokens(odd, path, limit=50).collect()
    texts = {i: t for i, t in enumerate(ODD)} | {None: "same text"}
    assert len(found) == len(ODD) + 2
    for r in found:
        assert (r.n_tokens, r.n_bytes) == (count(texts[r.doc_id]), len((texts[r.doc_id] or "").encode()))
        if r.over_limit:
            normal = token_counts.normalised(texts[r.doc_id])
            assert count(normal[: r.fit_chars]) <= 50 < count(normal[: r.fit_chars + 1])
    counter = token_counts.Counter(token_counts.read_word_bpe(path))
    rng = random.Random(3)
    mixed = ["".join(rng.choices("aB é'sΣ\n\t<|漢😀1٣ ́", k=rng.randint(0, 30))) for _ in range(3000)] + ["a<|endoftext|>b", "'S don't WE'LL"]
    assert counter.totals(mixed) == [count(t) for t in mixed]


def test_prefix_counts_match_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for word, counts in token_counts.read_word_bpe(path).prefix_counts(["international", "aaaaaaaaa", "strengths"]):
        assert counts.tolist() == [len(library.encode(word[:i], add_special_tokens=False).ids) for i in range(len(word) + 1)]


def test_pieces_match_library_and_come_back(spark, odd):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_pieces(odd, path)
    texts = {i: t or "" for i, t in enumerate(ODD)} | {None: "same text"}
    for r in encoded.collect():
        assert r.ids == library.encode(texts[r.doc_id])
        assert r.exact == ("▁" not in texts[r.doc_id])
    for r in pieces.decode_pieces(encoded, path).collect():
        assert r.text == texts[r.doc_id].replace("▁", " ")


def test_vectors_against_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.3, (300, 6)).round(1)]
    rows = [*enumerate(vectors), (7, vectors[7]), (300, None), (301, [1.0, None] * 3), (302, [float("nan")] * 6), (303, [1.0]), (304, [0.0] * 6), (305, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    exact = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if v and None not in v and not np.isnan(v).any()}
    want = []
    for q in (0, 50, 304, 303):
        best = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q and len(v) == len(exact[q]))[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    found = vector_search.top_products(table, table.where("vec_id in (0, 50, 300, 302, 303, 304)"))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert vector_search.top_products(table.limit(0), table.limit(0)).count() == 0


def test_queries_are_not_broadcast_to_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 10)
    table = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(100)], "vec_id long, embedding array<double>")
    found = vector_search.top_products(table, table.where("vec_id % 5 = 0"))
    assert found.count() == 100
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_copies_in_one_pass_and_in_many(spark, odd, none, monkeypatch, tmp_path):
    once = {tuple(r) for r in exact_dedup.exact_duplicates(odd).collect()}
    assert {(r[0], r[1], r[2], r[3]) for r in once if r[2] > 1} == {(0, 0, 2, True), (1, 0, 2, False), (7, 7, 4, True), (8, 7, 4, False), (None, 7, 4, False)}
    groups = lambda size: {tuple(r) for r in exact_dedup.groups(odd, table_bytes=size).collect()}
    assert groups(1) == groups(1 << 20)
    monkeypatch.setattr(exact_dedup, "run_dir", lambda spark, job: str(tmp_path))
    texts = spark.range(4000).selectExpr("id AS doc_id", "repeat(string(id), 100) AS text")
    assert exact_dedup.groups(texts, table_bytes=1 << 18).count() == 4000
    assert [p.name for p in tmp_path.iterdir()] == ["pass=0"]
    monkeypatch.undo()
    kept = exact_dedup.keep_first(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5, 6, 7, 9]
    assert exact_dedup.keep_first(none).count() == exact_dedup.exact_duplicates(none).count() == 0


def test_licenses_place_phrases(spark, odd, none):
    notice = "Permission is hereby granted, free of charge, to any nice person obtaining a copy of this software and associated documentation files"
    texts = ["All rights reserved. CC-BY! all Rights, reserved", "general public", notice, "GNU General Public License", None]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    found = sorted({tuple(r)[:7] for r in licenses.scan_licenses(docs).collect()})
    assert found == [
        (0, 8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved"),
        (1, 2, 0, None, None, "", ""),
        (2, 21, 0, None, None, "", "mit"),
        (3, 4, 1, 1, 1, "gpl", "gpl"),
        (4, 0, 0, None, None, "", ""),
    ]
    assert licenses.scan_licenses(odd).count() == len(ODD) + 2 and licenses.scan_licenses(none).count() == 0


def test_licenses_tell_related_notices_apart(spark):
    notice = "This program is free software; you can redistribute it and/or modify it under the terms of {} as published by the Free Software Foundation"
    body = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    texts = {
        notice.format("the GNU General Public License"): "gpl,gpl-notice",
        notice.format("version 2 of the GNU General Public License"): "gpl,gpl-notice",
        notice.format("the GNU Lesser General Public License"): "gpl,lgpl",
        notice.format("the GNU Library General Public License"): "gpl,lgpl",
        notice.format("the GNU Affero General Public License"): "agpl,gpl",
        body: "bsd",
        f"{body} {notice.format('the GNU Lesser General Public License')}": "bsd,gpl,lgpl",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": "mit",
        "The licenses for most software are designed to take away your freedom to share and change it.": "gpl-notice",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == dict(enumerate(texts.values()))
    # Each passage, alone, has its own label only.
    alone = spark.createDataFrame([(label, text) for text, label in licenses.NOTICES.items()], "doc_id string, text string")
    assert all(set(r.labels.split(",")) - {"gpl"} == {r.doc_id} for r in licenses.scan_licenses(alone).collect())


def test_mix_reaches_targets(spark, odd, none):
    rng = random.Random(5)
    rows = [(i, " ".join(["word"] * rng.randint(1, 40)), rng.choice(["en", "en", "en", "de"]), rng.choice("aaab"), rng.choice("xy")) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    half = lambda name, *values: spark.createDataFrame([(v, 0.5) for v in values], f"{name} string, share double")
    found = mixing.mix(docs, topic="topic", targets={"lang": half("lang", "en", "de"), "source": half("source", "a", "b"), "topic": half("topic", "x", "y")}).cache()
    for name in ("lang", "source", "topic"):
        expected = [r[1] for r in found.groupBy(name).agg(F.sum(F.col("tokens") * F.col("probability"))).collect()]
        assert max(expected) / sum(expected) == pytest.approx(0.5, abs=0.002)
    drawn, hoped = found.agg(F.count_if("sampled"), F.sum("probability")).first()
    assert abs(drawn - hoped) < 4 * hoped**0.5
    assert mixing.mix(odd).count() == len(ODD) + 2 and mixing.mix(none).count() == 0


def test_mix_plans_stay_small(spark, monkeypatch):
    cells = spark.createDataFrame([("a", "en", "x", 5), ("b", "de", "y", 7)], "source string, lang string, topic string, tokens long")
    targets = {d: cells.select(d, F.lit(0.5).alias("share")) for d in ("source", "lang", "topic")}
    written, plans = mixing.written, []
    monkeypatch.setattr(mixing, "written", lambda rows, path: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or written(rows, path))
    mixing.rake(cells, targets)
    assert max(p.count("Join") for p in plans) == 3 and max(p.count("Window") for p in plans) <= 6


def test_mix_keeps_its_size_beside_rare_documents(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', 2000) AS text", "if(id % 3 = 0, 'a', 'b') AS source", "'en' AS lang", "'x' AS topic")
    rare = spark.range(5).selectExpr("id + 3000 AS doc_id", "'a few words' AS text", "concat('rare', id) AS source", "'en' AS lang", "'x' AS topic")
    alone, beside = (mixing.mix(docs, topic="topic").agg(F.first("kept_share"), F.min("probability"), F.count_if(F.col("source").startswith("rare") & F.col("sampled"))).first() for docs in (rows, rows.union(rare)))
    assert alone[0] > 0.9 and beside[2] == 5
    assert beside[:2] == pytest.approx(alone[:2], abs=0.001)


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_similar_sets_share_a_signature(percent):
    rng, bands = np.random.default_rng(7), partenum.Bands(percent)
    for size in [*range(2, 60), *rng.integers(60, 2000, 200)]:
        most = int(size * (100 - percent) // (100 + percent))
        for out, new in ((most, most), (0, size * (100 - percent) // percent), (size * (100 - percent) // 100, 0)):
            elements = rng.integers(0, 1 << 63, size + new, np.uint64)
            first, second = elements[:size], elements[out:]
            assert 100 * (size - out) >= percent * (size + new)
            assert out + new == 0 or len(np.intersect1d(bands.signatures(first), bands.signatures(second)))


@pytest.mark.parametrize("words,percent,block,crowd", [(4, 85, 256, 5), (5, 80, 3, 2), (1, 60, 4, 3)])
def test_similar_documents_against_all_pairs(spark, monkeypatch, words, percent, block, crowd):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    monkeypatch.setattr(similarity_join, "CROWD", crowd)
    monkeypatch.setattr(similarity_join, "CELL", block)
    rng = random.Random(6)
    texts = {}
    for family in range(12):
        base = [f"{rng.choice(WORDS)}{rng.randint(0, 30)}" for _ in range(rng.choice([3, 8, 20, 60, 300]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 99)}"
            texts[len(texts)] = rng.choice([" ", "\n", "  "]).join(copy)
    texts |= {len(texts) + i: t for i, t in enumerate(ODD)}

    def shingles(text):
        cut = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(cut[i : i + words]) for i in range(max(1, len(cut) - words + 1))} if cut else set()

    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(docs, words, percent).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in texts}


def test_large_groups_are_not_paired_up(spark, monkeypatch):
    # Texts made up to differ from one another in a word or two.
    rng = random.Random(8)
    base = [f"{rng.choice(WORDS)}{i}" for i in range(150)]
    rows = [(i, " ".join(f"new{i}" if j == place else w for j, w in enumerate(base))) for i in range(3000) for place in [rng.randrange(150)]]
    compared = []
    run = similarity_join.compare

    def counting(groups, percent):
        compared.append(groups.groupBy("group").count().agg(F.sum(F.col("count") ** 2 / 2)).first()[0])
        return run(groups, percent)

    monkeypatch.setattr(similarity_join, "compare", counting)
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}
    assert sum(filter(None, compared)) < 3000 * similarity_join.BLOCK


def test_unlike_variants_are_not_joined_as_pairs(spark, monkeypatch):
    # Texts made up to share most of their words, but too few to be linked.
    rng = random.Random(9)
    base = [f"{rng.choice(WORDS)}{i}" for i in range(150)]
    changed = [set(rng.sample(range(150), 8)) for _ in range(1000)]
    rows = [(i, " ".join(f"new{i}" if j in places else w for j, w in enumerate(base))) for i, places in enumerate(changed)]
    joined = []
    run = similarity_join.allowed

    def counting(cells, percent):
        joined.append(cells.count())
        return run(cells, percent)

    monkeypatch.setattr(similarity_join, "allowed", counting)
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(r.component_id == r.doc_id for r in found.collect())
    assert 1000 <= sum(joined) < 1000 * 50


def test_similar_documents_keep_whole_rows(spark, odd, none):
    kept = similarity_join.keep_one(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7]
    assert similarity_join.keep_one(none).count() == 0


def test_languages_of_held_out_documents(spark, sf001, odd, none):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in found)
    assert sum(r.lang_pred == r.lang for r in found) > 0.97 * len(found)
    for model in (languages.train(odd), languages.train(none)):
        rows = {r.doc_id: r for r in languages.identify(odd, model).collect()}
        assert rows[0].lang_pred == rows[5].lang_pred == "und" and rows[0].score == 0
    assert languages.keep_identified(odd, languages.train(odd)).columns == odd.columns
    unlabelled = languages.train(odd.limit(0))
    assert [r.doc_id for r in languages.keep_identified(odd, unlabelled).where("doc_id < 6").collect()] == [3, 4]


def test_languages_learn_from_whole_texts(spark):
    # Texts made up to differ only after their first 24,000 characters.
    rng = random.Random(9)
    rows = [(i, "word " * 4800 + " ".join(rng.choices(WORDS[:8] if i % 2 else WORDS[8:], k=3000)), "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = languages.identify(docs, languages.train(docs.where("doc_id < 30"))).where("doc_id >= 30").collect()
    assert all(r.lang_pred == "ab"[r.doc_id % 2] for r in found)


def test_quality_of_held_out_documents(spark, sf001, odd, none):
    labels = read_table(spark, sf001, "labels")
    found = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in found if r.quality == q] for q in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.95
    few = quality.train(odd, labels.limit(0))
    assert few == 0.5 and quality.score(odd, few).count() == len(ODD) + 2 and quality.score(none, few).count() == 0


def test_quality_learns_from_whole_texts(spark):
    # Texts made up to differ only after their first 24,000 characters.
    rng = random.Random(9)
    rows = [(i, "word " * 4800 + " ".join(rng.choices(WORDS[:8] if i % 2 else WORDS[8:], k=3000)), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs, docs.select("doc_id", "quality").where("doc_id < 60"))
    assert all(r.predicted == r.doc_id % 2 for r in quality.score(docs, model).collect())


@pytest.mark.parametrize("name,sql", [("document_copies", queries.DOCUMENT_COPIES_SQL), ("nearest_vectors", queries.NEAREST_VECTORS_SQL)])
def test_against_reference_sql(spark, sf0001, name, sql):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    for table in ("documents", "embeddings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf0001}/{table}.parquet')")
    assert sorted(map(tuple, getattr(queries, name)(spark, sf0001).collect())) == sorted(con.execute(sql).fetchall())


def test_pipeline_stages_take_odd_rows(spark, sf0001, odd, none):
    tokenizer("piece_bpe_32k.model")
    import corpus_pipeline

    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd, none):
            out = stage(spark, docs, sf0001)
            assert out.count() <= docs.count()
            assert name == "pieces" or out.columns == docs.columns
    docs = read_table(spark, sf0001, "documents")
    done = corpus_pipeline.run(spark, sf0001)
    assert 0 < done.count() < docs.count() and done.where("not exact").count() == 0
