"""Operators on text collections, against brute force or round trips on small rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from isobar.llm import (
    language_mix, license_scan, line_dedup, near_duplicates, packing, quality_rules, repeated_passages,
    source_mixing, top_scores, url_filters,
)
from isobar.operators import components

DOCS = "doc_id long, text string, lang string, source string, row string, key long, kept string"


def prose(seed: int, words: int, stock: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(stock)}" for _ in range(words))


def docs(spark, texts):
    """Documents with given texts, and columns whose names also occur inside the operators."""
    rows = [(n, t, "aa" if n % 3 else None, f"s{n % 2}", "x", n, None) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t", "one", "Äß é\u00a0x", "z" * 50_000, "of " * 3000, prose(1, 80), prose(1, 80)]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)


def test_odd_and_empty_tables_give_defined_results(spark, ranks):
    labels = spark.createDataFrame([(7, 1), (5, 0), (None, None)], "doc_id long, quality int")
    weights = source_mixing.target_weights(spark)
    per_row = {
        "quality": lambda d: quality_rules.judge_documents(d, labels), "language": lambda d: language_mix.identify(d, language_mix.fit(d)),
        "near": near_duplicates.near_duplicates, "lines": line_dedup.drop_repeated_lines,
        "mix": lambda d: source_mixing.mix(d, source_mixing.LEVELS, weights),
    }
    others = {
        "licences": lambda d: license_scan.find_licenses(d, license_scan.TEMPLATES), "passages": repeated_passages.repeated_passages, "cut": repeated_passages.drop_repeated_passages,
        "pack": lambda d: packing.pack(d, ranks), "keep_good": lambda d: quality_rules.keep_good(d, labels),
        "take": lambda d: source_mixing.take_mixture(d, source_mixing.LEVELS, weights), "keep_one": near_duplicates.keep_one_of_each,
    }
    odd = docs(spark, ODD)
    odd = odd.union(odd.where("doc_id = 7")).union(odd.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
    for name, operator in {**per_row, **others}.items():
        found = operator(odd).collect()
        assert name not in per_row or len(found) == len(ODD) + 2, name
        assert operator(odd.limit(0)).collect() == [], name


def test_quality_counts_match_a_plain_count():
    text = "a b # c\na b # c\n\n" + "x y z u v w q r s " * 3
    words = text.split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert quality_rules.text_counts(text.encode())[:5] == (len(words), sum(map(len, words)), 2, 1, len(repeated))


def test_isolation_forest_catches_junk_and_keeps_prose(spark):
    texts = [prose(n, 120) if n % 8 else " ".join(f"W{k}!!$$" for k in range(n, n + 120)) for n in range(400)]
    labels = spark.createDataFrame([(n, int(n % 8 > 0)) for n in range(0, 400, 2)] + [(n, 1) for n in range(1, 200, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(docs(spark, texts), labels).collect()}
    assert kept == {n for n in range(400) if n % 8}


def test_junk_with_plain_punctuation_is_rejected(spark):
    """Numbers, words without spaces between them and short repeated lines, all without odd symbols; made up for the test."""
    rng = random.Random(4)
    stock = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(3000)]

    def sentences(word):
        return "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(15))

    texts = [sentences(lambda: rng.choice(stock)) if n % 8 else " ".join(f"W{k}!!$$" for k in range(n, n + 120)) for n in range(400)]
    texts.append(sentences(lambda: str(rng.randrange(10**5))))
    texts.append(sentences(lambda: "".join(rng.choices(stock, k=8))))
    texts.append("".join(f"{' '.join(rng.choices(stock, k=4))}.\nread more.\n" for _ in range(60)))
    labels = spark.createDataFrame([(n, int(n % 8 > 0)) for n in range(400)], "doc_id long, quality int")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge_documents(docs(spark, texts), labels).collect()}
    assert [judged[n] for n in (400, 401, 402)] == [(False, False)] * 3
    assert sum(judged[n][1] for n in range(400) if n % 8) > 340


def test_languages_and_mixtures():
    words = {"aa": "ka lo mi ta ru".split(), "bb": "stren glo ffip wund schra".split(), "cc": "qui xe zo vae jix".split()}
    rng = random.Random(3)
    text = {lang: " ".join(rng.choice(w) + rng.choice(w) for _ in range(3000)) for lang, w in words.items()}
    table = np.stack([language_mix.sequence_counts(text[lang]) for lang in sorted(words)], axis=1) + 0.5
    model = language_mix.LanguageModel(sorted(words), table / table.sum(axis=0))
    assert [model.predict(text[lang][:200])[0] for lang in sorted(words)] == sorted(words)
    lang, share, n = model.predict(text["bb"][:600] + " " + text["cc"][:300])
    assert (lang, n) == ("bb", 2) and 0.5 < share < 0.8
    assert {model.predict(t)[0] for t in ("12 34 !", "½ ②", "", None)} == {language_mix.UNKNOWN}


def test_a_text_may_mix_all_languages(spark):
    letters = {"aa": "kalomitru", "bb": "stengfwd", "cc": "quixzvj", "dd": "yphboec"}
    rng = random.Random(3)
    text = {lang: " ".join("".join(rng.choices(s, k=5)) for _ in range(2000)) for lang, s in letters.items()}
    rows = docs(spark, [*text.values(), " ".join(t[:600] for t in text.values())])
    known = spark.createDataFrame(list(text.items()), "lang string, text string")
    found = {r.doc_id: r for r in language_mix.identify(rows, language_mix.fit(known)).collect()}
    assert found[4].n_languages == 4 and {m.lang for m in found[4].languages} == set(letters)
    assert all(0.15 < m.share < 0.35 for m in found[4].languages)
    assert [[m.lang for m in found[n].languages] for n in range(4)] == [[lang] for lang in letters]


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(5), ["one two", "One  two", "one"]
    for group in range(12):
        words = prose(group, rng.choice([12, 60, 200])).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                changed[rng.randrange(len(words))] = f"new{copy}"
            texts.append(" ".join(changed))
    check_near_duplicates(spark, texts)


def test_near_duplicates_among_many_quotes_of_one_passage(spark):
    """Long lists that hold many groups: links must not depend on which members are compared first."""
    rng, passage, texts = random.Random(8), prose(99, 60), []
    for group in range(40):
        own = prose(1000 + group, rng.choice([12, 20, 30])).split()
        texts.append(f"{passage} {' '.join(own)}")
        for _ in range(rng.randrange(4)):
            own = own[rng.randrange(9):] + prose(rng.randrange(10**6), rng.randrange(9)).split()
            texts.append(f"{passage} {' '.join(own)}")
    rng.shuffle(texts)
    check_near_duplicates(spark, texts)


def check_near_duplicates(spark, texts):
    """Compare the groups found with those of a comparison of all pairs."""
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)})
    root = list(range(len(texts)))
    for a, b in itertools.combinations(root[:], 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs(spark, texts)).collect()}
    assert got == {n: (len(sets[n]), root[n], root[n] == n) for n in range(len(texts))}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(n + 1, n) for n in range(10, 60)] + [(99, 98), (5, 5)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert got == {**{n: 10 for n in range(10, 61)}, 98: 98, 99: 98}


def test_packing_round_trip(spark, ranks):
    import tiktoken  # the library's own encoding of the whole text is the expected result

    texts = ["", None, "a <|endoftext|> b  c\n", *(prose(n, 37 * n) for n in range(25))]
    encoding = packing._encoding(open(ranks, "rb").read())
    assert isinstance(encoding, tiktoken.Encoding)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in packing.pack(docs(spark, texts), ranks).collect():
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for n, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(p.token_ids) for p in sorted(by_doc[n], key=lambda p: p.start)), dtype="<u4").tolist()
        assert ids == [*encoding.encode(text or "", allowed_special="all"), 1]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda p: p.offset)
        ends = list(itertools.accumulate(p.length for p in pieces))
        assert [p.offset for p in pieces] == [0, *ends[:-1]]
        assert ends[-1] in {1 << n for n in range(12)} or packing.SEQUENCE - packing.LEAST_PIECE < ends[-1] < packing.SEQUENCE


def test_packing_keeps_documents_whole_with_little_padding():
    rng = random.Random(2)
    lengths = [rng.choice([1, 40, 50, 2048, 5000, 30_000, *(int(rng.lognormvariate(6, 1)) + 1 for _ in range(40))]) for _ in range(6000)]
    sequences, steady, last = packing.Sequences(0), [], []
    for n, length in enumerate(lengths):
        steady += sequences.add((n, 0, length, length, bytes(4 * length)))
    for placed in sequences.finish():
        last += placed
    pieces = defaultdict(list)
    for doc_id, start, length, *_ in steady + last:
        pieces[doc_id].append((start, length))
    for n, length in enumerate(lengths):
        ends = list(itertools.accumulate(size for _, size in sorted(pieces[n])))
        assert [start for start, _ in sorted(pieces[n])] == [0, *ends[:-1]] and ends[-1] == length
    filled = Counter()
    for _, _, length, _, sequence_id, *_ in steady:
        filled[sequence_id] += length
    assert all(packing.SEQUENCE - packing.LEAST_PIECE < size <= packing.SEQUENCE for size in filled.values())
    assert sum(filled.values()) > 0.995 * packing.SEQUENCE * len(filled)
    assert all(length >= packing.LEAST_PIECE for _, _, length, doc_tokens, *_ in steady if length < doc_tokens)
    short = [n for n, length in enumerate(lengths) if length <= packing.SEQUENCE // 2]
    assert sum(len(pieces[n]) == 1 for n in short) > 0.9 * len(short)


def test_lines_of_many_documents_stay_in_the_last(spark):
    line = "This line is long enough"
    texts = [f" {line}\nown 1", f"{line.upper()}\n{line}\nown 2", f"own 3\n{line}\n{line}", "short\nown", "short", "short"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: ("own 1", 2, 1), 1: ("own 2", 3, 2), 2: (texts[2], 3, 0), 3: (texts[3], 2, 0), 4: ("short", 1, 0), 5: ("short", 1, 0)}


def test_url_rules_match_a_check_of_every_rule(spark):
    rules = [("block", "com", "/"), ("allow", "a.com", "/x"), ("block", "a.com", "/xy/"), ("allow", "b.a.com", "/"), ("block", "org", "")]
    hosts = ["com", "a.com", "b.a.com", "xa.com", "A.com.", "org", "c.org", "", ".com", "a..com", "com:80"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/xy/z?q=/", "?/x", "#/x")] + [None, "a.com/x", "://a.com/x://org"]
    pages = spark.createDataFrame([(n, u, "r", "k") for n, u in enumerate(urls)], "page_id long, url string, row string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()}
    for n, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        bare = rest.split("#")[0].split("?")[0]
        host, path = bare.partition("/")[0].lower(), "/" * ("/" in bare) + bare.partition("/")[2]
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert got[n] == (max(fits)[1:] if fits else (None, "allow")), url


def test_mixture_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "p", 100), ("a", "q", 1000), ("b", "p", 1000), ("b", "q", 1000)], "g string, h string, tokens long")
    weights = spark.createDataFrame([("g", "a", 1.0), ("h", "p", 3.0)], "level string, value string, weight double")
    got = {(r.g, r.h): r.budget for r in source_mixing.leaf_budgets(leaves, ["g", "h"], weights, F.lit(1600)).collect()}
    assert got == {("a", "p"): 100, ("a", "q"): 700, ("b", "p"): 600, ("b", "q"): 200}


def test_mixture_takes_each_leaf_up_to_its_budget(spark):
    rows = docs(spark, [prose(n, 10) for n in range(300)]).withColumn("source", F.when(F.col("doc_id") < 250, "big").otherwise("small"))
    weights = spark.createDataFrame([("source", "big", 1.0)], "level string, value string, weight double")
    got = source_mixing.mix(rows, {"source": "source"}, weights).groupBy("source").agg(F.sum(F.expr("tokens * copies")).alias("n"))
    assert {r.source: r.n for r in got.collect()} == {"big": 2000, "small": 1000}


def test_mixture_keeps_documents_without_an_id(spark):
    rows = docs(spark, [prose(n, 10) for n in range(40)]).withColumn("doc_id", F.when(F.col("doc_id") >= 20, F.col("doc_id")))
    rows = rows.withColumn("source", F.when(F.col("doc_id").isNull(), "no ids").otherwise("ids"))
    weights = spark.createDataFrame([("source", "ids", 1.0)], "level string, value string, weight double")
    took = {s: source_mixing.take_mixture(rows, {"source": "source"}, weights, s).groupBy("source").count().collect() for s in (0.5, 1.0)}
    assert {s: {r.source: r["count"] for r in found} for s, found in took.items()} == {s: {"ids": 40 * s / 2, "no ids": 40 * s / 2} for s in took}


def test_top_scores_match_matrix_products(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 6)), 1).astype(np.float32)
    vectors[40:60] = vectors[40]
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)] + [(900, None), (950, [1.0, float("nan")] * 3), (1000, [None] * 6), (1050, [])]
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_scores.top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()}
    codes = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    want = {}
    for q in range(0, 300, 50):
        scores = codes @ codes[q]
        best = [n for n in np.lexsort((np.arange(300), -scores)) if n != q][:5]
        want |= {(q, rank): (n, scores[n]) for rank, n in enumerate(best, 1)}
    assert got == want


def test_shared_passages_are_found_despite_insertions(spark):
    shared = prose(77, 60)
    texts = [prose(n, 300) for n in range(20)]
    texts[3] = f"{prose(100, 33)} {shared} {prose(101, 90)}"
    texts[9] = f"{shared} {prose(102, 90)}"
    found = repeated_passages.repeated_passages(docs(spark, texts)).collect()
    assert {(r.doc_id, r.also_in, r.kept) for r in found} == {(3, 9, True), (9, 3, False)}


def test_copies_that_quote_an_earlier_document_keep_their_own_text_once(spark):
    quote, before, after = prose(77, 60), prose(78, 100), prose(79, 100)
    texts = [f"{prose(1, 50)} {quote} {prose(2, 50)}", prose(3, 200), *[f"{before} {quote} {after}"] * 2]
    found = repeated_passages.repeated_passages(docs(spark, texts)).collect()
    kept = {n: {w for r in found if r.doc_id == n and r.kept for w in range(r.first_word, r.first_word + r.n_words)} for n in range(4)}
    assert {*range(10, 95), *range(165, 250)} <= kept[2] and not kept[2] & {*range(115, 145)}
    assert len(kept[0]) > 40 and not kept[3]


def test_licences_are_found_inside_other_text(spark):
    long_text = license_scan.TEMPLATES[1][1].replace("free of charge", "at no charge")
    texts = [f"{prose(n, 40)}\n{t} {prose(n + 50, 40)}" for n, (_, t) in enumerate(license_scan.TEMPLATES)] + [long_text, prose(9, 400)]
    got = {(r.doc_id, r.template) for r in license_scan.find_licenses(docs(spark, texts), license_scan.TEMPLATES).collect()}
    assert got == {(n, n) for n in range(len(license_scan.TEMPLATES))} | {(len(license_scan.TEMPLATES), 1)}


def test_licences_that_differ_in_a_word_are_told_apart(spark):
    free = "you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    notices = {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.", "AGPL-3.0": free.format("Affero General Public", 3),
        "LGPL-3.0": free.format("Lesser General Public", 3), "GPL-3.0": license_scan.TEMPLATES[5][1], "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    }
    texts = [f"{prose(n, 40)} {t} {prose(n + 50, 40)}" for n, t in enumerate(notices.values())] + [" ".join(notices.values())]
    found = license_scan.find_licenses(docs(spark, texts), license_scan.TEMPLATES).collect()
    want = {(n, name) for n, name in enumerate(notices)} | {(len(notices), name) for name in notices}
    assert {(r.doc_id, r.license) for r in found} == want


def test_kept_text_checksum_is_of_the_joined_lines(spark, tmp_path):
    docs(spark, ["a\n\nb", None]).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.kept_sha256 for r in line_dedup.document_line_dedup(spark, str(tmp_path)).collect()}
    assert got == {0: hashlib.sha256(b"a\n\nb").hexdigest(), 1: hashlib.sha256(b"").hexdigest()}
