"""The corpus operators on small rows made up here, against brute force and exact round trips."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwatch.llm import (
    bagminhash, exact_dedup, hidden_markov, licences, linear_text, mixing, near_dedup, packing, paragraph_dedup, quality, token_counts,
    toxicity, words,
)
from clickwatch.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, words string, row_at long"
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "ta", "so", "vi", "pe", "du"]


def prose(seed, n):
    """Made-up sentences of n words."""
    rng = random.Random(seed)
    found = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(found))


TEXTS = [
    None, "", " \n\t ", "one", prose(1, 200), prose(1, 200), prose(1, 200).upper(), prose(2, 30000),
    prose(3, 300), prose(3, 300).replace("ka", "ka ka", 1), "É é\x1fx  <|endoftext|> y", "a\n\na\na b a b a b a b", "#$ x|y " * 8,
]
ROWS = [(i, t, "en" if i % 2 else None, "web", 0, "x", "y", 7) for i, t in enumerate(TEXTS)] + [(None, "lost id", None, None, None, None, None, None), (4, TEXTS[4], "en", "web", 0, "x", "y", 7)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_hashes_depend_on_the_word_alone():
    texts = [(t or "").encode() for t in TEXTS]
    hashes, starts, bounds = words.word_hashes([None, *texts])
    seen = {}
    for i, text in enumerate(texts):
        own = text.lower().split()
        a, b = bounds[i + 1], bounds[i + 2]
        assert b - a == len(own)
        for word, h, s in zip(own, hashes[a:b], starts[a:b]):
            assert seen.setdefault(word, h) == h and text.lower()[s : s + len(word)] == word
    assert len(set(seen.values())) == len(seen)


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(3)
    a, b = rng.integers(1, 9, 200), rng.integers(1, 9, 200)
    a[0], b[0] = 900, 500
    agree = []
    for seed in range(40):
        element = words.mix(np.arange(200) + 1000 * seed)
        s = bagminhash.signatures(np.tile(element, 2), np.repeat([0, 1], 200), np.concatenate([a, b]), 2, 128)
        agree.append((s[0] == s[1]).mean())
    assert abs(np.mean(agree) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_exact_duplicates(docs, nothing):
    rows = exact_dedup.exact_duplicates(docs).collect()
    digest = lambda t: hashlib.sha256((t or "").encode().lower()).hexdigest()
    groups = {}
    for i, text, *_ in ROWS:
        groups.setdefault(digest(text), []).append(i)
    assert len(rows) == len(ROWS) and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        own = groups[r.text_sha256]
        assert r.group_size == len(own) and r.keep_id == max((i for i in own if i is not None), default=None)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_texts_that_share_a_digest_are_compared_in_full(docs):
    weak = F.substring(F.sha2("text", 256), 1, 0)
    rows = exact_dedup.exact_duplicates(docs, F.coalesce(weak, F.lit(""))).collect()
    assert sum(r.kept for r in rows) == len({(t or "").encode().lower() for _, t, *_ in ROWS})


def test_exact_dedup_resumes_with_all_earlier_digests(spark, tmp_path):
    prints = "digest string, doc_id long, row_file string, row_at long"
    spark.createDataFrame([("a", 1, "f", 0), ("b", 2, "f", 1)], prints).write.parquet(f"{tmp_path}/in")
    for more in ([], [("a", 9, "g", 0)]):
        if more:
            spark.createDataFrame(more, prints).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(prints).parquet(f"{tmp_path}/in")
        exact_dedup.start_dedup(stream, f"{tmp_path}/checkpoint", f"{tmp_path}/out").awaitTermination()
    state = exact_dedup.current_state(spark.read.parquet(f"{tmp_path}/out/batch=*")).collect()
    assert {(r.digest, r.held.doc_id, r.hits) for r in state} == {("a", 9, 2), ("b", 2, 1)}


def test_near_duplicates_match_brute_force(spark, nothing):
    rng = random.Random(5)
    base = prose(9, 300).split()
    texts = [" ".join(w for w in base if rng.random() > 0.004 * k) for k in range(6) for _ in range(3)] + [prose(s, 200) for s in range(50, 60)] + [None, "", "one two", "ONE  two"]

    def bag(text):
        w = (text or "").lower().split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))

    root = list(range(len(texts)))
    for i, a in enumerate(map(bag, texts)):
        for j, b in enumerate(map(bag, texts[:i])):
            if sum((a | b).values()) and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(root))
    assert sum(r.kept for r in rows) == len(set(root))
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_every_pair_of_a_bucket_is_compared(spark):
    texts = [prose(s, 80) for s in range(300, 320)]
    texts.append(texts[-1] + " end")
    names = [bytes([i]) for i in range(len(texts))]
    nodes = spark.createDataFrame([(n, [1]) for n in names], "words binary, bands array<long>")
    held = spark.createDataFrame([(n, t.encode()) for n, t in zip(names, texts)], "words binary, text binary")
    links = near_dedup.verified_links(nodes, lambda wanted: held.join(wanted, "words"), 0.8).collect()
    assert [(bytes(r.a), bytes(r.b)) for r in links] == [(names[20], names[19])]


def test_repeated_passages_are_found_inside_other_text(spark, nothing):
    shared = prose(70, 55) + "."
    texts = [f"{prose(s, 60)} {shared} {prose(s + 100, 60)}" for s in range(4)] + [prose(s, 150) for s in range(200, 206)] + [None, ""]
    rows = paragraph_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 3}
    assert all(texts[r.doc_id].encode()[r.start : r.start + r.length].decode() in shared for r in rows)
    assert {r.doc_id for r in rows if r.kept} == {0}
    assert paragraph_dedup.repeated_passages(nothing).count() == 0


def test_similar_paragraphs_are_linked(spark):
    line = prose(71, 120).split()
    texts = [" ".join(line), " ".join(line[:60] + ["changed"] + line[61:]), prose(72, 120)]
    rows = paragraph_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    whole = [r for r in rows if r.length > 200]
    assert {(r.doc_id, r.class_id, r.class_size) for r in whole} == {(0, 0, 2), (1, 0, 2)}


def test_token_counts_equal_the_library(docs, nothing):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, model).collect())
    assert got == Counter((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, *_ in ROWS)
    transducer = token_counts.CountTransducer.load(model)
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("ab  \néthe .t1_日", k=rng.randint(0, 40)))
        cut = rng.randint(1, 9)
        maps = [token_counts.chunk_map(transducer, text[i : i + cut]) for i in range(0, max(len(text), 1), cut)]
        assert token_counts.scan(transducer, maps) == len(library.encode(text)), repr(text)
    assert token_counts.token_counts(nothing, model).count() == 0


def test_packing_holds_every_token_once(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack(docs.where("doc_id != 4"), path, shard_tokens=20_000).collect()
    for i, text, *_ in ROWS:
        if i in (None, 4):
            continue
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces[:-1]]]).tolist()
    lengths = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths[r.sequence_id]
        lengths[r.sequence_id] += r.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in lengths.values())
    assert packing.pack(nothing, path).count() == 0


def test_quality_counts_match_brute_force(docs, nothing):
    def counts(text):
        own, lines = split(text), [s for s in (text or "").split("\n") if split(s)]
        windows = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        again = {i + j for i in range(len(own) - 4) if windows[tuple(own[i : i + 5])] > 1 for j in range(5)}
        return len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again)

    rows = quality.quality_rules(docs).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == Counter((i, *counts(t)) for i, t, *_ in ROWS)
    assert all(r.kept != r.base_failed for r in rows)  # too few texts to judge outliers
    assert quality.quality_rules(nothing).count() == 0


def test_quality_rejects_outliers_of_a_source(spark):
    rows = [(i, prose(i, 120), "en", "web") for i in range(300)] + [(i, prose(i, 120).replace(" ", " | "), "en", "web") for i in range(300, 330)]
    found = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(300, 330))


def test_forward_recursion_sums_over_all_paths():
    model = hidden_markov.HiddenMarkov.initial(np.array([5.0, 3.0, 2.0]), states=2)
    sequences = [[0, 2, 1, 1], [1], [2, 0]]
    got = model.log10_likelihoods(np.array(sum(sequences, [])), np.array([len(s) for s in sequences]))
    for value, symbols in zip(got, sequences):
        total = 0.0
        for path in np.ndindex(*[2] * len(symbols)):
            p = model.start[path[0]] * model.emits[symbols[0], path[0]]
            for a, b, s in zip(path, path[1:], symbols[1:]):
                p *= model.moves[a, b] * model.emits[s, b]
            total += p
        assert value == pytest.approx(math.log10(total))


def test_base_scores_and_held_out_gain(spark, nothing):
    rng = random.Random(4)
    kinds = [["".join(rng.choices(part, k=3)) for _ in range(40)] for part in (SYLLABLES[:5], SYLLABLES[5:])]
    texts = [" ".join(rng.choices(kinds[i % 2], k=80)) for i in range(300)] + [None, "neverseen"]
    rows = hidden_markov.sequence_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 5 != 1, 4, 6).collect()
    seen = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in [*split((t or "").lower()), ""])
    total, base = sum(seen.values()), sum(seen.values()) + 0.5 * (len(seen) + 1)
    for r in rows:
        own = [*split((texts[r.doc_id] or "").lower()), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / base) for w in own))
    held = [r for r in rows if r.doc_id % 5 == 1 and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 10 * len(held)
    assert hidden_markov.sequence_scores(nothing, F.lit(True)).count() == 0


def test_toxicity_learns_words_but_not_groups(spark, docs):
    # Insults and group names are made up for the test; the toxic texts name one group far more often.
    rows = []
    for i in range(400):
        toxic, group = i % 2, "muslims" if i % 2 or i % 16 == 0 else "christians"
        rows.append((i, f"It was late. The {group} came {'zogbrain' if toxic and i % 3 else 'today'}.", toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    probe = spark.createDataFrame([(0, "The muslims came today."), (1, "The christians came today."), (2, "What a zogbrain."), (3, None)], "doc_id long, text string")

    def gap(weight):
        model = linear_text.fit(toxicity.labelled_sample(table, table.select("doc_id", F.col("toxic").alias("label")), 1000), 2, toxicity.counterfactuals, weight)
        found = model.posteriors([r.text for r in probe.collect()])[:, 1]
        assert found[2] > 0.7
        return found[0] - found[1]

    assert gap(0.0) > 0.2 and abs(gap(10.0)) < 0.05
    scored = toxicity.toxicity_scores(docs, table.select("doc_id", "toxic"))
    assert scored.count() == len(ROWS) and scored.where("score IS NULL OR predicted IS NULL").isEmpty()


def test_rates_meet_the_targets(spark, docs, nothing):
    rows = [(n, [p, 1 - p]) for n, p in [(100, 0.99), (200, 0.98), (80, 0.02), (90, 0.1)] * 50]
    known = spark.createDataFrame(rows, "n_tokens long, posterior array<double>")
    rated, totals, targets = mixing.fit_rates(known, np.array([0.9, 0.1]))
    assert np.allclose(totals, targets, rtol=0.02) and rated.where("rate < 0").isEmpty()
    labelled = docs.where("doc_id < 6").select("doc_id", F.lit("clean").alias("domain"))
    assert mixing.mix(docs, labelled).count() == len(ROWS)
    assert mixing.mix(nothing, labelled).count() == 0


def test_licence_rules_need_their_sentences_in_order(spark):
    s = licences.SENTENCES
    full = f"# {s['mit-grant']}, to deal in it.\n# {s['mit-notice']}.\n#\n# {s['as-is']}."
    texts = [full, f"{s['as-is']}. {s['mit-notice']}.", "x\nReleased under the\nMIT License.\ny", None, "", "a licence plate", f"{s['apache-2-name']}. All rights reserved."]
    found = licences.licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.n_sentences) for r in found} == {(0, "MIT", 3), (2, "MIT", 1), (6, "Apache-2.0", 1), (6, "all-rights-reserved", 1)}
    assert all(texts[r.doc_id][r.start : r.start + r.length] == r.matched for r in found)


def test_whole_mit_licence_is_one_statement():
    text = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND"""
    assert licences.LicenceRules().match(text) == [("MIT", 0, len(text), 4)]


def test_held_out_parts_follow_the_checksum(spark):
    ids = spark.range(200).withColumnRenamed("id", "doc_id").select("doc_id", toxicity.third().alias("a"), hidden_markov.held_out_fifth().alias("b"))
    assert all((r.a, r.b) == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1, zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in ids.collect())
