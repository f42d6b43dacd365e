"""The corpus operators on small made-up texts, odd rows included, against plain computations."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from polylabel.llm import (decontamination, masked_lm, mixing, quality_rules, resampling, secret_scan, sharding,
                           simhash, token_counts, toxicity)
from polylabel.llm.automata import compile_rules
from polylabel.llm.word_hashes import word_hashes

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, _size string"
SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "vel", "dor", "pa", "rin", "esh"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, repeated lines, null, empty, blank and very long texts."""
    rng = random.Random(3)
    prose = [sentence(rng, rng.randint(1, 300)) for _ in range(150)]
    repeated = "\n".join(["one two three four five six"] * 4 + ["and an end"])
    return [*prose, prose[5], prose[5].upper(), None, "", " \n\t ", repeated, "Ünï cödé ﬁne 日本語", sentence(rng, 30_000)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: one repeated, a null row, an empty text, a very long one, and columns named like results."""
    rows = [(1, "a small text", 5, "x"), (1, "a small text", 5, "x"), (None, None, None, None), (2, "", 5, "x"),
            (3, "a small text " * 100_000, 5, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int, draw string").selectExpr(
        "*", "draw AS score", "draw AS kept", "draw AS _order", "draw AS _rank", "draw AS toxic")


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", None][i % 7 == 0], ["a", "b", None][min(i % 5, 2)], len(t or ""), "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here at all", None, None, None, None, None)], SCHEMA)


def test_quality_counts_match_plain_python(docs, texts):
    found = {r.doc_id: r._quality for r in quality_rules.measure(docs).select("doc_id", "_quality").collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        got = found[i]
        assert (got.n_words, got.word_chars, got.n_repeat_words, got.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_menus_go_and_clean_texts_stay(spark):
    rng = random.Random(8)
    clean = [sentence(rng, rng.randint(12, 200)) for _ in range(300)]
    clean[0] = f"{sentence(rng, 20)} & {sentence(rng, 20)}"
    menus = [" | ".join(sentence(rng, 3) for _ in range(20)) for _ in range(15)]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in enumerate(clean + menus)],
                                 "doc_id bigint, text string, lang string, source string")
    shares = [text.count("|") / len(text.replace(" ", "")) for text in menus]
    assert 0.03 < min(shares) and max(shares) < 0.1
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()} == set(range(300))


def test_limits_follow_each_languages_habits(spark):
    """Made-up languages: one uses no symbols, the other many; each has menus with far more than usual."""
    rng = random.Random(12)

    def text(share):
        letters = sentence(rng, 60)
        return letters + " " + "$" * round(share * len(letters.replace(" ", "")))

    rows = [("plain", 0.0)] * 280 + [("plain", 0.1)] * 20 + [("marked", 0.1)] * 280 + [("marked", 0.35)] * 20
    rows = [(i, text(share * rng.uniform(0.9, 1.1)), lang, "web", share) for i, (lang, share) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, share double")
    kept = quality_rules.keep_good_documents(docs).collect()
    assert {(r.lang, r.share) for r in kept} == {("plain", 0.0), ("marked", 0.1)} and len(kept) == 560
    measured = quality_rules.measure(docs)
    limits = {r._lang: r._max_symbol_share for r in quality_rules.learn_limits(measured).collect()}
    for lang, usual, menus in (("plain", 0.0, 0.1), ("marked", 0.1, 0.35)):
        shares = {kind: [r[1].count("$") / len(r[1].replace(" ", "")) for r in rows if r[2] == lang and r[4] == kind]
                  for kind in (usual, menus)}
        assert max(shares[usual]) < limits[lang] < min(shares[menus])


@pytest.mark.parametrize("shards", [32, 39, 40, 45])
def test_a_grown_layout_is_the_layout_with_one_more_shard(spark, shards):
    ids = spark.range(3000).withColumnRenamed("id", "doc_id")
    tree = sharding.plan_tree(shards)
    moves = ids.select(sharding.shard_of(ids.doc_id, tree).alias("old"),
                       sharding.shard_of(ids.doc_id, sharding.add_shard(tree, shards)).alias("grown"),
                       sharding.shard_of(ids.doc_id, sharding.plan_tree(shards + 1)).alias("new"))
    assert moves.filter("grown <> new OR (old <> new AND new <> " + str(shards) + ")").count() == 0


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(13)
    rows = [(i, source, round(10 ** rng.uniform(0, 3.5))) for i, source in enumerate("a" * 700 + "b" * 50 + "c" * 50 + "d" * 25)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, n int")
    found = mixing.mix(docs, docs.n, keep=lambda df, _: df, block_rows=100).collect()
    size = {s: sum(n for _, source, n in rows if source == s) for s in "abcd"}
    targets, level = {}, dict(zip("abcd", (5.0, 2.0, 1.0, 5.0)))
    while True:  # share what is left by weight until no source has more than three times its size
        left = sum(size.values()) - sum(targets.values())
        weight = sum(w for s, w in level.items() if s not in targets)
        full = [s for s in level if s not in targets and left * level[s] / weight > 3 * size[s]]
        if not full:
            break
        targets |= {s: 3.0 * size[s] for s in full}
    targets |= {s: left * w / weight for s, w in level.items() if s not in targets}
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert own[0]._target == pytest.approx(target)
        assert sum(r._copies * r._size for r in own) == pytest.approx(target, rel=0.02)


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(spark, docs):
    tree = sharding.plan_tree(8)
    placed = sharding.place(docs, tree, rows_per_bucket=5).collect()
    assert len(placed) == docs.count()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    grown = sharding.add_shard(tree, 8)
    moved = ids.select(sharding.shard_of(ids.doc_id, tree).alias("old"), sharding.shard_of(ids.doc_id, grown).alias("new"))
    targets = {r.new for r in moved.filter("old <> new").collect()}
    assert targets == {8}


def test_a_changed_weight_moves_documents_only_at_its_subtree(spark):
    tree = sharding.plan_tree(8)
    region = {int(k): rack.split("/")[0] for rack, kids in tree.items() if "/" in rack for k, _ in kids}
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    heavier = sharding.reweigh(tree, {0: 3.0})
    moved = ids.select(sharding.shard_of(ids.doc_id, tree).alias("old"),
                       sharding.shard_of(ids.doc_id, heavier).alias("new")).filter("old <> new").collect()
    assert moved and all(region[r.new] == region[0] for r in moved)


def test_mix_meets_targets_and_repeats(docs):
    from pyspark.sql import functions as F

    sized = docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).alias("n"))
    rows = mixing.mix(sized, F.col("n"), keep=lambda df, _: df, block_rows=20).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r._copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r._copies * r._size for r in own) - own[0]._target) <= max(r._size for r in own)


def test_near_duplicates_match_all_pairs(docs, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    expected = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j, b in enumerate(expected) if (a ^ b).bit_count() <= 2) for a in expected]
    found = [r for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None]
    assert all(r.fingerprint % 2**64 == expected[r.doc_id] and r.component_id == group[r.doc_id] for r in found)


def test_different_texts_under_one_id_both_stay(spark):
    rng = random.Random(6)
    one, other = sentence(rng, 80), sentence(rng, 80)
    docs = spark.createDataFrame([(1, one), (1, other), (1, one), (2, other), (None, one)], "doc_id bigint, text string")
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and set(kept) == {(1, one), (1, other), (None, one)}


def test_crowded_keys_lose_no_link(spark):
    rng = np.random.default_rng(1)
    base = 0x0123456789ABCDEF
    values = {base} | {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (400, 2))}
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    assert {r.root for r in simhash.connect(edges).collect()} == {min(values)}
    assert {r.node for r in simhash.connect(edges).collect()} == values - {min(values)}


def test_leaks_are_found_whole_and_fragments_are_not(spark):
    rng = random.Random(5)
    items = [f"{sentence(rng, 25)}. {sentence(rng, 8)}." for _ in range(30)]
    filler = [sentence(rng, 200) for _ in range(3)]
    texts = [f"{filler[0]} {items[3]} {filler[1]}", items[4].upper(), filler[2], " ".join(items[5].split()[:8]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (100, "")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 3), (1, 4)}
    kept = decontamination.drop_leaking_documents(docs, benchmark).collect()
    assert [r.doc_id for r in kept] == [2, 3, 4, 5]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_several_indexes_find_the_same_leaks(spark, monkeypatch):
    rng = random.Random(6)
    items = [f"{sentence(rng, rng.randint(10, 60))}. {sentence(rng, 8)}." for _ in range(40)]
    texts = [f"{sentence(rng, 150)} {item} {sentence(rng, 90)}" for item in items[::2]] + [sentence(rng, 300) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id bigint, text string")
    found = sorted(map(tuple, decontamination.find_leaks(docs, benchmark).collect()))
    assert {(doc, item) for doc, item, *_ in found} == {(i, 2 * i) for i in range(20)}
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 4000)
    apart = sorted(map(tuple, decontamination.find_leaks(docs, benchmark).collect()))
    assert [row[:2] for row in apart] == [row[:2] for row in found]
    assert np.allclose([row[2:] for row in apart], [row[2:] for row in found])
    assert sorted(r.doc_id for r in decontamination.drop_leaking_documents(docs, benchmark).collect()) == list(range(20, 40))


def test_token_counts_equal_a_tokenizer_library(texts):
    from tokenizers import Tokenizer, models

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = token_counts.load_pieces(path)
    unigram = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
    counter = token_counts.TokenCounter(pieces)
    for text in [t for t in texts if t and "日" not in t and "\n" not in t]:
        assert counter.count(text) == len(unigram.encode("▁" + text.replace(" ", "▁")).ids)
    assert counter.count(None) == counter.count("") == 0
    assert counter.count("\n") == 2  # the space before it, and one byte


# kind, expression whose last group must have so many characters
SECRETS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"AKIA([A-Z0-9]+)", 12),
    ("hex", r"([0-9a-f]+)", 32),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY(-+)", 5),
    ("github", r"gh[oprsu]_([A-Za-z0-9]+)", 36),
    ("slack", r"xox[abprs]-([A-Za-z0-9-]+)", 10),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.([A-Za-z0-9_-]+)", 10),
]


def test_secret_spans_equal_single_expressions():
    # made-up credentials and random sequences of their parts
    key = "AKIA" + "ABCD1234EFGH5678"
    texts = [f"x token: 'abcdefgh12' {key} é {'0af' * 12}", "token=secret:abcdefghijkl", "PassWord = short", None, "",
             f"a{key}\npasswd==longenough1"]
    parts = ["token", "SECRET", "api_key", "apikey", "passwd", '"', "'", " ", " ", "=", ":", "=", "abcdefgh", "x", "é", "\0", "\n",
             "AKIA", "AKIA", "ABC123DEF456", "0123456789abcdef", "0123456789abcdef", "deadbeef", "-----BEGIN ", "RSA ", "PRIVATE KEY",
             "PRIVATE KEY-----", "-----", "ghp_", "gho_", "A1b2C3d4E5f6" * 3, "xoxb-", "xoxa-", "12345-67890", "eyJ", "eyJab", ".eyJcd.", "."]
    rng = random.Random(8)
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += ["token=" + "a" * 300_000 + " " + "eyJa." * 2000]
    found = secret_scan.find_secrets(texts)
    seen = Counter()
    for text, spans in zip(texts, found, strict=True):
        expected = sorted((m.start(), i, m.end()) for i, (_, expression, least) in enumerate(SECRETS)
                          for m in re.finditer(expression, text or "", re.ASCII) if len(m[1]) >= least)
        assert spans == expected, text
        seen.update(i for _, i, _ in spans)
    assert [r.kind for r in secret_scan.RULES] == [kind for kind, _, _ in SECRETS] and min(seen[i] for i in range(7)) > 20
    assert [len(x) for x in found[:6]] == [3, 0, 0, 0, 0, 2]


def test_secrets_of_odd_tables(spark):
    # made-up credentials; a repeated row, a null and an empty text, and columns named like the result's
    rows = [(1, "token=abcdefgh", "s", 7), (1, "token=abcdefgh", "s", 7), (None, None, None, None), (2, "", "s", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string, n_hex int")
    found = secret_scan.scan_secrets(docs).collect()
    assert sorted((r.doc_id or 0, r.n_assign, r.n_hex, r.spans) for r in found) == [
        (0, 0, 0, ""), (1, 1, 0, "assign:0:14"), (1, 1, 0, "assign:0:14"), (2, 0, 0, "")]
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_automaton_finds_every_end():
    machine = compile_rules(["ab+c", "(?:b|c){2}"], [False, True])
    text = "xabbcBc ab"
    positions, masks = machine.scan(np.frombuffer(text.encode(), np.uint8))
    assert list(zip(positions.tolist(), masks.tolist())) == [(3, 2), (4, 3), (5, 2), (6, 2)]


def test_token_counts_of_odd_tables(odd_docs):
    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = sorted((r.doc_id or 0, r.n_tokens) for r in token_counts.count_tokens(odd_docs, pieces).collect())
    assert found[0] == (0, 0) and found[1] == found[2] and found[3] == (2, 0) and found[4][1] >= 100_000 * found[1][1]
    assert token_counts.count_tokens(odd_docs.limit(0), pieces).count() == 0


def test_resampling_of_odd_tables(odd_docs):
    found = resampling.resample(odd_docs, odd_docs.filter("doc_id = 3"), 1.0).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 1, 2, 3] and all(r.kept for r in found)
    weights = {(r.doc_id, r.log_weight) for r in found}  # the repeated rows weigh the same
    assert len(weights) == 4 and {(None, 0.0), (2, 0.0)} < weights
    assert resampling.resample(odd_docs.limit(0), odd_docs, 1.0).count() == 0


def test_toxicity_of_odd_tables(spark, odd_docs):
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (None, 1), (4, None)], "doc_id bigint, toxic int")
    found = toxicity.score_toxicity(odd_docs, labels).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 1, 2, 3] and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id == 1}) == len({r.score for r in found if r.doc_id in (2, None)}) == 1
    assert toxicity.score_toxicity(odd_docs.limit(0), labels).count() == 0


def test_misspelled_terms_and_quotations():
    finder = toxicity.TermFinder(["blockhead", "oaf"])
    found = {(row, exact) for row, _, _, exact in finder.finds(
        ["a blockhead!", "blokhead", "bl0ckhead", "blockheadd", "blckhed", "oaf", "oak", None, ""])}
    assert found == {(0, True), (1, False), (2, False), (3, False), (5, True)}
    text = 'they said "you blockhead" twice'
    assert toxicity.is_quoted(text, text.index("blockhead"), text.index("blockhead") + 9)
    assert not toxicity.is_quoted("you blockhead", 4, 13)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 40) + (" you blockhead " if i % 4 == 0 else " ") + sentence(rng, 5), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, labels).collect()
    assert len(scored) == 402
    assert all(r.predicted == int(r.doc_id % 4 == 0 and r.doc_id < 1000) for r in scored if r.held_out or r.doc_id > 999)


def test_every_qualifying_term_counts_and_no_labels_mean_no_toxicity(spark):
    rng = random.Random(14)
    insults = sorted({f"{sentence(rng, 1)}{chr(97 + i % 26)}{chr(97 + i // 26)}zz" for i in range(676)})
    # Made-up documents: the toxic ones hold every invented insult after many different words.
    rows = [(i, " ".join(f"{sentence(rng, 1)}{i} {word}" for word in insults) if i % 2 else sentence(rng, 3000)) for i in range(24)]
    docs = spark.createDataFrame([*rows, (99, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id bigint, toxic int")
    finder = toxicity.learn_terms(docs, labels)
    assert {row for row, _, _, exact in finder.finds(insults) if exact} == set(range(len(insults))) and len(insults) > 600
    scored = toxicity.score_toxicity(docs, labels.limit(0)).collect()
    assert len(scored) == 25 and all(r.score == 0 and r.predicted == 0 for r in scored)
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_word_hashes_depend_on_the_word_alone():
    hashes, begins = word_hashes(["One two", None, " two\nthree  one ", ""])
    assert begins.tolist() == [0, 2, 2, 5, 5]
    assert hashes[0] == hashes[4] and hashes[1] == hashes[2] and len(set(hashes.tolist())) == 3


def test_resampling_prefers_the_target(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 60) if i % 2 else " ".join(rng.choices(["$$$", "%%%", "###"], k=60))) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id bigint, text string")
    drawn = resampling.resample(docs, spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id bigint"), 0.5)
    kept = [r.doc_id for r in drawn.collect() if r.kept]
    assert len(kept) == 101 and sum(i % 2 for i in kept) >= 99


def test_language_model_learns_and_scores_every_document(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["alpha beta gamma delta"] * rng.randint(20, 60))) for i in range(60)]
    docs = spark.createDataFrame([*rows, (100, None), (101, ""), (102, "delta delta alpha gamma " * 20)],
                                 "doc_id bigint, text string")
    scored = {r.doc_id: r for r in masked_lm.score_likelihood(docs).collect()}
    assert scored[100].n_tokens == scored[101].n_tokens == 0 and scored[100].mean_log_likelihood is None
    assert min(scored[i].mean_log_likelihood for i in range(60)) > scored[102].mean_log_likelihood


def made_up_languages(n: int) -> list[str]:
    """Texts of two invented languages with 300 words each, in which some words call for the next."""
    rng = random.Random(11)
    words = [[f"{first}{sentence(rng, 1)}{i}" for i in range(300)] for first in "xy"]
    found = []
    for i in range(n):
        text = [rng.randrange(300)]
        while len(text) < 200:
            text.append((text[-1] * 7 + 1) % 300 if rng.random() < 0.5 else int(300 * rng.random() ** 2))
        found.append(" ".join(words[i % 2][w] for w in text))
    return found


def test_language_model_beats_word_frequencies_on_held_out_text(spark):
    texts = made_up_languages(1100)
    docs = spark.createDataFrame(list(enumerate(texts[:1000])), "doc_id bigint, text string")
    vocabulary = masked_lm.learn_vocabulary(docs)
    weights = masked_lm.fit(masked_lm.cut_into_shares(masked_lm.tokenize(docs, vocabulary)), vocabulary.counts)
    tokens, _, _ = vocabulary.tokenize(texts[1000:])
    joined, at = masked_lm._windows([tokens.tobytes()])
    frequencies = np.log(np.maximum(vocabulary.counts, 1) / vocabulary.counts.sum())[tokens].mean()
    assert masked_lm.log_probabilities(weights, joined, at).mean() > frequencies + 0.3


def test_every_position_is_trained_once(spark, monkeypatch, tmp_path):
    def note(weights, joined, at, moments, seen):
        with open(tmp_path / f"{random.SystemRandom().random()}", "w") as file:
            file.write(" ".join(str(t) for t in joined[at]))

    monkeypatch.setattr(masked_lm, "train", note)
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(40 + i))) for i in range(20)],
                                 "doc_id bigint, text string")
    vocabulary = masked_lm.learn_vocabulary(docs)
    masked_lm.fit(masked_lm.cut_into_shares(masked_lm.tokenize(docs, vocabulary)), vocabulary.counts)
    trained = Counter(t for file in tmp_path.iterdir() for t in file.read_text().split())
    assert len(trained) == sum(40 + i for i in range(20)) and set(trained.values()) == {1}


def test_scores_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "SHARE_WORDS", 2000)
    monkeypatch.setattr(masked_lm, "AVERAGED", 3)  # several stages of averaging
    docs = spark.createDataFrame([*enumerate(made_up_languages(60)), (None, "x y"), (None, "x y")], "doc_id bigint, text string")
    found = [sorted((str(r.doc_id), r.log_likelihood) for r in masked_lm.score_likelihood(docs.repartition(n)).collect())
             for n in (1, 7)]
    assert [x[0] for x in found[0]] == [x[0] for x in found[1]]
    assert np.allclose([x[1] for x in found[0]], [x[1] for x in found[1]], rtol=1e-5)


def test_log_probabilities_match_a_plain_computation():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=(masked_lm.ROWS, masked_lm.WIDTH)) * 0.3
    text = np.array([5, masked_lm.RARE, masked_lm.IN_CLASSES + 200, 7, masked_lm.IN_CLASSES], np.uint16)
    joined, at = masked_lm._windows([text.tobytes()])
    softmax = lambda x: np.exp(x) / np.exp(x).sum()
    expected = []
    for place in at:
        hidden = np.tanh(sum(weights[joined[place + side]] * weights[masked_lm.SCALES + i] for i, side in enumerate(masked_lm.SIDES)))
        hidden[-1] = 1
        target = int(joined[place]) - masked_lm.IN_CLASSES
        first = softmax(weights[masked_lm.FIRST:masked_lm.SECOND] @ hidden)
        if target < 0:
            expected.append(np.log(first[joined[place]]))
            continue
        kind, word = divmod(target, masked_lm.CLASS_WORDS)
        begin = masked_lm.SECOND + kind * masked_lm.CLASS_WORDS
        second = softmax(weights[begin:begin + masked_lm.CLASS_WORDS] @ hidden)
        expected.append(np.log(first[masked_lm.IN_CLASSES + kind]) + np.log(second[word]))
    assert np.allclose(masked_lm.log_probabilities(weights, joined, at), expected)


def test_rare_words_have_scores_of_their_own(spark):
    texts = made_up_languages(200)
    swapped = texts[0].split()
    common = {w for w, _ in Counter(" ".join(texts).split()).most_common(100)}
    rarer = sorted({w for w in " ".join(texts[::2]).split()} - common)
    change = dict(zip(rarer, rarer[1:] + rarer[:1]))
    texts += [" ".join(change.get(w, w) for w in swapped), "unseen " * 20, "nuesen " * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scores = {r.doc_id: r.log_likelihood for r in masked_lm.score_likelihood(docs).collect()}
    assert abs(scores[0] - scores[200]) > 1e-3
    tokens, spelled, _ = masked_lm.Vocabulary(np.empty(0, np.uint64), np.empty(0, np.int64),
                                              np.ones((256, 256), np.int64)).tokenize(["ab  abc", None, "\té"])
    assert set(tokens) == {masked_lm.RARE} and np.allclose(spelled, -np.log(256) * np.array([3, 4, 3]))


CLASHING = ["_order", "_target", "_source", "_size", "_words", "_lang", "_quality", "_kept", "_fingerprint", "_start",
            "_bucket", "_nth", "_row", "_copies", "extra0", "a.b", "n_chars", "fingerprint"]


def test_stages_accept_odd_rows_and_empty_tables(spark, docs, tmp_path):
    """Columns of any name keep their values through every stage."""
    from pyspark.sql import functions as F

    benchmark = spark.createDataFrame([(0, "karin mitersun velloka dorpa eshmi terlo. sunsun rinmi vel.")],
                                      "item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = docs.select("doc_id", "text", "lang", "source", *[
        F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")).alias(name) for name in CLASHING])
    for name, frame in (("full", docs), ("empty", docs.limit(0))):
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            before = frame.columns
            stage(spark, frame, str(tmp_path)).write.parquet(str(tmp_path / f"{name}{i}"))
            frame = spark.read.parquet(str(tmp_path / f"{name}{i}"))
            assert frame.columns[:len(before)] == before
            for row in frame.collect():
                assert all(row[c] == (f"{c} {row.doc_id}" if row.doc_id is not None else None) for c in CLASHING)
        assert (frame.count() > 0) == (name == "full")
