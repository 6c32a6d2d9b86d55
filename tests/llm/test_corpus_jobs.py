"""Corpus jobs on small rows made up for the tests, against plain Python."""

import math
import random
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (
    chat_format,
    decontamination,
    embedding_dedup,
    language_id,
    passage_dedup,
    secret_scan,
    shingle_join,
    source_mixing,
    toxicity,
    url_filter,
)
from quarry.llm.components import connected_components
from quarry.llm.word_hash import WordTable


def prose(rng, words):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sé"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(1)
    texts = [prose(rng, rng.choice([3, 40, 120])) for _ in range(40)]
    shared = prose(rng, 30)
    rows = [(k, t) for k, t in enumerate(texts)]
    rows += [(100 + k, texts[k]) for k in range(5)] + [(200 + k, texts[k] + " zz") for k in range(8)]
    rows += [(300 + k, f"{prose(rng, 20)} {shared} {prose(rng, 20)}") for k in range(5)]
    rows += [(400, None), (401, ""), (402, " \n"), (403, "word"), (403, "word"), (404, "WORD"), (405, "a" * 200), (406, "b" + "a" * 120), (407, prose(rng, 5000))]
    return spark.createDataFrame(rows, "doc_id long, text string"), rows


def test_similarity_join_matches_all_pairs(documents):
    frame, rows = documents
    sets = {}
    for key, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = shingle_join.group_similar(frame).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), root[k]) for k, s in sets.items()}
    kept = [r.doc_id for r in shingle_join.drop_copies(frame).collect()]
    assert sorted(kept) == sorted(k for k in sets if root[k] == k)


def without_repeats(rows):
    """What brute force leaves of each text, as bytes."""
    first = {}
    for key, text in sorted((k, (t or "").encode()) for k, t in rows):
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], key)
    want = []
    for key, text in rows:
        data = (text or "").encode()
        gone = {q for p in range(len(data) - 49) if first[data[p : p + 50]] < key for q in range(p, p + 50)}
        want.append((key, bytes(b for q, b in enumerate(data) if q not in gone)))
    return sorted(want)


def test_repeated_passages_match_brute_force(documents):
    frame, rows = documents
    assert sorted((r.doc_id, bytes(r.kept)) for r in passage_dedup.cut_repeats(frame).collect()) == without_repeats(rows)


def test_repeated_passages_where_a_third_of_the_rows_is_one_text(spark):
    rng = random.Random(8)
    common = prose(rng, 60)
    rows = [(k, common if k % 3 == 0 else f"{prose(rng, 20)} {common[k % 50:]}" if k % 3 == 1 else prose(rng, 40)) for k in range(-30, 270)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, bytes(r.kept)) for r in passage_dedup.cut_repeats(frame).collect()) == without_repeats(rows)
    assert passage_dedup.cut_repeats(frame.where("false")).count() == 0


def test_language_sample_takes_copies_once(spark):
    rows = [("the same words", "en")] * 500 + [(f"words {k}", "en") for k in range(50)] + [("mots", "fr"), (None, "fr"), ("x", None)]
    sample = language_id.training_sample(spark.createDataFrame(rows, "text string, lang string"), per_language=1000, max_chars=100, seed=5)
    assert sorted(map(tuple, sample.collect())) == sorted(set(rows[:-2]))


@pytest.mark.parametrize("block_bytes", [1 << 26, 300])
def test_benchmark_windows_match_brute_force(spark, documents, block_bytes):
    frame, rows = documents
    items = [(1, rows[1][1]), (2, "word"), (3, rows[50][1] or ""), (4, None), (5, "..."), (6, "Lo ka " + rows[39][1][:300])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for key, text in items:
        w = words(text)
        for k in range(max(0, len(w) - 13) + 1 if w else 0):
            windows[tuple(w[k : k + 13])].add(key)
    want = []
    for key, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    found |= windows[tuple(w[k : k + n])]
                    hit |= set(range(k, k + n))
        want.append((key, len(w), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.mark_benchmark_text(frame, benchmark, block_bytes=block_bytes)
    got = got.select("doc_id", "found.n_words", decontamination.words_hit(F.col("found")), F.array_sort("found.items")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str(w) for w in want)


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 102), (101, 102), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(1, 61)} | {101: 100, 102: 100}


def test_url_rules_and_cascade(spark):
    hosts = [f"h{k}.example.com" for k in range(3000)]
    pages = spark.createDataFrame([(k, f"http://{h}/x?q") for k, h in enumerate(hosts)] + [(-1, None), (-2, "no address"), (-3, "x://A.NET/de/#a")], "page_id long, url string")
    listed = spark.createDataFrame([(h,) for h in hosts[::7]], "host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, [url_filter.Rule("block", "net"), url_filter.Rule("allow", "a.net", "/de/")], listed).collect()}
    assert all((got[k].verdict == "block") == (k % 7 == 0) for k in range(3000))
    assert [(got[k].host, got[k].rule, got[k].verdict) for k in (-1, -2, -3)] == [("", None, "allow"), ("", None, "allow"), ("a.net", "a.net/de/", "allow")]


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 24))
    x = np.concatenate([base, base[:10] + 0.02 * rng.normal(size=(10, 24)), base[:3] * 2, base[:1].repeat(400, 0) + 0.03 * rng.normal(size=(400, 24))])
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 24), (902, [math.nan] * 24), (903, [1.0, None])]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in embedding_dedup.link_similar(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(got[k].n_links for k in range(len(x))) >= 0.99 * (links.sum() - len(x))
    assert all(got[k].n_links <= links[k].sum() - 1 for k in range(len(x)))
    assert got[405].component_id == 0 and all(got[k].kept and got[k].n_links == 0 for k in range(900, 904))


def test_every_meeting_belongs_to_one_bucket():
    # Own buckets come first; the first pair meets only in further probes.
    a = np.array([[[1, 2, 3], [4, 5, 6]], [[1, 2, 3], [4, 5, 6]]])
    b = np.array([[[7, 3, 2], [8, 9, 5]], [[7, 8, 9], [4, 6, 5]]])
    assert embedding_dedup._first_meeting(a, b).tolist() == embedding_dedup._first_meeting(b, a).tolist() == [2, 4]


def test_secrets_and_entropy(spark):
    # Made-up credentials.
    texts = ['é token: "Ab1defgh"', "secret=abc AKIA" + "Z9" * 8, "id " + "0a" * 16, "see Zx8kQ2vR7pLm4TnW9sBd3Yh!", "550e8400-e29b-41d4-a716-446655440000", None]
    frame = spark.createDataFrame([(k, t, 0, k) for k, t in enumerate(texts)], "doc_id int, text string, n_chars long, secrets int")
    got = [r[0] for r in secret_scan.find_secrets(frame, "s").orderBy("doc_id").select(secret_scan.span_text(F.col("s"))).collect()]
    assert got == ["assign:2:18", "access:11:31", "hex:3:35", "entropy:4:27", "", ""]
    clean = secret_scan.redact(frame).orderBy("doc_id").collect()
    assert [r.text for r in clean][3:] == ["see [secret]!", texts[4], None] and [r.secrets for r in clean] == list(range(6))
    word = "abcabcabdzzqabcabcabdzzq0123"
    window = lambda w: -sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w))
    peak = spark.range(1).select(secret_scan.peak_entropy(F.lit(word))).first()[0]
    assert peak == pytest.approx(max(window(word[k : k + 20]) for k in range(len(word) - 19)))


@pytest.mark.parametrize(
    "alphabet, length",
    [(string.ascii_uppercase + "234567", 24), (string.ascii_lowercase + string.digits, 24), (string.ascii_letters + string.digits, 20), (string.ascii_letters + string.digits + "+/", 20)],
)
def test_random_keys_of_every_alphabet_are_found(spark, alphabet, length):
    # Made-up keys; those without a digit count as words.
    rng = random.Random(6)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
    keys = [(k,) for k in keys if re.search("[0-9]", k)]
    found = spark.createDataFrame(keys, "key string").where(secret_scan.looks_random(F.col("key"))).count()
    assert found >= 0.98 * len(keys)


def test_keys_joined_to_placeholders_are_found(spark):
    # Made-up keys, and the example key of cloud manuals.
    key = "Zx8kQ2vR7pLm4TnW9sBd3Yh"
    joined = [f"/sample-app/{key}", f"example_key={key}", f"{key}-placeholder", "example_key=Zx8kQ2vR7pL/m4TnW9sBd3Yh"]
    fake = [f"example{key}", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "sample-550e8400-e29b-41d4-a716-446655440000", "/sample-app/changeme-xxxxxxxx1"]
    rows = spark.createDataFrame([(t,) for t in joined + fake], "text string")
    assert {r.text for r in rows.where(secret_scan.looks_random(F.col("text"))).collect()} == set(joined)


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice(["a", "b", "b", "b", None]), rng.randint(0, 90)) for k in range(500)] + [(900, "empty", 0)]
    got = source_mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), [5, 2, 1]).collect()
    by = defaultdict(list)
    for r in got:
        by[r.source].append(r)
        assert 0 <= r.taken <= 2 * r.size
    assert len(got) == len(rows) and all(abs(sum(r.taken for r in v) - v[0].target) <= 1 for v in by.values())
    assert sum(v[0].target for v in by.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))


def test_chats_come_back_unchanged(spark):
    # Made-up turns that hold control strings.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>x<|im_sep|>", r"<\|im_end|> <\\s>", "", None, "<<SYS>>"]
    rows = [(1, k, role, t) for k, (role, t) in enumerate(zip(["user", "assistant", "system", "assistant", "user", None], texts))]
    examples = chat_format.expand_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = examples.orderBy("example").select("text", "loss_start", "loss_end", chat_format.read_turns(F.col("text")).alias("turns")).collect()
    assert [(t.role, t.text) for t in found[-1].turns] == [(r[2] or "", r[3] or "") for r in rows]
    assert len(found) == 3 and [r.loss_end > r.loss_start for r in found] == [True, False, False]


def test_marginals_match_all_paths():
    rng = np.random.default_rng(4)
    scores, switch = rng.random((4, 2)), rng.random((2, 2)) + 0.1
    weight = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        p = np.prod([scores[t, s] for t, s in enumerate(path)]) * np.prod([switch[a, b] for a, b in zip(path, path[1:])])
        weight[range(4), path] += p
    found, seen = language_id.marginals(scores.copy(), switch, np.array([0, 4, 4]))
    assert np.allclose(found, weight / weight.sum(1, keepdims=True)) and seen.sum() == pytest.approx(3)


def test_languages_of_mixed_and_empty_text():
    model = language_id.fit(["the house and the garden with roses " * 9, "das haus und der garten mit rosen " * 9], ["en", "de"])
    texts = pa.array(["the garden and roses", "und das haus", None, "12 !", "—"])
    got = language_id.label_texts(texts, model, WordTable(language_id.word_scores(model)))
    assert got.field("lang").to_pylist() == ["en", "de", "und", "und", "und"]


def test_text_in_many_languages_and_unlabelled_text_stay(spark):
    said = {"en": "the house and the garden with roses ", "de": "das haus und der garten mit blumen ", "fr": "une maison avec les jardins fleuris ", "fi": "talo ja puutarha jossa kukkia kasvaa "}
    rows = [(k, text * 9, lang) for k, (lang, text) in enumerate(said.items())] + [(4, "".join(said.values()) * 5, None), (5, "12 !", None), (6, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for frame in (documents, documents.withColumn("lang", F.lit(None).cast("string"))):
        assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, frame, "").collect()) == [0, 1, 2, 3, 4]


def test_spaced_letters_score_alike_at_any_place():
    # Made-up texts; "grob" stands for an insult.
    like = toxicity.Likeness(["grob"])
    found = like(pa.array(["g r o b", "g r o b", "a b", "g r o b", "", "g r", "o b"]))
    assert (found[:, 0] > 0.9).tolist() == [True, True, False, True, False, False, False]


def test_word_likeness_equals_every_kernel_from_the_floor_up():
    rng = random.Random(3)
    # Made-up words; some share a few or most letters with a landmark.
    landmarks = ["grobnik", "kalomit", "aaaa", "štrk"]
    words = ["", "7", "^", "g", "GROBNIK", "g-r-o-b-n-i-k", "a" * 40, "grobnik" * 9, "štrk", *landmarks]
    words += ["".join(rng.choice("grobnikalmt") for _ in range(rng.randint(1, 9))) for _ in range(2000)]
    words += [w[:k] + rng.choice("xgo") + w[k + rng.randint(0, 2) :] for w in landmarks for k in range(len(w))]
    weights = np.zeros((len(words) + len(landmarks), 1 << 15))
    keys, owner, weight = toxicity.subsequences(words + landmarks)
    weights[owner, keys] = weight
    kernel = weights[: len(words)] @ weights[len(words) :].T
    found = toxicity.word_likeness(words, toxicity.landmark_table(landmarks))
    sure = abs(kernel - toxicity.FLOOR) > 1e-5
    assert np.allclose(found[sure], np.where(kernel >= toxicity.FLOOR, kernel, 0)[sure], atol=1e-5)
    assert 20 < (found > 0).any(1).sum() < 1500


def test_words_unlike_any_landmark_are_left_out_early(monkeypatch):
    table, merge, merged = toxicity.landmark_table(["grobnik"]), toxicity._merged, []

    def counted(keys, owner, weights):
        merged.extend(np.unique(owner))
        return merge(keys, owner, weights)

    monkeypatch.setattr(toxicity, "_merged", counted)
    found = toxicity.word_likeness(["the", "kalomiter", "grobnik", "house", ""], table)
    assert merged == [2] and (found[:, 0] > 0).tolist() == [False, False, True, False, False]


def test_toxicity_sees_through_gaps():
    rng = random.Random(5)
    # Made-up texts; "grobnik" stands for an insult.
    texts = [prose(rng, 30) + (" grobnik " if k % 4 == 0 else " ") + prose(rng, 9) for k in range(200)]
    model = toxicity.fit(texts, [int(k % 4 == 0) for k in range(200)])
    like = toxicity.Likeness(model.landmarks)
    margin = like(pa.array(["a grobnik", "a g.r.o.b.n.i.k", "g r o b n i k", "kalomi ter", None])) @ model.weights + model.offset
    assert (margin > 0).tolist() == [True, True, True, False, False]


def test_secrets_of_very_long_texts(spark):
    # Made-up keys in long texts, and a long path-like string.
    keys = " ".join(f"{k:08x}" * 4 for k in range(2000))
    rows = [(1, "ab_" * 300_000 + "1a2b"), (2, keys), (3, keys.replace(" ", "é "))]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    pattern = re.compile(secret_scan.HEX_KEY)
    assert [[(s.start, s.end) for s in r.secrets] for r in found] == [[m.span() for m in pattern.finditer(t)] for _, t in rows]


def test_vectors_of_other_lengths_link_with_nothing(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0, 0.0]), (3, [2.0, 4.0, 6.0]), (4, [1.0])]
    got = embedding_dedup.link_similar(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(1, 1, 1), (2, 0, 2), (3, 1, 1), (4, 0, 4)}
