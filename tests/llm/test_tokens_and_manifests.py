"""Token files, token alignment and dataset manifests against plain Python."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import merkle, token_alignment, token_files
from quarry.session import scratch_path

# Made-up texts: white space of all kinds, names of special tokens, long words,
# characters of several bytes, and rows that repeat.
TEXTS = [
    "The cat's  sat\n\non the mat. ", "", None, " ", "<|endoftext|> </s> <s>", "x  y　  z  w", "a\tb\r\n c;\r d\x0b e",
    "été naïve 汉字 🙂 ́e", "Ω" * 3000, "word", "word", "ﬁ ½ ²", "  two  spaces  ", "\n", "-- 12345 --\n\t x", "lorem ipsum " * 2000, "a\x00b \x01 c",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(None if k == 3 else k // 2, t, "x") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string"), rows


def test_token_files_come_back(spark, texts):
    frame, rows = texts
    path, tokenizer = scratch_path(spark, "tokens"), Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    index = token_files.write_tokens(frame, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    got = token_files.read_tokens(spark, path).orderBy("start").collect()
    want = Counter((k, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for k, t, _ in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got[:-1]]).tolist()
    assert got[0].doc_id is None and [r.doc_id for r in got[1:]] == sorted(r.doc_id for r in got[1:])
    some = token_files.read_tokens(spark, path, index.where("doc_id = 5")).collect()
    assert sorted(bytes(r.ids) for r in some) == sorted(bytes(r.ids) for r in got if r.doc_id == 5)


def test_no_documents_make_an_empty_token_file(spark, texts):
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(texts[0].limit(0), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    assert token_files.read_tokens(spark, path).collect() == []


def test_frames_share_a_trained_dictionary(spark):
    rng = np.random.default_rng(1)
    words = ["tree", "river", "stone", "cloud", "light", "under", "walks"]
    rows = [(k, " ".join(rng.choice(words, 60)) + f" {k}") for k in range(600)]
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    shared = spark.read.parquet(f"{path}/dictionary").first()
    assert len(shared.content) > 1000 and hashlib.sha256(shared.content).hexdigest() == shared.digest
    assert token_files.read_tokens(spark, path).where("octet_length(ids) = 4 * n_tokens").count() == 600


@pytest.fixture(scope="module")
def aligned():
    """Groups of every made-up text, found by comparing all ends."""
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    known = token_alignment.byte_characters()
    a_bytes = lambda i: bytes(known[c] for c in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in TEXTS:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [[of(i) for i in side] for of, side in zip((a_bytes, b_bytes), ids)]
        if text and any(b"".join(p) != f" {text}".encode() for p in parts):
            ids, parts = [[], []], [[], []]
        ends = [np.cumsum([len(p) for p in side]).tolist() for side in parts]
        groups, last = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            here = [side.index(end) + 1 for side in ends]
            groups.append(tuple(tuple(i[x:y]) for i, x, y in zip(ids, last, here)))
            last = here
        found.append(groups)
    return found


def test_tokens_align_where_they_end_together(spark, aligned):
    paths = [tokenizer_path(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    groups = token_alignment.align(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), *paths)
    for r in groups.collect():
        a, b, a_sizes, b_sizes = (np.frombuffer(r[side], "<u4") for side in token_alignment.SIDES)
        cut = lambda ids, sizes: [tuple(part.tolist()) for part in np.split(ids, np.cumsum(sizes))[:-1]]
        assert list(zip(cut(a, a_sizes), cut(b, b_sizes))) == aligned[r.doc_id]
    pairs = [[(a[-1], b[-1]) for a, b in text] for text in aligned]
    count, most = Counter(p for text in pairs for p in text), defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = {(k, sum(count[p] == most[p[1]] for p in text), sum(count[p] for p in text)) for k, text in enumerate(pairs)}
    for size in (2_000_000, 50):
        assert set(map(tuple, token_alignment.score_documents(groups, size).collect())) == want


def tree(nodes, arity, digest):
    """Root and, for every leaf, its siblings on the way up."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + arity, len(nodes))) for k in range(0, len(nodes), arity)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    paths[leaf] += [nodes[j] for j in run if j != k]
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_manifest_matches_plain_trees(spark, arity):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    rows = [(k, source, f"é {k % 4}\n" if k % 5 else None) for source, n in ((None, 4), ("a", 1), ("b", 10), ("", 9), ("é", 28)) for k in range(n)]
    rows += [(3, "b", "again"), (3, "b", "again"), (None, "a", "no key")]
    frame = spark.createDataFrame(rows, "key long, source string, text string").withColumn("leaf", merkle.record_digest("key", "source", "text")).withColumn("root", F.lit(7))
    by = defaultdict(list)
    for r in rows:
        by[r[1]].append((r[0] is not None, r[0] or 0, digest("".join(map(field, r)))))
    order = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(by[s])], arity, digest) for s in order}
    root, tops = tree([trees[s][0] for s in order], arity, digest)
    want = Counter((s, leaf, trees[s][0], root, digest("".join(path + tops[k]))) for k, s in enumerate(order) for (*_, leaf), path in zip(sorted(by[s]), trees[s][1]))
    found = merkle.manifest(frame, "source", "key", arity=arity)
    shown = found.select("source", *(merkle.hex_text(F.col(c)) for c in ("leaf", "subroot", "root")), merkle.path_digest(F.col("path")), merkle.folded_root(F.col("leaf"), F.col("path")) == F.col("root")).collect()
    assert Counter(tuple(r)[:5] for r in shown) == want and all(r[5] for r in shown)
    changed = F.unhex(F.sha2(F.lit("other"), 256))
    assert found.where(merkle.folded_root(changed, F.col("path")) == F.col("root")).count() == 0


def test_manifest_of_no_records(spark):
    frame = spark.createDataFrame([], "key long, source string, leaf binary")
    assert merkle.manifest(frame, "source", "key").collect() == []
