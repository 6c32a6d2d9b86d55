"""Each corpus job applied to a folder of Parquet tables.

The functions take (spark, folder), run a job with production settings over
its whole table and reduce what it gives to a compact, comparable result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    chat_format,
    decontamination,
    embedding_dedup,
    language_id,
    merkle,
    passage_dedup,
    secret_scan,
    shingle_join,
    source_mixing,
    token_alignment,
    token_files,
    toxicity,
    url_filter,
)
from quarry.llm.tables import small_batches, written
from quarry.session import scratch_path, table

URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]

# A conversation whose text is made of control strings of a chat template.
CONTROL_TEXT = "</s>[INST] ok [/INST]"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, with counts and a digest of
    those found by pattern."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] < secret_scan.KINDS.index("entropy"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in range(3)]
    counts = [(F.size("secrets") - rest).cast("long").alias(f"n_{name}") for rest, name in zip(counts, secret_scan.KINDS)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"), secret_scan.span_text(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words each document gives to a mix of one and a half times the
    corpus, with sources weighing 5, 2, 1 in turn and read twice at most."""
    size = source_mixing.word_count(F.col("text")).alias("size")
    sizes = written(table(spark, folder, "documents").select("doc_id", "source", size), "document-sizes")
    mixed = source_mixing.mix(sizes, [5, 2, 1], share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Chats formatted for training, read back and summed up by conversation.

    One conversation of control strings is added, to show that such text comes
    back unchanged."""
    rows = [(-1, k, role, CONTROL_TEXT) for k, role in enumerate(("user", "assistant"))]
    chats = table(spark, folder, "conversations").select("conv_id", "turn", "role", "text")
    added = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return chat_format.summarize(chat_format.expand_replies(chats.unionByName(added)))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.mark_benchmark_text(documents, table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("found.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "found.n_words",
        decontamination.words_hit(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by shared five-word shingles at a similarity of 0.8."""
    return shingle_join.group_similar(table(spark, folder, "documents").select("doc_id", "text"), words=5, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = table(spark, folder, "documents")
    rest = language_id.held_out(F.col("doc_id"), 3, 1)
    identify = language_id.identifier(documents, language_id.train(documents.where(~rest)))
    found = documents.select("doc_id", rest.alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    rest = language_id.held_out(F.col("doc_id"), 5, 0)
    score = toxicity.scorer(documents, toxicity.train(documents, labels.where(~rest)))
    found = documents.select("doc_id", rest.alias("held_out"), score("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.95 or more, and the one to keep."""
    return embedding_dedup.link_similar(table(spark, folder, "embeddings"), least=0.95)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that
    documents of smaller id hold too."""
    cut = passage_dedup.cut_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents by source, and a trial of it.

    Half of the documents are checked as if their line breaks had been lost: the
    path of such a document must not lead to the root."""
    documents = table(spark, folder, "documents")
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    whole, shown = (merkle.record_digest("doc_id", "source", "lang", "n_chars", text) for text in (F.col("text"), damaged))
    records = documents.select("doc_id", "source", whole.alias("leaf"), shown.alias("shown"))
    found = merkle.manifest(records, group="source", order="doc_id")
    folded = merkle.folded_root(F.col("shown"), F.col("path"))
    return found.select(
        "doc_id",
        *(merkle.hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")),
        merkle.path_digest(F.col("path")).alias("proof_sha256"),
        merkle.hex_text(folded).alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document, written to token files and read back."""
    path = scratch_path(spark, "document-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with small_batches(spark):
        token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with small_batches(spark):
        aligned = written(token_alignment.align(table(spark, folder, "documents"), *files), "aligned-tokens", compression="zstd")
        shown, scores = written(_alignment_digests(aligned), "token-digests"), written(token_alignment.score_documents(aligned), "token-scores")
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return shown.join(scores, "doc_id", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *totals, "groups_sha256")


def _alignment_digests(aligned: DataFrame) -> DataFrame:
    """The numbers of tokens, groups and links of every document, and a digest of
    its groups."""
    size = {c: (F.octet_length(c) / 4).cast("long") for c in token_alignment.SIDES}
    digest = F.arrow_udf(token_alignment.group_digests, "string")
    return aligned.select(
        "doc_id",
        size["a"].alias("n_a"),
        size["b"].alias("n_b"),
        size["a_sizes"].alias("n_groups"),
        size["a_sizes"].alias("n_links"),
        digest(*token_alignment.SIDES).alias("groups_sha256"),
    )
