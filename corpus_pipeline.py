"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, documents, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. The first four
return documents with their columns unchanged; the last adds to each document
how many of its words the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, language_id, secret_scan, shingle_join, source_mixing
from quarry.llm.tables import written
from quarry.session import table

# Mean probability of the words' likeliest languages below which a text is in no
# known language.
LEAST_CLARITY = 0.35


def known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters or in no language of the corpus.

    Text in several known languages stays. Where no language is labelled, all
    documents with letters stay."""
    model = language_id.train(documents)
    found = language_id.identifier(documents, model)("text")
    known = F.lit(model.languages == [language_id.UNKNOWN]) | (found["lang"] != language_id.UNKNOWN)
    return documents.where(known & (found["clarity"] >= LEAST_CLARITY))


def single_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies."""
    return shingle_join.drop_copies(documents)


def without_benchmarks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth stands in the benchmark."""
    name = "benchmark text"
    marked = decontamination.mark_benchmark_text(documents, table(spark, folder, "benchmark"), name)
    return marked.where(~decontamination.is_contaminated(F.col(name))).select(documents.columns)


def without_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials inside the texts; every document stays."""
    return secret_scan.redact(documents)


def training_mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of words taken."""
    sized = documents.withColumn("size", source_mixing.word_count(F.col("text")))
    return source_mixing.mix(sized, [5, 2, 1], share=1.5, max_epochs=2.0).where("taken > 0")


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", single_copies),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("source mixing", training_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    documents = table(spark, folder, "documents")
    for _, stage in STAGES:
        documents = written(stage(spark, documents, folder), "corpus")
    return documents
