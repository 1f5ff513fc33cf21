"""Prepare a training corpus: filter, deduplicate, decontaminate, redact and pack documents.

Each stage takes the documents that the one before kept, and is written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontaminate, jaccard, packing, secret_scan, tokens, toxicity
from orderlake.llm.storage import Scratch

# Rows of 64 marks each that tell which documents may be dropped.
MARKS = 1 << 17


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns in one, so that none clashes with a column that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[name for name in docs.columns if name != "text"]).alias("others"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose doc_id isn't in ``dropped``; the texts of most stay where they are.

    Every task gets a table of marks, ``64 * MARKS`` bits at most, in which the hash of each dropped id is set. A document
    without a mark stays. Only the others, dropped or not, are sent to be joined with the ids.
    """
    ids = Scratch(docs.sparkSession, "dropped").write(dropped.select(F.col("doc_id").cast("long")).distinct(), "ids")
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * MARKS))
    row, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = F.broadcast(ids.groupBy(row.alias("marks_row")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks_bits")))
    marked = (row == marks["marks_row"]) & (F.getbit(marks["marks_bits"], bit) == 1)
    return docs.join(marks, marked, "left_anti").union(
        docs.join(marks, marked, "left_semi").join(ids, "doc_id", "left_anti").select(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score under 0.5; those without text score as empty ones do."""
    columns = [F.col(name if name == "text" else f"others.{name}") for name in docs.columns]
    model = toxicity.fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_texts(_apart(docs), model).where("score < 0.5").select(*columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a Jaccard similarity of 0.8 on five-word shingles, keep the smallest doc_id."""
    groups = jaccard.similar_texts(docs, words=5, min_percent=80)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, altered ones included."""
    return _without(docs, decontaminate.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret."""
    found = secret_scan.find_secrets(_apart(docs), secret_scan.fit(docs))
    columns = {name: F.col(f"others.{name}") for name in docs.columns} | {
        "text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return secret_scan.redacted(found).select(*[columns[name].alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences: (capacity, used, pieces)."""
    return packing.pack_sequences(tokens.count_tokens(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    scratch, before = Scratch(spark, "corpus"), None
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before is not None:
            scratch.drop(before)
        before = docs
    return docs
