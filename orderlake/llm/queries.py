"""Corpus jobs over a folder of Parquet tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (decontaminate, embeddings, jaccard, packing, secret_scan, substrings, tokens, toxicity, urls,
                           warc, whitening, word_model)
from orderlake.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in a 20-word passage that starts earlier, and the rest's SHA-256."""
    cut = substrings.remove_repeated_passages(_table(spark, folder, "documents"), min_words=20)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its distinct 3-word shingles and its group of texts linked by a Jaccard similarity of 0.9."""
    return jaccard.similar_texts(_table(spark, folder, "documents"), words=3, min_percent=90)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many of its label have a cosine of 0.93 or more with it, its group, and whether it stays."""
    linked = embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"), min_cosine=0.93)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the rule that decides on its URL, and the verdict."""
    return urls.judge_urls(_table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and principal component (16 at most): the whitened entry, and how much the component explains."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit(vectors, components=16)
    shares = F.array(*[F.lit(float(x)) for x in model.shares]).cast("array<double>")
    return whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability under a word model of six sevenths of the documents, and by word counts alone."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = word_model.fit(docs.where(~held_out))
    return word_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a toxicity score learned from four fifths of the labels, and the label it predicts."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and report the records read back."""
    index = warc.write_archives(_table(spark, folder, "pages"), new_work_dir(spark, "archives"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, counted in tokens, into training sequences of 2,048, 4,096 or 8,192 tokens."""
    return packing.pack_sequences(tokens.count_tokens(_table(spark, folder, "documents")))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: tokens before and after masking personal data, encoding again only what the masks touch."""
    return tokens.count_with_edits(_table(spark, folder, "documents"), tokens.personal_data_masks).select(
        "doc_id", "n_tokens", "n_edits", "n_tokens_after", "encoded_again")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and benchmark item: where the document holds the item's text, with up to 8 % edits."""
    return decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: findings of each plain pattern, a digest of them, and all spans with the network's."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit(docs))
    plain = F.filter("secrets", lambda s: s.kind != "model")
    return found.select("doc_id", *[_count_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(_spans(plain), 256).alias("base_sha256"), _spans(F.col("secrets")).alias("spans"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")


def _spans(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
