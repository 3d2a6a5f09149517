"""Each operator applied to a folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (chat, decontaminate, language_id, manifest, minhash, ngram_trie, packing, quality, resample, shards,
                          simhash, tokens)
from footfall.streaming.workspace import new_run

#: Vocabulary whose ids the token files and batches count, and the id that ends a document.
VOCABULARY, END_ID = "word_bpe_49k.json", 2


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def id_remainder(divisor: int) -> Column:
    """A fixed number below ``divisor`` for each document, which sets some aside from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into ORC files; where each one lies in the stream of ids, as read from the files."""
    path = new_run(spark, "token_files")
    tokens.write_tokens(documents(spark, root), path, tokens.tokenizer_file(VOCABULARY), END_ID)
    return tokens.token_digests(spark, path)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under an n-gram trie of six sevenths of them."""
    docs, held_out = documents(spark, root), id_remainder(7) == 2
    model = ngram_trie.build(docs.where(~F.coalesce(held_out, F.lit(False))), new_run(spark, "ngram_trie"))
    return docs.select("doc_id", held_out.alias("held_out"), ngram_trie.scores("text", model).alias("s")).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "s.base_score", "s.score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = simhash.near_duplicates(documents(spark, root), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that benchmark items hold in runs of ten, and which items."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = documents(spark, root).select("doc_id", decontaminate.benchmark_matches("text", benchmark).alias("m"))
    return found.select("doc_id", "m.n_words", "m.n_hit", F.size("m.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"),
                        (F.col("m.n_hit") > 0).alias("contaminated"), "m.matches")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality.judged(documents(spark, root).select("doc_id", "text")).select(
        "doc.doc_id", *quality.MEASURES, "base_failed", "kept", "broken_rules")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and read turns and learned text back from the result."""
    found = chat.best_branches(chat.threads(conversations))
    read = found.select("conv_id", "formatted", chat.parsed_turns(F.col("formatted")).alias("turns"),
                        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs, held_out = documents(spark, root), id_remainder(3) == 1
    model = language_id.fit(docs.where(~F.coalesce(held_out, F.lit(False))))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language("text", model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen contiguous shards of all documents with near equal sizes."""
    placed = shards.balanced_shards(documents(spark, root), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def training_batches(spark: SparkSession, root: str) -> DataFrame:
    """Length bucket and batch of every document."""
    return batches(documents(spark, root))


def batches(docs: DataFrame) -> DataFrame:
    counted = tokens.token_count("text", tokens.tokenizer_file(VOCABULARY))
    return packing.packed(docs.select("doc_id", counted.alias("n_tokens")))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Hash tree over all documents by source, checked against copies of half of them that lost their line ends."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf = manifest.row_digest(*fields, "text")
    candidate = F.when(id_remainder(2) == 0, manifest.row_digest(*fields, F.translate("text", "\n", ""))).otherwise(leaf)
    return manifest.manifest(documents(spark, root), F.col("source"), F.col("doc_id"), leaf, candidate, "doc_id")


def benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the tenth that is drawn."""
    return resample.resampled(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return minhash.near_duplicates(documents(spark, root), shingle=5, percent=85)
