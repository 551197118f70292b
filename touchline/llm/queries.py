"""The operators over the tables of a folder, one function ``(spark, root)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import embedding_index, fingerprints, jaccard_join, lexical_search, merkle, mixing, ngram_model, page_text, pieces, secret_scan, sharding, storage, toxicity
from touchline.llm import token_files as tokens


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def jaccard_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets are at least 85% alike."""
    return jaccard_join.jaccard_groups(_table(spark, root, "documents"), width=4, percent=85)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), model, decode=True).drop("text")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, with sources weighing 5, 2, 1 in turn."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards along a Hilbert curve, with equal row counts."""
    return sharding.shard_documents(_table(spark, root, "documents"), 16).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """MinHash fingerprints of all documents, compared with an edited copy and with the next document."""
    return fingerprints.fingerprint_edits(_table(spark, root, "documents"))


def _fold(parts: int):
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(documents, _table(spark, root, "labels").where(_fold(5) != 0))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of six sevenths of them."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    model = ngram_model.train_ngrams(documents.where(_fold(7) != 2))
    return ngram_model.score_texts(documents, model).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.98 or more within each label."""
    return embedding_index.embedding_groups(_table(spark, root, "embeddings"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to Huffman-coded files, and read positions and checksums back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = storage.shared_path(spark, "token-files")
    tokens.write_token_files(_table(spark, root, "documents"), tokenizer, folder)
    return tokens.read_token_files(spark, folder).drop("ids")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets."""
    return secret_scan.scan_texts(_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A hash proof of every document, checked against copies of which half have lost their line breaks."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(altered, F.regexp_replace("text", "\n", "")).otherwise(F.col("text"))
    proofs = merkle.document_proofs(_table(spark, root, "documents"), {"text": text})
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         merkle.fold(F.col("received_leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
