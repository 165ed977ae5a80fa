"""Reports of the document operators over a folder of landed tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagstream.llm import decontaminate, language_crf, licences, near_duplicates, packing, quality, repeated_passages, \
    sanitise, secret_scan, token_alignment, whitening
from tagstream.session import run_dir
from tagstream.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def joined_spans(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in a benchmark, and in which items."""
    found = decontaminate.benchmark_overlap(read_table(spark, folder, "documents"),
                                            read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "spans") \
        .withColumn("contaminated", decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words"))) \
        .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document, scanned once per distinct text."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), run_dir(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document; a fifth of the documents is held out from fitting."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language_crf.label_languages(docs, language_crf.fit_on_sample(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runs")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document and the families they name."""
    docs = read_table(spark, folder, "documents")
    found = licences.find_licences(docs, licences.fit_on_sample(docs))
    families = F.transform(F.filter("notices", lambda n: n.confirmed), lambda n: n.family)
    return found.select("doc_id", "n_lines", F.array_sort(F.array_distinct(families)).alias("families"), "notices")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document and the words that disclose it."""
    found = sanitise.find_personal_data(read_table(spark, folder, "documents"))
    kinds, spans = [k.name for k in sanitise.KINDS], F.col("spans")
    return found.select("doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in kinds],
                        F.sha2(joined_spans(F.filter(spans, lambda s: s.kind != sanitise.TERM)), 256).alias("base_sha256"),
                        joined_spans(spans).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words, and the one to keep of each."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 100-byte strings from earlier in the corpus, and what remains."""
    found = repeated_passages.repeated_passages(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def in_steps(vectors: np.ndarray) -> np.ndarray:
    """Embedding entries as whole numbers of 1/1024, moved to be positive."""
    return np.floor(1024 * vectors) + 100_000


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the eight strongest axes of all, one row per axis."""
    vectors = read_table(spark, folder, "embeddings")
    model = whitening.fit_whitening(vectors, "embedding", k=8, prepare=in_steps)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]) if len(model.values) else F.array().cast("array<double>")
    found = whitening.whiten(vectors, "vec_id", "embedding", model, in_steps)
    return (found.select("vec_id", F.col("spread").alias("deviation"), F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's writing, and whether to keep it: not if it is too short, repeats itself or is
    unlike others of its language and source."""
    found = quality.find_unusual(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & ~F.col("unusual")).alias("kept"), "distance")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, judged by all documents."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED]
    found = token_alignment.align_tokens(read_table(spark, folder, "documents"), *paths)
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
