"""The operators applied to the tables of a data folder.

``documents`` (doc_id, text, and more), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding) lie in it as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbyspark.llm import (alignment, bpe, decontamination, jaccard, lines, quality, repeats, secrets, tokenfile, topk, toxicity,
                            whitening)
from lobbyspark.session import scratch_dir
from lobbyspark.sources.tables import read_table


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once byte strings that occur earlier are gone."""
    return repeats.repeat_digests(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, with the items."""
    return decontamination.contaminated_pairs(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and verdict for each document."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"), jaccard.Likeness(shingle_words=3, percent=90))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the token files written from the corpus, read back from them."""
    path = scratch_dir(spark, "token-blocks")
    tokenfile.write_token_blocks(read_table(spark, data_dir, "documents"), path)
    return tokenfile.read_token_blocks(spark, path)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once lines of earlier documents are gone."""
    return lines.line_digests(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict on each document."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as hashes."""
    return bpe.bpe_digests(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in each document."""
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector along the eight main components of all, scaled to equal variance.

    ``deviation`` is null where it exceeds a long.
    """
    whitened = whitening.whiten(read_table(spark, data_dir, "embeddings"), k=8)
    return whitened.withColumn("deviation", whitened["deviation"].try_cast("bigint"))
