"""Named queries ``f(spark, data_dir)`` that each run a corpus operator over a full table.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``NAME.parquet``.
The queries return digests instead of large outputs so that runs are cheap to compare.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.llm import bpe, mixing, neighbours, quality, token_store, warc
from railgauge.llm.near_duplicates import find_near_duplicate_clusters
from railgauge.llm.pseudonyms import build_pseudonym_report
from railgauge.llm.repeats import remove_repeats
from railgauge.llm.vocabulary import Vocabulary
from railgauge.session import new_scratch_path

PSEUDONYM_KEY_CONF = "spark.railgauge.pseudonym.secret"

_END_OF_DOCUMENT_ID = 2
# Placeholder key for demo runs. It is public, so it provides no protection.
_DEMO_KEY = "railgauge trial key"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit a quality model on the corpus, excluding the held-out third of the labels."""
    train_labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.fit_quality_model(read(spark, data_dir), train_labels)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in `PSEUDONYM_KEY_CONF`, or warn and fall back to the public demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo the pseudonyms",
        stacklevel=2,
    )
    return _DEMO_KEY


def rotating_weights(sources: Sequence[mixing.Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [index % 3 + 1 for index in range(len(sources))]


def round_trip(documents: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, with digests of the ids and the decoded text."""
    return bpe.encode_and_decode(documents, Vocabulary.load()).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip(read(spark, data_dir)).drop("ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    location = new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        read(spark, data_dir), location, Vocabulary.load(), _END_OF_DOCUMENT_ID
    )
    tokens = token_store.read_tokens(spark, location)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = quality.score_quality(
        read(spark, data_dir), get_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the types and count of PII values replaced."""
    report = build_pseudonym_report(read(spark, data_dir), get_pseudonym_key(spark))
    return report.withColumn("n_replaced", F.size("kinds").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contribution to a mix whose source weights cycle through 1, 2, 3."""
    return mixing.build_mix_report(
        read(spark, data_dir), mixing.MixConfig(rotating_weights)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicate_clusters(read(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of 20+ words, and hash the remainder."""
    deduplicated = remove_repeats(read(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back the catalogue of page records."""
    location = new_scratch_path(spark, "warc")
    warc.write_pages(read(spark, data_dir, "pages"), location)
    return warc.read_page_catalogue(spark, location)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return neighbours.search_index(neighbours.build_index(vectors), queries, k=5)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
