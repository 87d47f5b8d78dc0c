"""Filter, deduplicate, pseudonymize, mix and tokenize a corpus of raw documents.

Each stage takes the session, the previous stage's output and the corpus directory. All but the
last return the ``documents`` columns and drop any extra input columns. Empty input produces empty
output, and no stage truncates long texts.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.llm import queries
from railgauge.llm.mixing import MixConfig, mix_sources
from railgauge.llm.near_duplicates import drop_near_duplicates
from railgauge.llm.pseudonyms import pseudonymize
from railgauge.llm.quality import keep_quality
from railgauge.llm.runtime import materialize_result
from railgauge.session import build_session, cleaning_up
from railgauge.sources.files import StoragePath

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the corpus's quality model, including null and blank texts."""
    return keep_quality(
        docs.select(DOCUMENT_COLUMNS), queries.get_quality_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize each text and recompute ``n_chars``. Null texts stay null."""
    pseudonymized_df = pseudonymize(
        docs.select(DOCUMENT_COLUMNS), queries.get_pseudonym_key(spark)
    )
    return pseudonymized_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights 1, 2, 3 (null last), using each row up to three times."""
    mixed_df = mix_sources(
        docs.select(DOCUMENT_COLUMNS), MixConfig(queries.rotating_weights)
    )
    return mixed_df.select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` and round-trip digests for every row, including duplicates."""
    return queries.round_trip(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mix", mix_to_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is materialized as Parquet in the shared directory and deleted once
    the next stage has consumed it.
    """

    def run_stages(stages: list[tuple[str, Stage]]) -> DataFrame:
        if not stages:
            return queries.read(spark, sf_dir)
        *upstream_stages, (_, last_stage) = stages
        return materialize_result(
            lambda: last_stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a job. Unlike `run`, this never falls back to the public demo key."""
    parser = argparse.ArgumentParser(description="Clean, mix and tokenize a corpus.")
    parser.add_argument(
        "--source", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the ids, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(queries.PSEUDONYM_KEY_CONF, None):
        parser.error(f"set {queries.PSEUDONYM_KEY_CONF} to the key for the pseudonyms")
    if StoragePath.of(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    with cleaning_up():
        run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
