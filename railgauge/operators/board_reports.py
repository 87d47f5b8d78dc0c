"""Reports on board data: delays by station and operator, and data collection failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.functions.clock import hour_bucket
from railgauge.functions.rounding import rounded_mean
from railgauge.operators.boards import OPERATOR_CODE
from railgauge.operators.punctuality import LATE_MEAN_THRESHOLD
from railgauge.operators.responses import (
    ARRIVALS,
    DEPARTURES,
    classify_responses,
    is_board,
)


def compute_station_board_coverage(
    stations: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count the polls that returned both, one or neither of each station's boards."""
    boards = responses.filter(is_board())
    total_polls = boards.agg(F.count_distinct("poll_ts")).scalar()
    endpoint = F.col("endpoint")
    poll_counts = (
        classify_responses(boards)
        .filter("readable")
        .groupBy("station_id", "poll_ts")
        .agg(
            (F.bool_or(endpoint == DEPARTURES) & F.bool_or(endpoint == ARRIVALS)).alias(
                "both"
            )
        )
        .groupBy("station_id")
        .agg(
            F.count_if("both").alias("complete_polls"),
            F.count_if(~F.col("both")).alias("partial_polls"),
        )
    )
    return (
        stations.select(F.col("id").alias("station_id"), "nome")
        .join(poll_counts, "station_id", "left")
        .fillna(0, ["complete_polls", "partial_polls"])
        .withColumn(
            "missed_polls",
            total_polls - F.col("complete_polls") - F.col("partial_polls"),
        )
    )


def find_dropped_operator_trains(
    sightings: DataFrame, operator_code: int = OPERATOR_CODE
) -> DataFrame:
    """Find the operator's trains dropped from a poll due to conflicting or null operator codes."""
    listed_code = F.col("codice_cliente")
    other_codes = F.collect_set(F.when(listed_code != operator_code, listed_code))
    return (
        sightings.filter(F.col("numero").isNotNull())
        .groupBy("poll_ts", "numero")
        .agg(
            F.count("*").alias("sightings"),
            F.count_if(listed_code == operator_code).alias("own_sightings"),
            F.count_if(listed_code.isNull()).alias("uncoded_sightings"),
            F.sort_array(other_codes).alias("other_codes"),
        )
        .filter(
            (F.col("own_sightings") > 0) & (F.col("own_sightings") < F.col("sightings"))
        )
        .drop("sightings")
    )


def compute_station_hourly_delay(
    sightings: DataFrame, stations: DataFrame, operator_code: int = OPERATOR_CODE
) -> DataFrame:
    """Aggregate the operator's delays per known station and hour, weighting trains equally."""
    per_train = (
        sightings.filter(
            (F.col("codice_cliente") == operator_code) & F.col("numero").isNotNull()
        )
        .groupBy(
            F.col("stazione_rilevamento").alias("station_id"),
            hour_bucket("poll_ts").alias("data_ora"),
            "numero",
        )
        .agg(rounded_mean("ritardo").alias("rit"), F.max("ritardo").alias("max_delay"))
    )
    per_station = per_train.groupBy("station_id", "data_ora").agg(
        F.count("*").alias("num_treni"),
        rounded_mean("rit", 2).alias("ritardo_medio"),
        F.max("max_delay").alias("max_delay"),
    )
    return per_station.join(stations, F.col("station_id") == F.col("id")).select(
        "station_id", "data_ora", "nome", "num_treni", "ritardo_medio", "max_delay"
    )


def compute_operator_category_delay(
    sightings: DataFrame, late_threshold: int = LATE_MEAN_THRESHOLD
) -> DataFrame:
    """Roll up delays by operator and train category, with operator subtotals and a grand total.

    Each unit is one train in one poll, with its maximum delay across all boards.
    """
    train_polls = (
        sightings.dropna(subset=["numero", "ritardo"])
        .groupBy("poll_ts", "numero", "codice_cliente", "categoria")
        .agg(F.max("ritardo").alias("delay"))
    )
    grain = (
        F.when(F.grouping("codice_cliente") == 1, "total")
        .when(F.grouping("categoria") == 1, "operator")
        .otherwise("category")
    )
    totals = train_polls.rollup("codice_cliente", "categoria").agg(
        grain.alias("grain"),
        F.count("*").alias("units"),
        F.count_if(F.col("delay") >= late_threshold).alias("late_units"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
    )
    return totals.select(
        "grain",
        "codice_cliente",
        "categoria",
        "units",
        "late_units",
        "mean_delay",
        "max_delay",
    )
