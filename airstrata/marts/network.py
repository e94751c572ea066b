"""Graph analyses of airports linked by flown routes, timed connections and shared codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from airstrata.functions.timestamps import shift
from airstrata.marts import measures
from airstrata.operators.graph import connected_components, find_min_costs, page_rank
from airstrata.operators.joins import lookup_join
from airstrata.settings import HOME_AIRPORTS
from airstrata.sources.scratch import materialize

# Equal codes of the same kind identify the same airport, regardless of their source column.
CODE_KINDS = {
    "ident": "location",
    "icao_code": "location",
    "gps_code": "location",
    "iata_code": "booking",
}


def route_reachability(
    staged: DataFrame, starts: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Find the minimum legs and minimum miles from each start to every reachable airport."""
    routes = materialize(
        _filter_flown_between_airports(staged)
        .filter(col("distance_miles") > 0)
        .groupBy(col("origin_airport_dk").alias("airport"), "dest_airport_dk")
        .agg(F.min("distance_miles").cast("bigint").alias("miles"))
    )

    def extend_paths(paths: DataFrame) -> DataFrame:
        return lookup_join(routes, paths, ["airport"], "inner").select(
            "start_airport",
            col("dest_airport_dk").alias("airport"),
            (col("fewest_legs") + 1).alias("fewest_legs"),
            (col("fewest_miles") + col("miles")).alias("fewest_miles"),
        )

    direct_routes = routes.filter(col("airport").isin(list(starts))).select(
        col("airport").alias("start_airport"),
        col("dest_airport_dk").alias("airport"),
        lit(1).alias("fewest_legs"),
        col("miles").alias("fewest_miles"),
    )
    reachable = find_min_costs(
        direct_routes, ["fewest_legs", "fewest_miles"], extend_paths
    )
    return reachable.filter(col("airport") != col("start_airport"))


def earliest_arrivals(
    legs: DataFrame, starts: Sequence[str] = HOME_AIRPORTS, transfer_minutes: int = 30
) -> DataFrame:
    """Find the earliest arrival from each start at each airport using legs scheduled on one day."""
    edges = materialize(
        legs.filter(col("arrived") > col("departed")).select(
            col("scheduled_dep").cast("date").alias("travel_date"),
            col("origin_airport_dk").alias("airport"),
            shift(col("departed"), -transfer_minutes, "MINUTE").alias("be_there_by"),
            "dest_airport_dk",
            "arrived",
        )
    )

    def select_arrivals(df: DataFrame) -> DataFrame:
        return df.select(
            "start_airport",
            "travel_date",
            col("dest_airport_dk").alias("airport"),
            col("arrived").alias("earliest_arrival"),
        )

    def extend_paths(paths: DataFrame) -> DataFrame:
        next_legs = lookup_join(edges, paths, ["travel_date", "airport"], "inner")
        return select_arrivals(
            next_legs.filter(col("earliest_arrival") <= col("be_there_by"))
        )

    first_legs = edges.filter(col("airport").isin(list(starts)))
    direct_arrivals = select_arrivals(
        first_legs.withColumn("start_airport", col("airport"))
    )
    reachable = find_min_costs(direct_arrivals, ["earliest_arrival"], extend_paths)
    return reachable.filter(col("airport") != col("start_airport"))


def network_rank(
    staged: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's PageRank centrality over routes weighted by flight count."""
    routes = materialize(
        _filter_flown_between_airports(staged)
        .groupBy("origin_airport_dk", "dest_airport_dk")
        .count()
        .toDF("source", "target", "weight")
    )
    departure_counts = routes.groupBy(col("source").alias("airport")).agg(
        F.sum("weight").alias("departures")
    )
    return (
        page_rank(routes, iterations, damping)
        .withColumnRenamed("node", "airport")
        .join(departure_counts, "airport", "left")
        .fillna({"departures": 0})
        .select("airport", "departures", "score")
    )


def identity_groups(raw_airports: DataFrame) -> DataFrame:
    """Group airport idents that share codes, directly or transitively.

    Each ident is linked only to the minimum ident with the same code, so a widely shared code adds
    one edge per ident instead of one per pair.
    """
    airports = raw_airports.filter(col("ident") != "")
    code_structs = [
        struct(lit(kind).alias("kind"), col(column).alias("code"))
        for column, kind in CODE_KINDS.items()
    ]
    codes = airports.select(col("ident").alias("source"), inline(array(*code_structs)))
    codes = codes.filter(col("code") != "")
    min_idents = codes.groupBy("kind", "code").agg(F.min("source").alias("target"))
    components = connected_components(
        lookup_join(codes, min_idents, ["kind", "code"], "inner")
    )
    grouped = (
        airports.select("ident")
        .distinct()
        .join(components.withColumnRenamed("node", "ident"), "ident", "left")
        .select("ident", coalesce("component", "ident").alias("group_ident"))
    )
    sizes = grouped.groupBy("group_ident").agg(count("*").alias("group_size"))
    return lookup_join(grouped, sizes, ["group_ident"]).select(
        "ident", "group_ident", "group_size"
    )


def _filter_flown_between_airports(staged: DataFrame) -> DataFrame:
    return staged.filter(
        measures.is_flown() & (col("origin_airport_dk") != col("dest_airport_dk"))
    )
