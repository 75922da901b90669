"""Model how visitors navigate a site to generate complete visits for load tests."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.clock import DAY, DEFAULT_START
from logloom.functions.draws import (
    DEFAULT_SEED,
    row_seed,
    derive_seed,
    uniform_fraction,
)
from logloom.operators.chains import build_chains
from logloom.operators.expansion import repeat_rows
from logloom.operators.ordering import (
    number_rows,
    with_neighbors,
    with_exclusive_prefix_sum,
)
from logloom.operators.traffic import SESSION_GAP_SECONDS, deduplicate_records
from logloom.operators.weighted_choices import WeightedChoices
from logloom.scratch import materialize

_WAIT_RESOLUTION_MS = 100


@dataclass(frozen=True)
class VisitModel:
    """A Markov chain over pages, with a histogram of wait times.

    ``moves`` counts transitions from ``previous_url`` to ``url``, where null marks entry or exit.
    ``waits`` counts each ``wait_ms``: since midnight if ``is_entry``, else since the previous page.
    """

    moves: DataFrame
    waits: DataFrame

    @classmethod
    def learn(
        cls, records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> VisitModel:
        """Fit the model to requests sessionized by cookie, falling back to IP address."""
        cookie = F.nullif("cookie", F.lit(""))
        requests = deduplicate_records(
            records.dropna(subset=["ts", "url"]), "cookie", "remote_ip", "ts", "url"
        ).select(
            F.coalesce(cookie, "remote_ip").alias("visitor"),
            F.unix_millis("ts").alias("ms"),
            "record_id",
            "url",
        )
        # Each visitor's rows only need to be adjacent, and hashes compare much faster than strings.
        hashed = requests.dropna(subset=["visitor"]).withColumn(
            "hash", F.xxhash64("visitor")
        )
        numbered = number_rows(hashed, ["hash", *requests.columns], "place")
        request_structs = numbered.select(
            "place", F.struct("visitor", "ms", "url").alias("request")
        )
        adjacent_requests = with_neighbors(request_structs, "request", "place", by=[])

        def get_time_if_same_visitor(request_col: str) -> Column:
            is_same_visitor = F.col(request_col)["visitor"] == F.col("request.visitor")
            return F.when(is_same_visitor, F.col(request_col)["ms"])

        request_ms = F.col("request.ms")
        url = F.col("request.url")
        elapsed_ms = request_ms - get_time_if_same_visitor("prev_request")
        is_entry = F.coalesce(elapsed_ms > gap_seconds * 1000, F.lit(True))
        is_exit = F.coalesce(
            get_time_if_same_visitor("next_request") - request_ms > gap_seconds * 1000,
            F.lit(True),
        )
        wait_ms = F.when(is_entry, F.pmod(request_ms, DAY * 1000)).otherwise(elapsed_ms)
        page_views = materialize(
            adjacent_requests.select(
                F.when(~is_entry, F.col("prev_request.url")).alias("previous_url"),
                url,
                is_entry.alias("is_entry"),
                is_exit.alias("is_exit"),
                (wait_ms - wait_ms % _WAIT_RESOLUTION_MS).alias("wait_ms"),
            )
        )
        exits = page_views.filter("is_exit").select("url", F.lit(None))
        transitions = page_views.select("previous_url", "url").union(exits)
        weight = F.count("*").alias("weight")
        return cls(
            transitions.groupBy("previous_url", "url").agg(weight),
            page_views.groupBy("is_entry", "wait_ms").agg(weight),
        )

    def save(self, path: str) -> None:
        self.moves.write.parquet(f"{path}/moves")
        self.waits.write.parquet(f"{path}/waits")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VisitModel:
        return cls(
            spark.read.parquet(f"{path}/moves"), spark.read.parquet(f"{path}/waits")
        )

    def generate(
        self, scale: int = 1, day: datetime = DEFAULT_START, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Generate ``visit_no, request_no, ts, url`` for ``scale`` times the training visits.

        All visits start on ``day``. A random walk would take one join per page of the longest
        visit. Instead, each transition is replicated by its scaled count, and each page's outgoing
        transitions are randomly matched to its incoming ones. In-degree equals out-degree, so
        numbering all transitions once by destination and once by source pairs them up. Cycles,
        such as page reloads, are spliced into a visit, so every transition is used.
        """
        scaled = self.moves.withColumn("weight", F.col("weight") * scale)
        with_offsets = with_exclusive_prefix_sum(
            scaled, ["url", "previous_url"], "weight", "first_step"
        )
        replicated = repeat_rows(with_offsets, F.col("weight"), "copy")
        incoming = replicated.selectExpr(
            "previous_url", "url", "first_step + copy AS step"
        )
        randomized = incoming.withColumn("lot", row_seed(seed, "step"))
        transitions = number_rows(randomized, ["previous_url", "lot", "step"], "origin")
        with_waits = WeightedChoices(self.waits, ["is_entry"]).draw(
            transitions.withColumn("is_entry", F.isnull("previous_url")),
            uniform_fraction(derive_seed(F.col("lot"), "wait")),
        )
        links = with_waits.select(
            "step",
            "url",
            F.when(~F.col("is_entry"), F.col("origin")).alias("origin"),
            F.col("previous_url").alias("junction"),
            F.col("wait_ms").alias("amount"),
        )
        requests = build_chains(links).filter(F.isnotnull("url"))
        return requests.select(
            F.col("chain").alias("visit_no"),
            F.col("place").alias("request_no"),
            F.timestamp_millis(F.unix_millis(F.lit(day)) + F.col("total")).alias("ts"),
            "url",
        )
