"""The lookup service: attempt-log outcomes, run audits, and the retrying fetch itself.

``fetch_requests`` is the only operator that runs Python on executors: each task sends its
share of requests to a caller-supplied function and retries throttling and unavailable
answers under a policy. Everything else here is grouping over the attempt log.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, functions as F

from .. import config
from ..functions.coerce import archive_object_name, parse_instant
from ..functions.geo import float_text
from ..functions.timefns import iso_week, request_stamp, window_end, window_start
from ..session import broadcast_if_small

_RETRYABLE = list(config.RETRYABLE_STATUSES)


def lookup_outcomes(attempts: DataFrame) -> DataFrame:
    """One outcome per request: 'fetched', 'exhausted' (only retryable failures) or 'refused'."""
    fields = ["run_id", "latitude", "longitude", "start_time", "end_time"]
    # Each field from the earliest attempt that carries it.
    order = F.struct("attempt", "attempt_id")
    known = [F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in fields]
    per = attempts.groupBy("request_id").agg(
        F.struct(*known).alias("req"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by("status", order).alias("final_status"),
        F.max("attempted_at").alias("last_attempted_at"),
        F.bool_and(F.col("status").isin(_RETRYABLE)).alias("all_retryable"))
    outcome = (F.when(F.col("final_status") == 200, F.lit("fetched"))
               .when(F.col("all_retryable"), F.lit("exhausted"))
               .otherwise(F.lit("refused")))
    return per.select("request_id", "req.*", "attempts", "final_status", outcome.alias("outcome"),
                      "last_attempted_at")


def lookup_run_summary(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: requests by outcome, attempts, retries and throttled attempts."""
    outcomes = lookup_outcomes(attempts).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == "fetched").alias("fetched"),
        F.count_if(F.col("outcome") == "exhausted").alias("exhausted"),
        F.count_if(F.col("outcome") == "refused").alias("refused"))
    load = attempts.groupBy("run_id").agg(F.count(F.lit(1)).alias("attempts"),
                                          F.count_if(F.col("status") == 429).alias("throttled"))
    return (runs.select("run_id", "run_kind", "started_at")
            .join(outcomes, "run_id").join(load, "run_id")
            .select("run_id", "run_kind", "started_at", "requests", "fetched", "exhausted", "refused",
                    "attempts", (F.col("attempts") - F.col("requests")).alias("retries"), "throttled"))


def lookup_archive_reconcile(attempts: DataFrame, raw: DataFrame) -> DataFrame:
    """Every fetched request with the archive object it should have left, and its versions."""
    fetched = lookup_outcomes(attempts).where(F.col("outcome") == "fetched")
    named = fetched.select("request_id", F.concat(
        F.lit(config.ARCHIVE_ROOT), F.regexp_replace("start_time", ":", "-"), F.lit("/"),
        float_text(F.col("latitude")), F.lit("_"), float_text(F.col("longitude")), F.lit(".json")
    ).alias("object_name"))
    versions = raw.groupBy("object_name").agg(F.count(F.lit(1)).alias("versions"))
    return (named.join(versions, "object_name", "left")
            .select("request_id", "object_name", F.coalesce("versions", F.lit(0)).cast("long").alias("versions"))
            .withColumn("found", F.col("versions") > 0))


def stale_weekly_requests(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """How much of each weekly request's window had already happened when it was first sent."""
    weekly = runs.where(F.col("run_kind") == "weekly").select("run_id")
    per = (attempts.join(broadcast_if_small(weekly), "run_id", "left_semi")
           .groupBy("request_id").agg(
               F.min("run_id").alias("run_id"), F.min("attempted_at").alias("first_at"),
               F.min_by("start_time", F.when(F.col("start_time").isNotNull(), F.col("attempt"))).alias("start_text"),
               F.min_by("end_time", F.when(F.col("end_time").isNotNull(), F.col("attempt"))).alias("end_text")))
    hour = 3_600_000_000
    start = F.unix_micros(parse_instant(F.col("start_text")))
    end = F.unix_micros(parse_instant(F.col("end_text")))
    first = F.unix_micros(F.col("first_at"))
    lo = F.ceil(start / hour)            # first whole hour at or after the start
    hi = F.floor(end / hour)             # last whole hour at or before the end
    before = F.ceil(first / hour) - 1    # last whole hour strictly before the first attempt
    window = F.greatest(hi - lo + 1, F.lit(0))
    past = F.greatest(F.least(hi, before) - lo + 1, F.lit(0))
    return per.select("request_id", "run_id", "first_at", past.cast("int").alias("past_hours"),
                      window.cast("int").alias("window_hours"), (past == 0).alias("future"))


# ------------------------------------------------------------------ the fetch itself

FETCH_SCHEMA = ("request_id long, latitude double, longitude double, start_time string, end_time string, "
                "object_name string, status int, attempts int, payload string, error string")


def retry_delays(max_attempts: int, first: float, cap: float, factor: float = 2.0) -> list[float]:
    """Back-off before each retry: ``first * factor**k`` capped at ``cap``, with full jitter."""
    return [random.uniform(0, min(cap, first * factor ** k)) for k in range(max_attempts - 1)]


def fetch_requests(requests: DataFrame, lookup: Callable[[float, float, str, str], tuple[int, str]],
                   max_attempts: int = config.WEEKLY_RETRIES.attempts, first_delay: float = 1.0,
                   max_delay: float = 30.0, at_once: int = config.LOOKUPS_AT_ONCE, concurrency: int | None = None,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every request to ``lookup(lat, lon, start, end) -> (status, body)`` with retries.

    ``requests`` needs ``request_id, latitude, longitude, start_time, end_time`` (the period
    as ``YYYY-MM-DDTHH:MM:SSZ`` text) and ``object_name``. Statuses 429, 503 and 504 are
    retried up to ``max_attempts``; other failures and exhausted retries give a row with no
    payload instead of failing the job. Each task has ``at_once`` requests under way;
    ``concurrency`` bounds the tasks calling the
    service at once by repartitioning the requests. A task retried by Spark repeats its
    calls, so answers should be archived (written) before anything parses them.
    """
    retryable = set(config.RETRYABLE_STATUSES)
    cols = ["request_id", "latitude", "longitude", "start_time", "end_time", "object_name"]
    src = requests.select(*cols)
    if concurrency:
        src = src.repartition(concurrency)

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        def send(row) -> tuple:
            delays = retry_delays(max_attempts, first_delay, max_delay)
            status, body, error, attempt = None, None, None, 0
            for attempt in range(1, max_attempts + 1):
                try:
                    status, body = lookup(row.latitude, row.longitude, row.start_time, row.end_time)
                    error = None
                except Exception as exc:  # a transport error counts as unavailable
                    status, body, error = 503, None, repr(exc)
                if status == 200 or status not in retryable or attempt == max_attempts:
                    break
                sleep(delays[attempt - 1])
            ok = status == 200
            return (row.request_id, row.latitude, row.longitude, row.start_time, row.end_time, row.object_name, int(status),
                    attempt, body if ok else None, None if ok else (error or f"status {status}"))

        with ThreadPoolExecutor(at_once) as pool:
            for pdf in batches:
                yield pd.DataFrame(list(pool.map(send, pdf.itertuples(index=False))),
                                   columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])

    return src.mapInPandas(run, FETCH_SCHEMA)


def recorded_answers(requests: DataFrame, answers: DataFrame, max_attempts: int = config.WEEKLY_RETRIES.attempts) -> DataFrame:
    """Answer requests from a recorded service, with the columns and retry rule of ``fetch_requests``.

    ``answers`` holds one row per recorded call of a point and period. Calls follow each other until
    one is not to be retried, ``max_attempts`` are made or the record ends. Of several records of one
    call the one of lowest ``answer_id`` answers. A request that was never recorded has no status
    and no attempts. Bodies join last, by the id of the one answer that ends a chain.
    """
    request = ["latitude", "longitude", "start_time", "end_time"]
    calls = (answers.where(F.col("call").between(1, max_attempts)).groupBy(*request, "call")
             .agg(F.min(F.struct("answer_id", "status")).alias("answer"))
             .groupBy(*request).agg(F.array_sort(F.collect_list(F.struct("call", "answer"))).alias("calls")))
    made = F.filter("calls", lambda c, i: c["call"] == i + 1)
    ends = F.filter(made, lambda c: ~c["answer"]["status"].isin(_RETRYABLE))
    last = F.coalesce(F.get(ends, F.lit(0)), F.get(made, F.size(made) - 1))
    ended = calls.select(*request, last.alias("last")).select(*request, F.col("last.call").alias("attempts"), "last.answer.*")
    bodies = answers.where("status = 200").select("answer_id", F.col("body").alias("payload"))
    error = (F.when(F.col("status").isNull(), F.lit("not recorded")).when(F.col("status") != 200, F.concat(F.lit("status "), "status")))
    return (requests.join(ended, request, "left").join(bodies, "answer_id", "left")
            .select("request_id", *request, "object_name", "status", F.coalesce("attempts", F.lit(0)).alias("attempts"), "payload",
                    error.alias("error")))


def failed_requests(attempts: DataFrame) -> DataFrame:
    """Each distinct point and period of the attempt log that no request ever fetched, in request form."""
    request = ["latitude", "longitude", "start_time", "end_time"]
    failed = (lookup_outcomes(attempts).dropna(subset=request).groupBy(*request)
              .agg(F.min("request_id").alias("request_id"), F.bool_or(F.col("outcome") == "fetched").alias("fetched"))
              .where("not fetched").drop("fetched"))
    return failed.withColumn("object_name", archive_object_name(parse_instant(F.col("start_time")), F.col("latitude"), F.col("longitude")))


def weekly_requests(runs: DataFrame, grid: DataFrame) -> DataFrame:
    """Requests of every weekly run in request form, numbered, for ``fetch_requests``."""
    weekly = runs.where(F.col("run_kind") == "weekly").select(
        "run_id", F.pmod(iso_week("started_at"), F.lit(config.ROTATION_GROUPS)).cast("int").alias("grp"),
        window_end("started_at", 0).alias("end"))
    weekly = weekly.withColumn("start", window_start("end"))
    lines = grid.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "loc_idx", "latitude", "longitude",
        F.pmod(F.col("loc_idx"), F.lit(config.ROTATION_GROUPS)).cast("int").alias("grp"))
    reqs = lines.join(broadcast_if_small(weekly), "grp")
    return reqs.select(
        (F.col("run_id") * F.lit(1 << 32) + F.col("loc_idx")).alias("request_id"), "run_id", "loc_idx",
        "latitude", "longitude", request_stamp("start").alias("start_time"), request_stamp("end").alias("end_time"),
        archive_object_name(F.col("start"), F.col("latitude"), F.col("longitude")).alias("object_name"))
