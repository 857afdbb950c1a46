"""Talking to the model services: transports and the request step.

A transport is any picklable callable ``transport(body, request_id) -> (status, text)``
that sends one JSON request body and returns the HTTP status and the reply text. It
runs on the executors, one call per request body, so requests go out in
parallel and never pass through the Spark driver. When a task is run again after an
executor was lost, its requests go out again with the same ids, so the service can
tell a repeat from a new request.

``HttpTransport`` posts to a URL, with the id in the ``Idempotency-Key`` header.
"""

from __future__ import annotations

import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyflow.sources.tables import read_or_empty

PATIENCE = 3
BATCH_BYTES = "8m"
UNSENT = "not sent: the service doesn't answer"
OUTCOME = "n_rows int, ok boolean, status int, error string, response string"


class HttpTransport:
    """POST a JSON body to ``url``; no retry, so each call is one delivery attempt."""

    def __init__(self, url: str, timeout: float = 30.0, headers: dict[str, str] | None = None):
        self.url = url
        self.timeout = timeout
        self.headers = {"Content-Type": "application/json", **(headers or {})}

    def __call__(self, body: str, request_id: str) -> tuple[int, str]:
        req = urllib.request.Request(self.url, data=body.encode("utf-8"),
                                     headers={**self.headers, "Idempotency-Key": request_id},
                                     method="POST")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Requests sent by actions inside reach Python about ``BATCH_BYTES`` at a time.

    Bodies are long, and a task holds a batch of them several times over, along with the replies.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _post_all(batches: Iterator[pd.DataFrame], transport, keys: list[str], patience: int) -> Iterator[pd.DataFrame]:
    silent = 0
    for pdf in batches:
        out = []
        for *named, n_rows, body, request_id in pdf[[*keys, "n_rows", "body", "request_id"]].itertuples(index=False):
            if silent >= patience:
                out.append((*named, n_rows, False, None, UNSENT, None))
                continue
            try:
                status, text = transport(body, request_id)
                ok = 200 <= int(status) < 300
                out.append((*named, n_rows, ok, int(status),
                            None if ok else text or "", text))
                silent = 0
            except Exception as err:
                out.append((*named, n_rows, False, None, f"{type(err).__name__}: {err}", None))
                silent += 1
        yield pd.DataFrame(out, columns=[*keys, "n_rows", "ok", "status", "error", "response"])


def with_request_ids(bodies: DataFrame, run: str = "") -> DataFrame:
    """``bodies`` as requests: batch_no, n_rows, body and request_id.

    A request's id is a hash of ``run`` (what is sent, and for which day), the body's
    number and the body, so equal bodies of one run or of two days have ids of their own.
    """
    if "n_rows" not in bodies.columns:
        bodies = bodies.withColumnRenamed("n_ids", "n_rows")
    request_id = F.sha2(F.concat_ws("\n", F.lit(run), F.col("batch_no").cast("string"), "body"), 256)
    return bodies.select("batch_no", "n_rows", "body", request_id.alias("request_id"))


def post(requests: DataFrame, transport, keys: tuple[str, ...], patience: int = PATIENCE,
         parallel: int | None = None) -> DataFrame:
    """Send every request (n_rows, body, request_id) once and record its outcome beside its ``keys``.

    A task that gets no answer ``patience`` times in a row takes the service for dead:
    it records its other requests as not sent, without waiting for each. At most
    ``parallel`` calls run at a time, by default as many as there are task slots.
    Run the action that sends them under ``small_batches``.
    """
    if parallel:
        requests = requests.coalesce(parallel)
    named = requests.select(*keys)
    return requests.mapInPandas(lambda it: _post_all(it, transport, list(keys), patience),
                                ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in named.schema), OUTCOME]))


def post_bodies(bodies: DataFrame, transport, run: str = "", patience: int = PATIENCE,
                parallel: int | None = None) -> DataFrame:
    """Send every request body once and record its outcome: rows sent, success,
    status, error text and the reply. Callers checkpoint the result before using
    it twice, so a second action does not send the requests again."""
    return post(with_request_ids(bodies, run), transport, ("batch_no",), patience, parallel)


def post_requests(requests: DataFrame, transport) -> DataFrame:
    """Send every request (request_id, n_items, body) and record its outcome by its id."""
    return post(requests.select("request_id", F.col("n_items").alias("n_rows"), "body"), transport, ("request_id",))


def answered(requests: DataFrame, transport, ledger: str, at_once: int = 10_000, patience: int = PATIENCE,
             parallel: int | None = None) -> DataFrame:
    """Outcomes (batch_no, request_id, ...) of ``requests``, of which only those without an answer are sent.

    Answers are kept in the table at ``ledger``, a folder for these requests alone, after
    every ``at_once`` requests or so. When a run dies and is repeated, what the service has
    answered isn't sent again; requests that failed are. Once a whole portion
    gets no answer, the rest isn't sent.
    """
    spark, keys = requests.sparkSession, ("batch_no", "request_id")
    schema = f"batch_no int, request_id string, {OUTCOME}"
    known = read_or_empty(spark, ledger, schema).where("ok").select(*keys, *(c.split()[0] for c in OUTCOME.split(", ")))
    known = known.checkpoint()
    missing = requests.join(known.select("request_id"), "request_id", "left_anti").checkpoint()
    portions, sent = -(-missing.count() // at_once), []
    for k in range(portions):
        own = missing.where(F.pmod(F.xxhash64("request_id"), F.lit(portions)) == k)
        part = f"{ledger}/portion={uuid.uuid4().hex}"
        with small_batches(spark):
            post(own, transport, keys, patience, parallel).write.parquet(part)
        sent.append(spark.read.schema(schema).parquet(part))
        if sent[-1].where("status IS NOT NULL").isEmpty() and not sent[-1].isEmpty():
            patience = 0
    return reduce(DataFrame.union, sent, known)
