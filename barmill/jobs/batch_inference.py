"""Run resumable batch inference, saving responses incrementally.

Prompts are processed in sub-batches ("waves"), each saved before the next starts. Prompts with a
saved result are never resent, so an interruption loses at most the current wave.
"""

import logging
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barmill.insights.inference import Model, with_responses_or_errors
from barmill.jobs.progress import Milestone, ProgressHook, log_progress
from barmill.operators.joins import ROWS_PER_SALT_BUCKET, salted_join
from barmill.runtime import cached, checkpoint, create_scratch_folder
from barmill.sources import warehouse

log = logging.getLogger(__name__)

RESULT_SCHEMA = "request_id BIGINT, status STRING, response STRING, error STRING"
REPLY_SCHEMA = "call_digest STRING, response STRING"
MIN_WAVES = 3
PROMPTS_PER_WAVE = 1_000_000


class FailedCallsError(RuntimeError):
    """Raised when model calls fail. Other responses are saved, so a rerun retries only failures."""


def run_batch(
    prompts: DataFrame,
    model: Model,
    results_table: str,
    *,
    prompts_per_wave: int = PROMPTS_PER_WAVE,
    on_progress: ProgressHook = log_progress,
) -> int:
    """Send the ``prompt`` of each unique ``request_id``, save results and return the number sent.

    A failed call is saved with status ``failed`` and does not stop the others.
    """
    warehouse.create_if_absent(prompts.sparkSession, results_table, RESULT_SCHEMA)
    unsent = warehouse.filter_new_rows(prompts, results_table, ["request_id"])
    status = F.when(F.isnull("error"), "ok").otherwise("failed")
    with cached(unsent.select("request_id", "prompt", "max_tokens")) as pending:
        n_pending = pending.count()
        n_waves = (
            max(MIN_WAVES, math.ceil(n_pending / prompts_per_wave)) if n_pending else 0
        )
        for wave_no, wave in enumerate(
            _split_into_waves(pending, "request_id", n_waves), start=1
        ):
            responses = with_responses_or_errors(wave, model)
            results = responses.select(
                "request_id", status.alias("status"), "response", "error"
            )
            if n_saved := warehouse.append(results, results_table):
                log.info("wave %d of %d: saved %d results", wave_no, n_waves, n_saved)
                on_progress(Milestone.REPLIES_SAVED)
    return n_pending


def with_saved_responses(
    prompts: DataFrame, model: Model, *, prompts_per_wave: int = PROMPTS_PER_WAVE
) -> DataFrame:
    """Add a ``response`` for each ``prompt`` and ``max_tokens``, cached in ``replies_table``.

    Cache misses are deduplicated and sent eagerly, so actions on the result never call the model.
    If any call fails, ``FailedCallsError`` is raised after the successful responses are saved.
    """
    spark = prompts.sparkSession
    table = model.with_replies_table(spark).replies_table
    warehouse.create_if_absent(spark, table, REPLY_SCHEMA)
    call_params = F.struct(
        F.lit(model.name), F.lit(model.system_message), "prompt", "max_tokens"
    )
    input_metrics = Observation()
    hashed = prompts.withColumn("call_digest", F.sha2(F.to_json(call_params), 256))
    calls = checkpoint(hashed.observe(input_metrics, F.count("*").alias("n_rows")))
    n_rows = input_metrics.get["n_rows"]

    distinct_calls = calls.select("call_digest", "prompt", "max_tokens").distinct()
    pending = warehouse.filter_new_rows(distinct_calls, table, ["call_digest"])
    n_failed, sample_error = 0, None
    for wave in _split_into_waves(
        pending, "call_digest", math.ceil(n_rows / prompts_per_wave)
    ):
        failures = Observation()
        responses = with_responses_or_errors(wave, model).observe(
            failures, F.count("error").alias("count"), F.min("error").alias("example")
        )
        warehouse.append(
            responses.filter(F.isnull("error")).select("call_digest", "response"), table
        )
        n_failed = n_failed + failures.get["count"]
        sample_error = sample_error or failures.get["example"]
    if n_failed:
        raise FailedCallsError(
            f"{n_failed} calls failed ({sample_error}); other replies are in {table}"
        )

    # Deduplicate, since concurrent jobs may each have saved a response for the same call.
    min_response = F.min("response").alias("response")
    saved = warehouse.read(spark, table).groupBy("call_digest").agg(min_response)
    if n_rows <= ROWS_PER_SALT_BUCKET:
        # The input is too small for any join key to need salting.
        return calls.join(saved, "call_digest").drop("call_digest")
    joined = salted_join(calls, saved, ["call_digest"], spread_by=prompts.columns[:1])
    return joined.select(*prompts.columns, "response")


def _split_into_waves(
    pending: DataFrame, key: str, n_waves: int
) -> Iterator[DataFrame]:
    if n_waves <= 1:
        yield from [pending] * n_waves
        return
    # Stage the prompts once, partitioned by wave, so each wave reads only its own partition.
    spark = pending.sparkSession
    staging_path = f"{create_scratch_folder(spark)}/prompts"
    with_wave = pending.withColumn("wave", F.pmod(F.xxhash64(key), F.lit(n_waves)))
    with_wave.write.partitionBy("wave").parquet(staging_path)
    staged = spark.read.schema(with_wave.schema).parquet(staging_path)
    for wave in range(n_waves):
        yield staged.filter(F.col("wave") == wave)
