"""Run language model inference over a column of prompts on the executors."""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.insights.clients import ChatClient, DigestClient, HttpChatClient
from barmill.insights.prompts import SYSTEM_MESSAGE
from barmill.runtime import pickle_modules_by_value, get_task_slots
from barmill.sources import warehouse

pickle_modules_by_value(__name__)

URL_SETTING = "spark.barmill.model.url"
NAME_SETTING = "spark.barmill.model.name"
PARALLELISM_SETTING = "spark.barmill.model.parallelism"
CALLS_SETTING = "spark.barmill.model.callsPerTask"
REPLIES_SETTING = "spark.barmill.model.repliesTable"


@dataclass(frozen=True)
class Model:
    """Configuration for calling a language model. Defaults to the ``DigestClient`` stub.

    ``connect`` creates one client per task, which makes up to ``calls_per_task`` concurrent calls.
    ``parallelism`` sets the number of tasks; if unset, prompts keep their existing partitioning.
    Each call is tried up to ``attempts`` times with exponential backoff. Responses are cached in
    ``replies_table``; set it to resume after a failure without paying for the same calls again.
    """

    connect: Callable[[], ChatClient] = DigestClient
    name: str = "stand-in"
    system_message: str = SYSTEM_MESSAGE
    parallelism: int | None = None
    calls_per_task: int = 1
    attempts: int = 1
    first_pause_seconds: float = 1.0
    replies_table: str | None = None

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self | None:
        """Build a model from the session config, or return None if no server URL is set."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return None
        return cls(
            partial(HttpChatClient, url),
            spark.conf.get(NAME_SETTING),
            parallelism=int(
                spark.conf.get(PARALLELISM_SETTING, None) or get_task_slots(spark)
            ),
            calls_per_task=int(spark.conf.get(CALLS_SETTING, "4")),
            attempts=3,
            replies_table=spark.conf.get(REPLIES_SETTING, "saved_replies"),
        )

    def with_replies_table(self, spark: SparkSession) -> Self:
        """Return this model, defaulting ``replies_table`` to a new scratch table if unset."""
        if self.replies_table:
            return self
        return replace(
            self,
            replies_table=f"{warehouse.create_scratch_database(spark)}.saved_replies",
        )


def resolve_model(spark: SparkSession, model: Model | None = None) -> Model:
    """Return ``model``, falling back to the session's configured model and then to the stub."""
    return model or Model.from_session(spark) or Model()


def with_responses_or_errors(prompts: DataFrame, model: Model) -> DataFrame:
    """Call the model with each ``prompt`` and ``max_tokens``, adding ``response`` and ``error``.

    Null prompts are skipped. Every action on the result calls the model again, so save it first.
    """
    connect = model.connect
    calls_per_task = model.calls_per_task
    retry_delays = [
        model.first_pause_seconds * 2**attempt for attempt in range(model.attempts - 1)
    ]
    chat = partial(_chat_with_retries, model.name, model.system_message, retry_delays)

    @F.arrow_udf("response STRING, error STRING")
    def inference_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        call_model = partial(chat, connect())
        result_type = pa.struct({"response": pa.string(), "error": pa.string()})
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            for texts, token_limits in batches:
                yield pa.array(
                    list(
                        map_fn(call_model, texts.to_pylist(), token_limits.to_pylist())
                    ),
                    result_type,
                )

    if model.parallelism:
        prompts = prompts.repartition(model.parallelism)
    # Mark the UDF nondeterministic, or Spark may evaluate it once per reference to its result.
    result = inference_udf.asNondeterministic()("prompt", "max_tokens")
    return prompts.withColumn("_reply", result).select(*prompts.columns, "_reply.*")


def _chat_with_retries(
    name: str,
    system_message: str,
    pauses: Sequence[float],
    client: ChatClient,
    prompt: str | None,
    max_tokens: int,
) -> dict[str, str]:
    if prompt is None:
        return {}
    for delay in [*pauses, None]:
        try:
            response = client.chat(name, system_message, prompt, max_tokens)
            if not isinstance(response, str):
                raise TypeError(
                    f"the model replied with {type(response).__name__}, not with text"
                )
            return {"response": response}
        except Exception as error:
            if delay is None:
                return {"error": f"{type(error).__name__}: {error}"}
            time.sleep(delay)
