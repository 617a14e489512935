"""Language-model product tags, one model call per distinct description.

The model is called from Spark tasks: distinct descriptions are spread over
a fixed number of partitions and each task runs a small thread pool, so the
calls in flight across the cluster never exceed ``partitions x threads``.
Each answer is kept with its own description, then joined back to every
product row carrying that text.  Calls are paid side effects, so callers write
the tags once and read the written table afterwards (task retries can still
repeat a task's calls).

A completion function takes the request text and returns the answer text.
It raises :class:`RateLimited` for rate-limit responses, which are retried
with exponential backoff; any other exception becomes the row's answer as
``Error: <message>`` and the job goes on.
"""

from __future__ import annotations

import json
import os
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.prompt import SYSTEM_MESSAGE, description_of, render_prompt
from ledgerline.session import ship_code_by_value

#: Answer stored when every attempt was rate-limited.
RATE_LIMIT_ANSWER = "Error: Rate limit exceeded"
#: Attempts per description, and the first wait in seconds (doubling after each rate limit).
MAX_ATTEMPTS = 5
FIRST_WAIT_SECONDS = 5

TAG_SCHEMA = "description string, llm_tags string"


class RateLimited(Exception):
    """The model refused the call for rate limiting; it may be retried."""


Completion = Callable[[str], str]


def complete_with_retries(complete: Completion, prompt: str, sleep: Callable[[float], None] = time.sleep,
                          attempts: int = MAX_ATTEMPTS, first_wait: float = FIRST_WAIT_SECONDS) -> str:
    """One answer for ``prompt``: retry rate limits, waiting 5, 10, 20, 40 s; never sleep after the last try."""
    for attempt in range(attempts):
        try:
            return complete(prompt)
        except RateLimited:
            if attempt + 1 < attempts:
                sleep(first_wait * (2 ** attempt))
        except Exception as exc:
            return f"Error: {exc}"
    return RATE_LIMIT_ANSWER


def _tag_batches(complete: Completion, threads: int, sleep) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                prompts = batch["prompt"].tolist()
                answers = list(pool.map(lambda p: complete_with_retries(complete, p, sleep), prompts))
                yield pd.DataFrame({"description": batch["description"], "llm_tags": answers})
    return run


def tag_descriptions(descriptions: DataFrame, complete: Completion, partitions: int = 1, threads: int = 4,
                     sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """``(description, llm_tags)`` for each row of ``descriptions`` (distinct, non-null texts).

    At most ``partitions * threads`` calls are in flight.  The explicit
    repartition keeps adaptive execution from merging the (small) input into
    a single task.
    """
    ship_code_by_value()
    work = descriptions.select("description", render_prompt("description").alias("prompt")).repartition(partitions)
    return work.mapInPandas(_tag_batches(complete, threads, sleep), TAG_SCHEMA)


def distinct_descriptions(products: DataFrame) -> DataFrame:
    """Each distinct non-null description with the number of product rows carrying it."""
    return products.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("product_rows"))


def render_prompts(products: DataFrame) -> DataFrame:
    """The request text for each distinct non-null description."""
    return products.where(F.col("description").isNotNull()).select("description").distinct() \
        .select("description", render_prompt("description").alias("prompt"))


def attach_tags(products: DataFrame, tags: DataFrame) -> DataFrame:
    """Every product row, unchanged and in its column order, plus the tags of its own description."""
    return products.join(tags.select("description", "llm_tags"), "description", "left") \
        .select(*products.columns, "llm_tags")


def enrich_products(products: DataFrame, complete: Completion, partitions: int = 1, threads: int = 4,
                    sleep: Callable[[float], None] = time.sleep) -> tuple[DataFrame, DataFrame]:
    """(tags per description, enriched products).  Write the tags before reading the products."""
    tags = tag_descriptions(distinct_descriptions(products).select("description"), complete, partitions,
                            threads, sleep)
    return tags, attach_tags(products, tags)


def single_tags(answer: str) -> Column:
    """The distinct tags in an answer: parts between commas, lower-cased, without outer spaces and double quotes.

    Null answers and error texts give no tags.
    """
    parts = F.transform(F.split(answer, ","), lambda tag: F.lower(F.btrim(tag, F.lit(' "'))))
    return F.when(~F.col(answer).startswith("Error: "), F.array_distinct(F.array_remove(parts, "")))


# Completion functions.

_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")
_STOP_WORDS = {"a", "an", "and", "by", "for", "from", "in", "of", "on", "or", "our", "part", "range", "the",
               "to", "with", "may", "vary", "takes", "about"}


def keyword_tags(prompt: str) -> str:
    """An offline stand-in for a model: the description's distinct content words, title-cased.

    Deterministic, so equal descriptions always get equal tags.  Useful for
    dry runs, tests and environments without a model endpoint.
    """
    words = [w.lower() for w in _WORD.findall(description_of(prompt))]
    seen = sorted({w for w in words if w not in _STOP_WORDS and len(w) > 2})
    return ", ".join(w.title() for w in seen)


def long_word_tags(prompt: str) -> str:
    """A still simpler stand-in: the description's runs of four or more ASCII letters, as they come."""
    return ", ".join(re.findall(r"(?<![A-Za-z])[A-Za-z]{4,}", description_of(prompt)))


class ChatCompletions:
    """A chat-completions HTTP endpoint as a completion function.

    The key is read from the executor's environment variable ``key_variable``
    at call time, so it never appears in a column, a plan or a log.  HTTP 429
    answers raise :class:`RateLimited`.
    """

    def __init__(self, url: str, model: str, key_variable: str = "MODEL_API_KEY", timeout: float = 60.0):
        self.url, self.model, self.key_variable, self.timeout = url, model, key_variable, timeout

    def __call__(self, prompt: str) -> str:
        body = json.dumps({"model": self.model, "messages": [
            {"role": "system", "content": SYSTEM_MESSAGE}, {"role": "user", "content": prompt}]}).encode()
        request = urllib.request.Request(self.url, data=body, headers={
            "Content-Type": "application/json",
            "Authorization": "Bearer " + os.environ.get(self.key_variable, "")})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                answer = json.loads(response.read())
        except urllib.error.HTTPError as exc:
            if exc.code == 429:
                raise RateLimited(str(exc)) from exc
            raise
        return answer["choices"][0]["message"]["content"]
