"""Custom checks evaluated by a user-supplied function or language model."""

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.quality.check import QueryCheck

LanguageModel = Callable[[Sequence[str]], Sequence[str]]

PROMPT = (
    "{context}Decide whether the text below meets this expectation: {expectation}\n"
    "Answer with one word, true or false.\n"
)
TEXT_MARKER = "Text:\n"


def code_check(check_fn: Callable[..., DataFrame | int | bool], **kwargs) -> QueryCheck:
    """Create a check that calls `check_fn(df, **kwargs)`.

    The function must return the failing rows, a failure count, or a boolean (True passes). A count
    produces that many numbered violation rows and False produces one, so all are counted alike.
    """

    def find_violations(df: DataFrame) -> DataFrame:
        result = check_fn(df, **kwargs)
        if isinstance(result, DataFrame):
            return result
        if isinstance(result, bool):
            result = 0 if result else 1
        if not isinstance(result, int) or result < 0:
            raise TypeError(
                f"a check answers with rows, a count or a boolean, not {result!r}"
            )
        return df.sparkSession.range(1, result + 1).toDF("failure_number")

    return QueryCheck(
        name=getattr(check_fn, "__name__", "code_check"), find=find_violations
    )


def prompt_check(
    column: str,
    expectation: str,
    model: LanguageModel,
    context: str = "",
    batch_size: int = 64,
) -> QueryCheck:
    """Create an LLM check that validates non-null text against a natural-language expectation.

    `model` runs on the executors and returns one reply per prompt in a batch. Model calls dominate
    the cost, so texts are deduplicated and each is evaluated once, in full. A violation contains
    the `text`, its `row_count`, the model's `reply` and a `reason`: 'rejected' if the reply starts
    with the word "false", or 'unreadable' if it starts with neither "true" nor "false".
    """
    prompt_prefix = PROMPT.format(
        context=context and f"{context}\n", expectation=expectation
    )
    prompt_prefix += TEXT_MARKER

    def run_inference(batches: Iterable) -> Iterator:
        for batch in batches:
            prompts = (prompt_prefix + batch["text"]).tolist()
            offsets = range(0, len(prompts), batch_size)
            replies = [
                reply for i in offsets for reply in model(prompts[i : i + batch_size])
            ]
            yield batch.assign(reply=replies)

    def find_violations(df: DataFrame) -> DataFrame:
        text_counts = (
            df.select(F.col(column).cast("string").alias("text"))
            .dropna()
            .groupBy("text")
            .agg(F.count("*").alias("row_count"))
        )
        # Repartition for parallelism: Spark sizes partitions by bytes, so these small but
        # expensive rows would otherwise run in only a few tasks.
        repartitioned = text_counts.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "text"
        )
        evaluated = repartitioned.mapInPandas(
            run_inference, "text string, row_count bigint, reply string"
        )
        parsed_reply = F.regexp_extract(F.lower("reply"), r"\A\W*(true|false)\b", 1)
        reason = F.when(parsed_reply == "false", "rejected").otherwise("unreadable")
        return evaluated.where(~parsed_reply.eqNullSafe("true")).withColumn(
            "reason", reason
        )

    return QueryCheck(
        name="prompt_check",
        column=column,
        find=find_violations,
        failed_rows="sum(row_count)",
    )


def keyword_model(blocked_keywords: Sequence[str]) -> LanguageModel:
    """Create an offline model stub that replies "false" to texts containing a blocked keyword."""
    keywords = [word.lower() for word in blocked_keywords]
    marker = TEXT_MARKER

    def generate_replies(prompts: Sequence[str]) -> list[str]:
        texts = (prompt.partition(marker)[2].lower() for prompt in prompts)
        return [
            "false" if any(word in text for word in keywords) else "true"
            for text in texts
        ]

    return generate_replies
