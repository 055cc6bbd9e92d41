"""Build prompts for profile-scheme pairs and generate language model responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, when

from aidmatch.functions.chat import (
    DEFAULT_INSTRUCTION,
    PROMPT_COLUMNS,
    extract_completion_text,
    has_answer,
    render_prompt,
)
from aidmatch.models.language import CONTEXT_OVERFLOW, LanguageModel, Limits
from aidmatch.operators.joins import lookup
from aidmatch.runtime import materialize, ship_package, get_task_count
from aidmatch.sources.batches import UpsertTable
from aidmatch.sources.dataset import PAIR_KEYS

# Sort order for multiple model calls with the same key.
CALL_ORDER = ["created_at", "completion_id"]

# Number of generation tasks. With a slow model, more tasks mean less rework on executor loss.
TASKS_SETTING = "spark.aidmatch.generation.tasks"


def attach_payload(
    hits: DataFrame,
    catalog: DataFrame,
    key: str = "scheme_id",
    columns: Sequence[str] = PROMPT_COLUMNS,
) -> DataFrame:
    """Join catalog columns onto the hits. Joining after the search keeps text out of it."""
    return lookup(hits, catalog.select(key, *columns), key).select(
        *hits.columns, *columns
    )


def build_pair_prompts(
    pairs: DataFrame,
    profiles: DataFrame,
    catalog: DataFrame,
    instruction: str = DEFAULT_INSTRUCTION,
) -> DataFrame:
    """Build a ``prompt`` for each pair, dropping pairs with no matching profile or scheme."""
    enriched = attach_payload(lookup(pairs, profiles, "profile_id"), catalog)
    return enriched.select(*PAIR_KEYS, render_prompt(instruction).alias("prompt"))


def generate(
    prompts: DataFrame,
    model: LanguageModel,
    limits: Limits = Limits(),
    column: str = "prompt",
) -> DataFrame:
    """Add the model's ``response`` or ``error``. Materialize the result before reusing it."""
    spark = prompts.sparkSession
    ship_package(spark)
    repartitioned = prompts.repartition(
        int(spark.conf.get(TASKS_SETTING, None) or get_task_count(spark))
    )
    return repartitioned.select("*", inline(array(model.reply(col(column), limits))))


def answer_pending_pairs(
    results: UpsertTable,
    pairs: DataFrame,
    profiles: DataFrame,
    catalog: DataFrame,
    model: LanguageModel,
) -> None:
    """Generate responses for new and previously failed pairs, and upsert them into ``results``.

    Each result's ``status`` is ``generated``, ``overflow`` or ``failed``. Only failed calls are
    retried, so rerunning after a run with no failures is a no-op.
    """
    completed = results.read().filter("status != 'failed'")
    prompts = materialize(
        build_pair_prompts(
            pairs.join(completed, PAIR_KEYS, "left_anti"), profiles, catalog
        )
    )
    if prompts.isEmpty():
        return
    status = (
        when(has_answer(), "generated")
        .when(col("error") == CONTEXT_OVERFLOW, "overflow")
        .otherwise("failed")
    )
    analysis = extract_completion_text().alias("analysis")
    results.upsert(
        generate(prompts, model).select(*PAIR_KEYS, status.alias("status"), analysis)
    )
