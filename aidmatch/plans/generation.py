"""Jobs that build prompts, run a language model over them, and turn its answers into reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, when

from aidmatch.functions import chat
from aidmatch.functions.text import word_count
from aidmatch.models.language import DigestModel, LanguageModel, Limits
from aidmatch.operators.generation import (
    CALL_ORDER,
    answer_pending_pairs,
    generate,
    build_pair_prompts,
)
from aidmatch.operators.joins import lookup
from aidmatch.operators.ranking import latest, deduplicate_by_key
from aidmatch.operators.reports import attach_reports
from aidmatch.plans.outputs import JobOutput
from aidmatch.sources.batches import UpsertTable
from aidmatch.sources.dataset import PAIR_KEYS, Dataset
from aidmatch.sources.tables import store


def render_prompts(
    spark: SparkSession, data_dir: str, instruction: str = chat.DEFAULT_INSTRUCTION
) -> DataFrame:
    """Build a chat prompt for every served profile-scheme pair, for batch inference."""
    dataset = Dataset(spark, data_dir)
    return build_pair_prompts(
        dataset.served_pairs(),
        dataset.profiles("profile"),
        dataset.table("schemes"),
        instruction,
    )


def generate_analyses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: LanguageModel = DigestModel(),
) -> DataFrame:
    """Store the model's raw response to every prompt. A context overflow fails only that row."""
    prompts = render_prompts(spark, data_dir).withColumn(
        "prompt_words", word_count("prompt")
    )
    path = JobOutput.of(spark, output, "generation").path("responses")
    return store(generate(prompts, model, Limits()).drop("prompt"), path).select(
        *PAIR_KEYS,
        "prompt_words",
        isnotnull("error").alias("failed"),
        chat.extract_completion_text().alias("analysis"),
    )


def resume_generation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: LanguageModel = DigestModel(),
) -> DataFrame:
    """Reuse each pair's latest logged answer and call the model only for unanswered pairs."""
    dataset = Dataset(spark, data_dir)
    profiles = dataset.profiles("profile")
    schemes = dataset.table("schemes")
    results = UpsertTable(
        spark, JobOutput.of(spark, output, "generation").path("results"), PAIR_KEYS
    )
    if results.last_batch < 0:
        answers = dataset.table("completions").filter(chat.has_answer())
        latest_answers = latest(
            answers.withColumn("analysis", chat.extract_completion_text()),
            PAIR_KEYS,
            CALL_ORDER,
        )
        reusable_answers = lookup(
            lookup(latest_answers, profiles, "profile_id"), schemes, "scheme_id"
        )
        results.overwrite(
            reusable_answers.select(*PAIR_KEYS, lit("kept").alias("status"), "analysis")
        )
    answer_pending_pairs(results, dataset.served_pairs(), profiles, schemes, model)
    return results.read()


def completion_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cleaned answer text and finish reason of every logged completion."""
    answers = (
        Dataset(spark, data_dir)
        .table("completions")
        .select(
            "completion_id",
            chat.extract_completion_text().alias("analysis"),
            chat.get_first_choice_field("finish_reason").alias("finish_reason"),
        )
    )
    return deduplicate_by_key(answers, "completion_id")


def assemble_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each profile's report from the latest logged completion at each hit rank."""
    dataset = Dataset(spark, data_dir)
    completions = dataset.table("completions").withColumn(
        "analysis", chat.extract_completion_text()
    )
    scheme_names = dataset.table("schemes").select("scheme_id", "scheme_name")
    hits = lookup(
        latest(completions, ["profile_id", "hit_rank"], CALL_ORDER),
        scheme_names,
        "scheme_id",
        "left",
    )
    return attach_reports(dataset.profiles(), hits, "profile_id")


def prompt_budget_by_scheme(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Measure each scheme's prompts, counting those that overflow or leave no room for a full answer.

    Every template placeholder is surrounded by whitespace, so a prompt's word count is the sum of
    the template, scheme and profile counts. Each text is counted once, without rendering prompts.
    """
    dataset = Dataset(spark, data_dir)

    def count_words(*columns: str) -> Column:
        return word_count(chat.remove_chat_markers(concat_ws(" ", *columns)))

    empty_prompt = chat.render_prompt(
        **dict.fromkeys([*chat.PROMPT_COLUMNS, "profile"], lit(""))
    )
    scheme_words = word_count(empty_prompt) + count_words(*chat.PROMPT_COLUMNS)
    schemes = dataset.table("schemes").select(
        "scheme_id", scheme_words.alias("scheme_words")
    )
    profiles = dataset.table("profiles").select(
        "profile_id", count_words("profile").alias("profile_words")
    )
    profile_lengths = lookup(dataset.served_pairs(), profiles.distinct(), "profile_id")
    length_counts = lookup(
        profile_lengths.groupBy("scheme_id", "profile_words").count(),
        schemes,
        "scheme_id",
    )
    n_words = col("scheme_words") + col("profile_words")
    n_prompts = col("count")
    is_near_limit = (n_words > limits.context - limits.max_tokens) & (
        n_words < limits.context
    )
    return length_counts.groupBy("scheme_id").agg(
        F.sum(n_prompts).alias("n_prompts"),
        F.sum(n_prompts * n_words).alias("total_words"),
        F.max(n_words).alias("max_words"),
        F.sum(when(n_words >= limits.context, n_prompts).otherwise(0)).alias(
            "n_overflow"
        ),
        F.sum(when(is_near_limit, n_prompts).otherwise(0)).alias("n_tight"),
    )
