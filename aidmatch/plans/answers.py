"""Jobs that audit the language model's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, explode, least

from aidmatch.functions import chat
from aidmatch.functions.text import extract_large_numbers, folded, or_empty
from aidmatch.operators.eligibility import check_claims
from aidmatch.operators.generation import CALL_ORDER
from aidmatch.operators.joins import lookup
from aidmatch.operators.labels import eligibility_labels
from aidmatch.operators.ranking import latest, deduplicate_by_key
from aidmatch.runtime import repartition_for_compute
from aidmatch.sources.dataset import PAIR_KEYS, Dataset


def _verdicts(dataset: Dataset, *columns: str) -> DataFrame:
    answered = dataset.table("completions").filter(chat.has_answer())
    return answered.select(
        *PAIR_KEYS, *columns, chat.verdict(chat.extract_answer_text()).alias("verdict")
    )


def verdict_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scheme's verdicts and the profiles that received both a yes and a no."""
    verdicts = ("yes", "no", "unclear")
    return (
        _verdicts(Dataset(spark, data_dir), "completion_id")
        .distinct()
        .groupBy(PAIR_KEYS)
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in verdicts
            )
        )
        .groupBy("scheme_id")
        .agg(
            *(F.sum(verdict).alias(f"n_{verdict}") for verdict in verdicts),
            count("*").alias("n_profiles"),
            count_if(least("yes", "no") > 0).alias("n_contradicted"),
        )
    )


def verdict_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the latest model verdicts against the latest human labels, by category."""
    dataset = Dataset(spark, data_dir)
    verdicts = latest(_verdicts(dataset, *CALL_ORDER), PAIR_KEYS, CALL_ORDER)
    labelled_verdicts = verdicts.join(
        eligibility_labels(dataset.table("judgements")), PAIR_KEYS
    )
    categories = dataset.table("schemes").select(
        "scheme_id", folded("schemecategory").alias("category")
    )
    return (
        labelled_verdicts.groupBy("scheme_id", "verdict", "eligible")
        .count()
        .join(categories, "scheme_id", "left")
        .groupBy(or_empty("category").alias("category"), "verdict", "eligible")
        .agg(F.sum("count").alias("n_pairs"))
    )


def unsupported_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hallucinated figures: numbers in an answer that are in neither its scheme nor its profile."""
    dataset = Dataset(spark, data_dir)
    figure = explode(extract_large_numbers(chat.extract_answer_text())).alias("figure")
    answer_figures = (
        dataset.table("completions")
        .select("completion_id", *PAIR_KEYS, figure)
        .distinct()
    )

    def drop_supported_figures(
        df: DataFrame, table: str, join_key: str, *text_columns: str
    ) -> DataFrame:
        source_figures = dataset.table(table).select(
            join_key,
            extract_large_numbers(concat_ws(" ", *text_columns)).alias("given"),
        )
        joined = lookup(df, source_figures.distinct(), join_key)
        return joined.filter("NOT array_contains(given, figure)").drop("given")

    not_in_scheme = drop_supported_figures(
        answer_figures, "schemes", "scheme_id", *chat.PROMPT_COLUMNS
    )
    unsupported = drop_supported_figures(
        not_in_scheme, "profiles", "profile_id", "profile"
    )
    return unsupported.select("completion_id", "figure", "scheme_id")


def verify_verdicts_against_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every claim in each answer against the scheme's eligibility criteria and the profile."""
    dataset = Dataset(spark, data_dir)
    answered = dataset.table("completions").filter(chat.has_answer())
    answers = answered.select(
        "completion_id", *PAIR_KEYS, chat.extract_answer_text().alias("answer")
    )
    unique_answers = repartition_for_compute(
        deduplicate_by_key(answers, "completion_id"), "completion_id"
    )
    return check_claims(
        unique_answers,
        dataset.profiles("profile", "state_name"),
        dataset.table("schemes"),
    )
