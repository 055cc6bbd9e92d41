"""Jobs that extract facts and criteria from text to screen profiles without a language model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from aidmatch.functions.criteria import criteria_met, qualifies
from aidmatch.operators.eligibility import FACT_COLUMNS, profile_facts, scheme_criteria
from aidmatch.operators.joins import lookup
from aidmatch.operators.search.conditions import not_ruled_out
from aidmatch.operators.search.exact import DEFAULT_K, ExactSearch
from aidmatch.operators.search.kernel import SearchRule
from aidmatch.operators.wide_joins import join_with_minimal_shuffle
from aidmatch.runtime import materialize_wide, spread
from aidmatch.sources.dataset import Dataset


def extract_profile_facts(
    spark: SparkSession, data_dir: str, states: Sequence[str] = ()
) -> DataFrame:
    """Extract each request's age, gender, state, occupation and annual income (null if not stated).

    Pass the country's ``states`` to prevent town names from being parsed as states.
    """
    profiles = Dataset(spark, data_dir).profiles("profile", "state_name")
    return profile_facts(profiles, states).select("profile_id", *FACT_COLUMNS)


def extract_scheme_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each scheme's age, income, residence, gender and occupation criteria into columns."""
    schemes = (
        Dataset(spark, data_dir).table("schemes").select("scheme_id", "eligibility")
    )
    return scheme_criteria(spread(schemes, "scheme_id")).drop("eligibility")


def nearest_qualifying_schemes(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find each request's nearest schemes, excluding those whose criteria the profile fails.

    An unfiltered search wastes many model calls on schemes for another state, age or income.
    Missing facts never exclude a scheme. Occupation is ignored because its wording varies too
    much to filter on.
    """
    dataset = Dataset(spark, data_dir)
    facts = extract_profile_facts(spark, data_dir).drop("occupation")
    criteria = extract_scheme_criteria(spark, data_dir).drop("target_group")
    schemes = materialize_wide(
        join_with_minimal_shuffle(dataset.scheme_vectors(), criteria, "scheme_id")
    )
    searcher = ExactSearch(schemes, rule=SearchRule(k=k, condition=not_ruled_out))
    return searcher.search(
        join_with_minimal_shuffle(dataset.profile_vectors(), facts, "profile_id")
    )


def scheme_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many profiles shown each scheme qualify, and how many fail each criterion.

    This shows which criteria exclude people whose needs otherwise match the scheme.
    """
    pairs = Dataset(spark, data_dir).served_pairs()
    pairs_with_facts = lookup(
        pairs, extract_profile_facts(spark, data_dir), "profile_id"
    )
    checks = {
        name: is_met for name, is_met in criteria_met().items() if name != "occupation"
    }
    is_eligible = qualifies()
    return (
        lookup(pairs_with_facts, extract_scheme_criteria(spark, data_dir), "scheme_id")
        .groupBy("scheme_id")
        .agg(
            count("*").alias("n_shown"),
            count_if(is_eligible).alias("n_qualifying"),
            count_if(is_eligible.isNull()).alias("n_undecided"),
            *(
                count_if(~is_met).alias(f"n_failing_{name}")
                for name, is_met in checks.items()
            ),
        )
    )
