"""Tests for fact, criteria and claim extraction. All people, schemes and answers are synthetic."""

import operator
from collections import Counter

import pytest

from aidmatch.functions.chat import extract_completion_text, render_prompt
from aidmatch.plans import answers, screening
from aidmatch.sources.dataset import Dataset
from tests.brute_force import assert_same_hits, neighbours, read_vectors

PROFILE_SCHEMA = "profile_id long, profile string, state_name string"

PROFILE_FACT_CASES = {
    "I'm a 38-year-old male beekeeper from Upper Vale, and make 6,000 a month. My son is aged 9.": (
        38,
        "male",
        "upper vale",
        "beekeeper",
        72_000,
    ),
    "MILL WORKER, MAN, AGE 44, VALE. I BRING HOME ABOUT 11,800 A MONTH.": (
        44,
        "male",
        "vale",
        "mill worker",
        141_600,
    ),
    "my home is tijo, vale end i turned 20 this year and am a dairy hand income is roughly 54k": (
        20,
        None,
        "vale end",
        "dairy hand",
        54_000,
    ),
    "Writing\xa0from\tUpper  Vale: woman of 34 years, parent. We get by on 1.5 lakh per year.": (
        34,
        "female",
        "upper vale",
        "parent",
        150_000,
    ),
    "I am a widower from Valencia. I am 12 kilometres from town. Weekly income 100.": (
        None,
        "male",
        None,
        "widower",
        5_200,
    ),
    f"Yearly income {'9' * 400}, age 99999999999": (None,) * 5,
    None: (None,) * 5,
}

# Phrasings absent from the sample tables, each mapped to all the facts it states about its author.
PROFILE_WORDING_CASES = {
    "I am a widow with a 9-year-old boy": {"gender": "female", "occupation": "widow"},
    "My father, aged 82, lives with me": {},
    "I earn 300 a day": {},
    "I earn 300": {},
    "I am a bit worried about rent": {},
    "I live in Vale. My son works in Vale End.": {"state": "vale"},
    "My wife is 61 years old and I am 67.": {"age": 67},
    "I’m 19 and I work as a night shift security guard in a mall": {
        "age": 19,
        "occupation": "night shift security guard",
    },
    "I care for my mother, who is aged 90. She earns 2,000 a month.": {},
    "My husband is a mason earning 9,000 a month, and my age is 33": {"age": 33},
    "I left school at age 12. I am 5 feet tall. I am 3 months pregnant.": {},
    "Our house is 80 years old. The boy next door is aged 7.": {},
    "As a single mother of two girls aged 4 and 6, I need a creche": {
        "gender": "female"
    },
    "I am a farmer's wife": {},
    "I used to live in Vale and used to earn 40,000 a year": {},
    "We live in Tijo, Upper Vale. Our annual family income is Rs. 1.2 lakh.": {
        "state": "upper vale",
        "yearly_income": 120_000,
    },
    "Female, 52 years old. Monthly pension of ₹1,500.": {
        "age": 52,
        "gender": "female",
        "yearly_income": 18_000,
    },
    "I am an old man and I am a resident of Vale End": {
        "gender": "male",
        "state": "vale end",
    },
    "A man sold me bad seed. The loan is 50,000 a year.": {},
    "I am a tailor from Tijo": {"occupation": "tailor"},
}


SCHEME_CRITERIA_CASES = {
    "Open to any rag picker who needs blankets. Income limit: 250000 a year. Aged 40 or more.": (
        40,
        None,
        250_000,
        None,
        False,
        "rag picker",
    ),
    "Yearly household income may not exceed 90,000.\nAge must be from 18 to 65.\n"
    "Residents of Upper Vale only. Reserved for women.": (
        18,
        65,
        90_000,
        ["upper vale"],
        True,
        None,
    ),
    "The claimant must be a potter without a kiln. Not older than 75.": (
        None,
        75,
        None,
        None,
        False,
        "potter",
    ),
    None: (None, None, None, None, False, None),
}


CRITERIA_WORDING_CASES = {
    "Annual family income must not exceed 2.5 lakh.": {"income_limit": 250_000},
    "Monthly income should be below Rs. 10,000.": {"income_limit": 120_000},
    "Income of at most 500 per week.": {"income_limit": 26_000},
    "Income must not be less than 20,000.": {},
    "Residents of Vale and Upper Vale only.": {
        "required_states": ["vale", "upper vale"]
    },
    "Residents of A and B only": {"required_states": ["a", "b"]},
    "Applicants must live in Vale, Moor, or Fen.": {
        "required_states": ["vale", "moor", "fen"]
    },
    "30% of seats are reserved for women.": {},
    "Half of the loans are reserved for women. Minimum age: 21.": {"min_age": 21},
    "The applicant must be a woman.": {"women_only": True},
    "60 years or above": {"min_age": 60},
    "Applicants should be 60 years and older.": {"min_age": 60},
    "Must have lived here for 10 years or more.": {},
    "Between 18 and 35 years of age.": {"min_age": 18, "max_age": 35},
    "Age limit: 21-40. The limit is relaxed to 45 for veterans.": {
        "min_age": 21,
        "max_age": 40,
    },
    "Pupils under 18 years of age.": {"max_age": 17},
    "Households with a child aged 5 or under.": {},
    "Persons aged 70 or more are not eligible.": {},
}


def test_extracts_facts_from_comma_separated_sample_profiles(spark, small_dir):
    profiles_df = Dataset(spark, small_dir).profiles("profile")
    rows = (
        screening.extract_profile_facts(spark, small_dir)
        .join(profiles_df, "profile_id")
        .collect()
    )
    parsed = [
        (row, (row.profile or "").lower().partition(".")[0].split(", ")) for row in rows
    ]
    parsed = [
        (row, parts)
        for row, parts in parsed
        if len(parts) == 4 and parts[2][:4] == "age "
    ]
    assert len(parsed) > 80 and len(rows) == len({row.profile_id for row in rows})
    for row, (occupation, gender, age, state) in parsed:
        assert occupation.endswith(row.occupation) and state.startswith(row.state)
        assert (f"age {row.age}", row.gender) == (
            age,
            {"man": "male", "woman": "female"}[gender],
        )


def test_most_but_not_all_sample_claims_are_supported(spark, small_dir):
    claims = answers.verify_verdicts_against_criteria(spark, small_dir).toPandas()
    assert not claims.duplicated(["completion_id", "claim"]).any()
    finding_rates = claims.finding.value_counts(normalize=True)
    assert (
        finding_rates["supported"] > 0.6 and 0.02 < finding_rates["unsupported"] < 0.25
    )


def get_failed_criteria(profile, scheme):
    """Return the names of the criteria a profile fails, skipping comparisons with null values."""
    comparisons = [
        ("age", profile.age, operator.lt, scheme.min_age),
        ("age", profile.age, operator.gt, scheme.max_age),
        ("income", profile.yearly_income, operator.gt, scheme.income_limit),
        (
            "residence",
            profile.state,
            lambda state, allowed: state not in allowed,
            scheme.required_states,
        ),
        (
            "gender",
            profile.gender,
            operator.ne,
            "female" if scheme.women_only else None,
        ),
    ]
    return {
        name for name, a, fails, b in comparisons if None not in (a, b) and fails(a, b)
    }


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_screening_matches_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    facts = {
        row[0]: row
        for row in screening.extract_profile_facts(spark, data_dir).collect()
    }
    criteria = {
        row[0]: row
        for row in screening.extract_scheme_criteria(spark, data_dir).collect()
    }

    def passes_screening(profile_id, scheme_id):
        both_exist = profile_id in facts and scheme_id in criteria
        return both_exist and not get_failed_criteria(
            facts[profile_id], criteria[scheme_id]
        )

    vectors = (
        read_vectors(data_dir, name) for name in ("profile_vectors", "scheme_vectors")
    )
    hits = screening.nearest_qualifying_schemes(spark, data_dir)
    assert_same_hits(hits, neighbours(*vectors, 2, passes_screening))

    expected = Counter()
    for profile_id, scheme_id in Dataset(spark, data_dir).served_pairs().collect():
        if profile_id in facts and scheme_id in criteria:
            failed = [
                f"n_failing_{name}"
                for name in get_failed_criteria(facts[profile_id], criteria[scheme_id])
            ]
            expected.update(
                (scheme_id, name)
                for name in ["n_shown", *(failed or ["n_not_failing"])]
            )
    counts = (
        screening.scheme_exclusion_reasons(spark, data_dir)
        .toPandas()
        .set_index("scheme_id")
    )
    counts["n_not_failing"] = counts.pop("n_qualifying") + counts.pop("n_undecided")
    assert Counter(counts.stack().to_dict()) == expected
