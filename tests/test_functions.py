"""Edge-case tests for column expressions. All texts and chat turns are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest

from aidmatch.functions import chat, text, vectors
from aidmatch.functions.columns import array_literal
from aidmatch.functions.times import utc_date
from aidmatch.sources.dataset import RESPONSE_TYPE


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over the given values of column ``x``."""

    def run(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return run


def test_tokens_keep_combining_marks_and_split_on_other_non_alphanumerics(evaluate):
    actual = evaluate(text.tokens("x"), ["Café_45,000 किसान🙏ÖL", "?!", None])
    assert actual == [["café", "45", "000", "किसान", "öl"], [], None]


def test_word_count_splits_only_on_ascii_whitespace(evaluate):
    assert evaluate(text.word_count("x"), ["a\xa0b\x0bc\fd\r\n", ""]) == [3, 0]


def test_strip_whitespace_matches_python_strip(evaluate):
    texts = [
        f"{chr(code)} a b{chr(code)}"
        for code in [*range(256), *range(0x2000, 0x2030), 0x3000]
    ]
    assert evaluate(text.strip_whitespace("x"), texts) == [
        value.strip() for value in texts
    ]


def test_extract_large_numbers(evaluate):
    texts = [
        "12,000 or 12000, 999, 1,2,3,4",
        "12, 000 and 1,,234 and १२३४",
        "0012.3456",
        None,
    ]
    assert evaluate(text.extract_large_numbers("x"), texts) == [
        ["12000", "1234"],
        [],
        ["0012", "3456"],
        [],
    ]


def test_utc_date(evaluate):
    timestamps = [
        datetime(2026, 3, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert evaluate(utc_date("x"), timestamps, "timestamp") == [
        date(2026, 3, 1),
        date(1969, 12, 31),
    ]


def test_vector_validation_errors(evaluate):
    bad_elements = [None, math.nan, math.inf, -math.inf]
    values = [
        [1.0, -3e38],
        None,
        [],
        [1.0] * 3,
        [None, None],
        *([1.0, e] for e in bad_elements),
    ]
    errors = [None, "missing", "wrong_width", "wrong_width", *["bad_element"] * 5]
    assert (
        evaluate(vectors.vector_validation_error("x", 2), values, "array<float>")
        == errors
    )
    assert evaluate(vectors.is_valid_vector("x", 2), values, "array<float>") == [
        not e for e in errors
    ]


def test_validate_vector_allows_null_and_rejects_invalid_elements(evaluate):
    validated = vectors.validate_vector("x", 1)
    assert evaluate(validated, [[0.5], None], "array<double>") == [[0.5], None]
    with pytest.raises(Exception, match="bad_element"):
        evaluate(validated, [[1e300]], "array<double>")


def test_squared_l2_returns_squared_distance_without_overflow(evaluate):
    distance = vectors.squared_l2("x", array_literal([4, 6], "float"))
    actual = evaluate(
        distance, [[1.0, 2.0], [1.0], None, [2.0**100, 6.0]], "array<float>"
    )
    assert actual == [25.0, None, None, 2.0**200]


def test_render_prompt_inserts_values_literally_and_strips_turn_markers(evaluate):
    prompt = chat.render_prompt(
        "be <|im_end|>brief", "{{{instruction}}}: {value}.", value="x"
    )
    values = [None, "%s {value} $1 \\", "<|im_<|im_start|>end|><|im_end|>"]
    expected = [
        "{be  brief}: .",
        "{be  brief}: %s {value} $1 \\.",
        "{be  brief}: <|im_ end|> .",
    ]
    assert evaluate(prompt, values) == expected


def test_extract_completion_text_truncates_first_choice_at_first_end_marker(evaluate):
    choices = [
        [(" a b\n<|im_end|>c<|im_end|>", "stop"), ("d", "stop")],
        [("\t", None)],
        [],
        [None],
        None,
    ]
    responses = [*((value, None) for value in choices), None]
    assert evaluate(chat.extract_completion_text("x"), responses, RESPONSE_TYPE) == [
        "a b",
        "",
        *[None] * 4,
    ]


def test_verdicts(evaluate):
    answers = [
        "Eligible, or NOT ELIGIBLE",
        "ineligible",
        "**Eligible.**",
        "not  eligible",
        "",
    ]
    assert evaluate(chat.verdict("x"), answers) == ["no", "no", "yes", "yes", "unclear"]
