"""Column expressions for rendering chat prompts and parsing model responses."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    lower,
    regexp_replace,
    substring_index,
    when,
)

from aidmatch.functions.columns import as_column
from aidmatch.functions.text import or_empty, strip_whitespace

# ChatML turn markers and the three-turn prompt template.
_MARKER_PATTERN = r"<\|im_(?:start|end)\|>"
END_MARKER = "<|im_end|>"
PROMPT_TEMPLATE = (
    "<|im_start|>system\n{instruction}<|im_end|>\n"
    "<|im_start|>user\nScheme: {scheme_name}\nCriteria: {eligibility}\nBenefits: {benefits}\n\n"
    "User Profile: {profile}\n\nAm I eligible?<|im_end|>\n"
    "<|im_start|>assistant\n"
)

DEFAULT_INSTRUCTION = (
    "Judge the profile strictly against the criteria. "
    "Say briefly whether the person is eligible, why, and for which benefits."
)

# Catalog columns included in the prompt.
PROMPT_COLUMNS = ("scheme_name", "eligibility", "benefits")


def get_template_placeholders(template: str) -> list[str]:
    """Return the placeholder names in a template."""
    return [name for _, name, _, _ in Formatter().parse(template) if name]


def fill_template(template: str, **values: Column | str) -> Column:
    """Replace each ``{placeholder}`` with its column's value verbatim, treating null as empty."""
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if placeholder is not None:
            parts.append(values[placeholder])
    return concat_ws("", *parts)


def remove_chat_markers(text: Column | str) -> Column:
    """Replace each ChatML marker with a space so that the text cannot open or close a turn."""
    return regexp_replace(or_empty(text), _MARKER_PATTERN, " ")


def render_prompt(
    instruction: str = DEFAULT_INSTRUCTION,
    template: str = PROMPT_TEMPLATE,
    **fields: Column | str,
) -> Column:
    """Render a chat prompt. Placeholders not in ``fields`` use the column of the same name."""
    values = {name: name for name in get_template_placeholders(template)}
    values.update(fields, instruction=lit(instruction))
    return fill_template(
        template, **{name: remove_chat_markers(text) for name, text in values.items()}
    )


def get_first_choice_field(field: str, response: Column | str = "response") -> Column:
    """Return a field of the response's first choice, or null if there are no choices."""
    return get(as_column(response)["choices"][field], 0)


def has_answer(response: Column | str = "response") -> Column:
    """Return whether the first choice has non-null text, even if it is blank."""
    return get_first_choice_field("text", response).isNotNull()


def extract_answer_text(
    response: Column | str = "response", stop: str = END_MARKER
) -> Column:
    """Return the first choice's text up to the stop marker, as models may generate past it."""
    return substring_index(get_first_choice_field("text", response), stop, 1)


def extract_completion_text(
    response: Column | str = "response", stop: str = END_MARKER
) -> Column:
    """Return the answer for reports, truncated at the stop marker and stripped of whitespace."""
    return strip_whitespace(extract_answer_text(response, stop))


def verdict(answer: Column | str) -> Column:
    """Classify an answer as ``yes``, ``no`` or ``unclear`` based on eligibility keywords."""
    text = lower(answer)
    return (
        when(text.rlike("not eligible|ineligible"), "no")
        .when(text.contains("eligible"), "yes")
        .otherwise("unclear")
    )
