"""Model test doubles that raise an error when evaluated."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql.functions import raise_error

from aidmatch.models.encoders import HashingEncoder


class FailingEncoder(HashingEncoder):
    """Encoder that fails on the first row to simulate a cluster failure."""

    def encode(self, text):
        return raise_error("stopped on purpose").cast("array<float>")


@dataclass(frozen=True)
class FailingModel:
    """Model that fails on the first prompt."""

    name: str = "broken"

    def reply(self, prompt, limits):
        reply_schema = "struct<response: struct<choices: array<struct<text: string>>>, error: string>"
        return raise_error("stopped on purpose").cast(reply_schema)
