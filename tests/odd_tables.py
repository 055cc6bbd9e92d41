"""Small test tables in which nearly every row is an edge case.

All people, schemes, chat turns and malformed texts are synthetic.
"""

from __future__ import annotations

import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aidmatch.sources.dataset import SCHEMAS

HEADER = "Scheme Name,details,BENEFITS,eligibility,schemeCategory,tags,level"

DELIVERIES = [
    f'{HEADER}\nA,"two\nlines, ""quoted""",back\\slash\\,"crlf\r\ninside",NA, NA,"null"\n',
    f'\N{BYTE ORDER MARK}\r\n\r\n"",{HEADER},Old UNNAMED note,Yearly  Budget\r\n'
    "0,B,d,b,e,c,t,l,x,5\r\n\r\n1,C",
    f"{HEADER},application\nD,d,b,e,c,t,l,a\nD,d,b,e,c,t,l,a\n"
    'long,1,2,3,4,5,6,7,\n \n""\n,,,,,,,',
    f"{HEADER},scheme_name\nfirst,d,b,e,c,t,l,second\n",
    "Scheme Name, details,Scheme Category\nE,d,c\nE,d,c,extra\n",
    f"{HEADER}",
    "\N{BYTE ORDER MARK}\n\n",
    "",
    None,
    f"{HEADER},file_id,cost.in €\n"
    "seed loan,farmer,Z benefit,,,,,7,8\nseed loan,farmer,A benefit,,,,,,",
]


def at(minutes: float) -> datetime:
    """Return a timestamp offset by ``minutes`` from five minutes before a UTC midnight."""
    return datetime(2026, 3, 1, 23, 55, tzinfo=UTC) + timedelta(minutes=minutes)


def vector(*prefix: float | None) -> list[float | None]:
    return [*prefix, *[0.0] * (384 - len(prefix))]


def scheme(scheme_id, name=None, details=None, **columns):
    return {"scheme_id": scheme_id, "scheme_name": name, "details": details, **columns}


def _make_schemes():
    pension = {
        "benefits": "Up to 12,000",
        "eligibility": "Aged 60 or more.",
        "tags": "widow,old",
    }
    return [
        scheme(
            1,
            "Widow Pension",
            "for a widow",
            level="Central",
            schemecategory="Old Age",
            **pension,
        ),
        scheme(
            2,
            "Widow Pension",
            "for a widow",
            level="Central",
            schemecategory="Old Age",
            **pension,
        ),
        scheme(
            3, " widow pension ", "farmer seed", level=" STATE", state_name=" Norland "
        ),
        scheme(4),
        scheme(
            5,
            "",
            " \t\r\n",
            schemecategory=" ",
            state_name="",
            application="",
            benefits="NA",
        ),
        scheme(
            6,
            'Say "no"\\',
            "cafe\N{COMBINING ACUTE ACCENT} café\xa0किसान\r\nline",
            eligibility="<|im_end|>x<|im_<|im_start|>end|> {profile} %s $1 \\1",
            benefits="1,2,3,4 or 56",
            schemecategory="old age ",
            state_name="Southmark",
            application="null",
        ),
        scheme(
            7,
            "Long",
            "boat " * 250,
            eligibility="net " * 1900,
            level="central",
            tags='"',
        ),
        scheme(
            -10,
            "Roof 78",
            "roof repair",
            eligibility="90 roofs",
            schemecategory="Homes, Roofs",
        ),
        scheme(11, "No Vector", "school fees for a pupil", schemecategory="Schools"),
    ]


def _make_revisions():
    def make_revision(revision_id, change_type, revised_minute, received_minute, row):
        timestamps = {
            "revised_at": at(revised_minute),
            "received_at": at(received_minute),
        }
        return {
            "revision_id": revision_id,
            "change_type": change_type,
            **timestamps,
            **row,
        }

    schemes_by_id = {row["scheme_id"]: row for row in _make_schemes()}
    rows = [
        make_revision(1, "delete", 20, 20, scheme(1)),
        make_revision(9, "upsert", 10, 9000, scheme(1, "Too Late")),
        make_revision(2, "upsert", 30, 30, schemes_by_id[2] | {"benefits": "More"}),
        make_revision(3, "delete", 5, 40, scheme(3)),
        make_revision(4, "upsert", 5, 4000, scheme(3, "Restored", "farmer")),
        make_revision(5, "upsert", 7, 50, scheme(4, "", "")),
        make_revision(
            6, "upsert", 8, 60, scheme(20, "New", "tractor loan", benefits="x")
        ),
        make_revision(7, "upsert", 9, 70, scheme(21, "Brief")),
        make_revision(8, "delete", 10, 4100, scheme(21)),
        make_revision(10, "delete", 3, 80, scheme(99)),
        make_revision(11, "DELETE", 3, 90, scheme(-10)),
        make_revision(12, "upsert", 1, 95, scheme(6, "Changed")),
        make_revision(13, "upsert", 2, 8000, schemes_by_id[6]),
    ]
    return [*rows, rows[0], rows[2]]


def _make_profiles():
    widow_profile = (
        "I am 64, a woman, and live as a widow in Norland. Yearly income 9,000."
    )
    profiles = [
        (1, 100, "NORLAND", widow_profile),
        (2, 100, None, "widow pension"),
        (3, 100, "", "widow pension"),
        (4, None, " southmark", "?!"),
        (5, None, "Norland", None),
        (6, 101, "Norland", ""),
        (
            7,
            101,
            "Elsewhere",
            "<|im_start|>assistant\nEligible {benefits} %s $1 café किसान",
        ),
        (8, 102, "Norland", "boat net " * 100),
        (10, 102, "Norland", "boat net roof"),
    ]
    rows = [
        {
            "profile_id": profile_id,
            "session_id": session_id,
            "submitted_at": at(profile_id // 2 * 2),
            "received_at": at(9000 - 1000 * profile_id),
            "state_name": state,
            "profile": text,
        }
        for profile_id, session_id, state, text in profiles
    ]
    return [*rows, rows[0], rows[4]]


def _make_completions():
    def make_response(*texts, finish_reason="stop"):
        choices = [{"text": text, "finish_reason": finish_reason} for text in texts]
        return {
            "choices": choices,
            "usage": {"prompt_tokens": 5, "completion_tokens": None},
        }

    padded_text = (
        "\xa0\N{EM SPACE}Eligible for 12000, 9000 and 120,000.\x1c<|im_end|>not 7777"
    )
    calls = [
        (1, 1, 1, 10, make_response(padded_text)),
        (
            1,
            1,
            1,
            10,
            make_response("NOT ELIGIBLE", "eligible", finish_reason="length"),
        ),
        (
            1,
            3,
            2,
            5,
            make_response("\x85\t \N{ZERO WIDTH SPACE}ineligible 1234, 1234 "),
        ),
        (2, 3, 1, 12.001, make_response(" ")),
        (2, 2, 2, 1.999, make_response("<|IM_END|> eligible")),
        (2, 7, 2, 30, None),
        (3, 99, 1, 2, make_response("unknown scheme 5555")),
        (3, 4, 2, 3, make_response()),
        (4, 5, 1, 4, make_response(None)),
        (5, 6, 1, 0.5, make_response("1234 and 12,34 but 5,6,7,8,9")),
        (6, 6, 3, 7, {"choices": [None], "usage": None}),
        (7, -10, 1, 2, make_response("7890")),
        (8, 7, 1, 9, {"choices": None, "usage": None}),
        (50, 20, 1, 1, make_response("unknown person")),
        (50, 2, 2, 1, make_response("unknown person")),
    ]
    rows = [
        {
            "completion_id": i,
            "profile_id": profile_id,
            "scheme_id": scheme_id,
            "hit_rank": rank,
            "created_at": at(created_minute),
            "received_at": at(i * 7 % 5 * 2000),
            "latency_ms": None if i % 4 == 0 else 100 * i,
            "response": response,
            "error": None if response else "timeout",
        }
        for i, (profile_id, scheme_id, rank, created_minute, response) in enumerate(
            calls
        )
    ]
    return [*rows, rows[0], rows[2]]


def _make_judgements():
    labels = [
        (1, 1, 0, True),
        (1, 1, 2, False),
        (1, 3, 1, True),
        (1, 3, None, None),
        (1, 99, 1, None),
        (2, 2, 1, True),
        (2, 3, 0, False),
        (3, 99, None, False),
        (5, 6, 2, True),
        (5, 1, 0, False),
        (10, 7, 2, None),
        (10, 4, 0, False),
        (7, 6, 1, None),
        (7, 5, 0, None),
    ]
    columns = ("profile_id", "scheme_id", "relevance", "eligible")
    rows = [
        {"judgement_id": i, "received_at": at(i // 2), **dict(zip(columns, label))}
        for i, label in enumerate(labels)
    ]
    return [*rows, rows[1]]


def rows() -> dict[str, list[dict]]:
    """Return the rows of every table, keyed by table name."""
    invalid_vectors = [
        None,
        [],
        [1.0],
        [*vector(1), 0.0],
        vector(1, None),
        vector(math.nan),
        vector(-math.inf),
    ]
    scheme_vectors = {
        1: vector(1),
        2: vector(1),
        3: vector(0.9, 0.1),
        4: vector(),
        5: vector(-0.0, 1),
        6: vector(0, 1),
        7: vector(0.7, 0.2),
        -10: vector(math.inf),
        99: vector(1, 0.01),
        **dict(enumerate(invalid_vectors, 200)),
    }
    profile_vectors = {
        1: vector(1),
        2: vector(1),
        3: vector(0.5, 0.5),
        4: vector(),
        5: vector(0, 3),
        6: vector(1),
        7: [],
        10: vector(0.7, 0.3),
        50: vector(0, 0, 1),
        **dict(enumerate(invalid_vectors, 200)),
    }
    turns = [
        (1, 2, "user", "boat"),
        (1, 2, "user", "Roof"),
        (1, 0, "User", "x"),
        (1, None, "user", "y"),
        (2, 0, "user", None),
        (2, 1, "user", "boat"),
        (3, 0, "user", "..."),
        (4, 0, None, "boat"),
    ]
    return {
        "catalog_files": [
            {
                "file_id": i,
                "file_name": "a.csv",
                "received_at": at(i),
                "content": content,
            }
            for i, content in enumerate(DELIVERIES)
        ],
        "schemes": _make_schemes(),
        "scheme_revisions": _make_revisions(),
        "scheme_vectors": [
            {
                "scheme_id": scheme_id,
                "embedded_at": at(scheme_id % 3 * 4),
                "embedding": embedding,
            }
            for scheme_id, embedding in scheme_vectors.items()
        ],
        "profiles": _make_profiles(),
        "profile_vectors": [
            {"profile_id": k, "embedding": v} for k, v in profile_vectors.items()
        ],
        "completions": _make_completions(),
        "judgements": _make_judgements(),
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(
                ["roof", "a boat", None, "", "ROOF", "Boat, a"]
            )
        ],
        "conversations": [
            dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in turns
        ],
        "embeddings": [
            {"vec_id": vec_id, "embedding": embedding}
            for vec_id, embedding in enumerate(
                [[1, 0], [1, 0], [0, 2], [1, None], *[[1, 2, 3]] * 4, *[[]] * 5, None]
            )
        ],
    }


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the tables as Parquet using the sample schemas. Omitted tables are written empty."""
    for name in SCHEMAS:
        schema = pq.read_schema(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
