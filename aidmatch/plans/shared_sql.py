"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries define each job's expected output as simply as possible, using brute-force comparison
for search jobs. They are for validating the jobs on small tables, not for production.
"""

SEARCH_FIELDS = (
    "scheme_name",
    "schemecategory",
    "level",
    "tags",
    "details",
    "eligibility",
)
TEXT_FIELDS = (
    "scheme_name",
    "details",
    "benefits",
    "eligibility",
    "schemecategory",
    "tags",
    "level",
)


def concat_search_fields(*fields: str) -> str:
    """Return SQL that concatenates fields into a pipe-delimited search string."""
    return "concat(" + ", ' | ', ".join(fields) + ")"


def filled(*columns: str) -> str:
    """Return a select list that replaces nulls in the columns with empty strings."""
    return ", ".join(f"coalesce({name}, '') AS {name}" for name in columns)


def folded(text: str) -> str:
    """Return SQL that lowercases and trims a label, replacing null with an empty string."""
    return f"coalesce(lower(trim({text}, ' ')), '')"


def tokens(text: str) -> str:
    """Return SQL that splits text into a list of lowercase tokens."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{M}}\p{{N}}]+')"


def utc_date(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_valid_vector(dimension: int | str = 384) -> str:
    """Whether ``embedding`` has the width and only finite elements."""
    finite_count = "len(list_filter(embedding, lambda x: isfinite(x)))"
    return f"coalesce(len(embedding) = {dimension} AND {finite_count} = {dimension}, false)"


def squared_l2(left: str, right: str) -> str:
    """Return SQL for the unrounded squared L2 distance between two vectors."""
    squared_diff = (
        "lambda pair: (pair[1]::DOUBLE - pair[2]) * (pair[1]::DOUBLE - pair[2])"
    )
    return f"list_sum(list_transform(list_zip({left}, {right}, true), {squared_diff}))"


SEARCH_CONTEXT = concat_search_fields(*SEARCH_FIELDS)
FILLED_TEXT = filled(*TEXT_FIELDS)
DISTANCE = f"round({squared_l2('q.embedding', 'i.embedding')}, 9)"

PROFILES = "(SELECT DISTINCT * FROM profiles)"
PROFILE_VECTORS = f"(SELECT * FROM profile_vectors WHERE {is_valid_vector()})"
SCHEME_VECTORS = f"(SELECT * FROM scheme_vectors WHERE {is_valid_vector()})"
CATALOG_VECTORS = f"(SELECT * FROM {SCHEME_VECTORS} JOIN schemes USING (scheme_id))"
SERVED_PAIRS = "(SELECT DISTINCT profile_id, scheme_id FROM completions)"

JUDGED_PAIRS = """(
    SELECT profile_id, scheme_id, max(relevance) >= 1 AS relevant
    FROM judgements WHERE relevance IS NOT NULL GROUP BY ALL
)"""

_WHITE_SPACE = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+"
CALLS = f"""(
    SELECT *, regexp_replace(answer, '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g') AS analysis
    FROM (
        SELECT DISTINCT *, string_split(response.choices[1].text, '<|im_end|>')[1] AS answer
        FROM completions
    )
)"""

LATEST_REVISIONS = """(
    SELECT * FROM scheme_revisions
    QUALIFY row_number() OVER (
        PARTITION BY scheme_id ORDER BY revised_at DESC, revision_id DESC
    ) = 1
)"""

REVISED_SCHEMES = f"""(
    SELECT * FROM schemes ANTI JOIN scheme_revisions USING (scheme_id)
    UNION ALL BY NAME
    SELECT * FROM {LATEST_REVISIONS} WHERE change_type != 'delete'
)"""


def nearest(
    queries: str = PROFILE_VECTORS,
    items: str = SCHEME_VECTORS,
    k: int = 2,
    query_key: str = "profile_id",
    item_key: str = "scheme_id",
    allowed: str = "true",
) -> str:
    """Return a subquery of the ``k`` nearest items (i) per query (q) that satisfy ``allowed``."""
    return f"""(
        SELECT {query_key},
            row_number() OVER (
                PARTITION BY {query_key} ORDER BY distance, {item_key}
            )::INTEGER AS hit_rank,
            {item_key}, distance
        FROM (
            SELECT q.{query_key}, i.{item_key}, {DISTANCE} AS distance
            FROM {queries} q, {items} i WHERE {allowed}
        )
        QUALIFY hit_rank <= {k}
    )"""


def hashed_elements(relation: str, key: str, text: str) -> str:
    """Return a subquery of the non-zero elements of each text's hashing encoder embedding."""
    return f"""(
        SELECT {key}, pos,
            (total / sqrt(sum(total * total) OVER (PARTITION BY {key})))::FLOAT AS value
        FROM (
            SELECT {key}, (('0x' || md5(token)[1:8])::BIGINT % 384)::INTEGER AS pos,
                sum(if(md5(token)[9] < '8', 1, -1))::DOUBLE AS total
            FROM (SELECT {key}, unnest({tokens(text)}) AS token FROM {relation})
            GROUP BY ALL
        )
        WHERE total != 0
    )"""


def hashed_vectors(relation: str, key: str, text: str) -> str:
    """Return a subquery of each text's hashing encoder embedding as a dense vector."""
    return f"""(
        SELECT {key},
            list_transform(range(384), lambda p: coalesce(elements[p::INTEGER], 0)) AS embedding
        FROM (
            SELECT {key}, map_from_entries(list((pos, value))) AS elements
            FROM {hashed_elements(relation, key, text)} GROUP BY ALL
        )
    )"""


def _strip_chat_tokens(column: str) -> str:
    return rf"regexp_replace({column}, '<\|im_(start|end)\|>', ' ', 'g')"


PROMPT = f"""concat(
    '<|im_start|>system\nJudge the profile strictly against the criteria. ',
    'Say briefly whether the person is eligible, why, and for which benefits.<|im_end|>\n',
    '<|im_start|>user\nScheme: ', {_strip_chat_tokens("scheme_name")},
    '\nCriteria: ', {_strip_chat_tokens("eligibility")},
    '\nBenefits: ', {_strip_chat_tokens("benefits")},
    '\n\nUser Profile: ', {_strip_chat_tokens("profile")},
    '\n\nAm I eligible?<|im_end|>\n<|im_start|>assistant\n'
)"""


def prompts(pairs: str = SERVED_PAIRS, schemes: str = "schemes") -> str:
    """Return a subquery of each pair's prompt, prompt word count and stub model answer."""
    return rf"""(
        SELECT p.*, scheme_name, {PROMPT} AS prompt,
            len(regexp_extract_all(prompt, '[^ \t-\r]+'))::INTEGER AS words,
            if(words < 2048, 'stub ' || md5(prompt), NULL) AS analysis
        FROM {pairs} p JOIN {PROFILES} USING (profile_id) JOIN {schemes} USING (scheme_id)
    )"""


REPORT = """concat(
    '## Your Scheme Matches\n\n',
    string_agg(
        concat('### ', scheme_name, '\n**Analysis:** ', analysis, '\n---\n'), '' ORDER BY hit_rank
    ) FILTER (hit_rank IS NOT NULL)
)"""


def reports(hits: str) -> str:
    """Return a query for every profile's report, from hits with a scheme name and analysis."""
    return f"""
        SELECT profile_id, {REPORT} AS report
        FROM {PROFILES} LEFT JOIN {hits} USING (profile_id) GROUP BY profile_id
    """


def matched_hits(schemes: str) -> str:
    """Return a subquery of the hits, prompts and answers for a catalog, using the stub models."""
    queries = hashed_vectors(PROFILES, "profile_id", "profile")
    return prompts(
        nearest(queries, hashed_vectors(schemes, "scheme_id", SEARCH_CONTEXT)), schemes
    )


def matched_reports(schemes: str) -> str:
    """Return a query that builds the reports for a catalog, using the stub models."""
    return reports(matched_hits(schemes))
