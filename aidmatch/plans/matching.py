"""Jobs that match requests against a catalog."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aidmatch.functions.vectors import DEFAULT_WIDTH
from aidmatch.models.encoders import Encoder, HashingEncoder, embed_text_by_key
from aidmatch.models.language import DigestModel, LanguageModel, gguf_model
from aidmatch.models.rule_based import CriteriaChecker
from aidmatch.operators.curation import curate
from aidmatch.operators.generation import attach_payload
from aidmatch.operators.indexing import apply_revisions
from aidmatch.operators.matching import Matcher
from aidmatch.operators.ranking import top_k
from aidmatch.operators.revisions import revised
from aidmatch.operators.search.exact import DEFAULT_K, knn_join
from aidmatch.operators.stored_reports import StoredReports
from aidmatch.operators.wide_joins import join_with_minimal_shuffle
from aidmatch.plans.indexing import (
    get_or_build_index,
    index_schemes,
    load_or_fit_sentence_encoder,
)
from aidmatch.plans.outputs import JobOutput
from aidmatch.runtime import materialize, spread
from aidmatch.sources.dataset import Dataset
from aidmatch.sources.index_store import OUTSIDE_ENCODER, Manifest, StoredIndex

logger = logging.getLogger(__name__)

LANGUAGE_MODEL_SETTING = "spark.aidmatch.language_model"


def match_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder = HashingEncoder(),
    model: LanguageModel = DigestModel(),
) -> DataFrame:
    """Write a report for each request with the model's analysis of its two nearest schemes.

    The default models require no weights, so using them amounts to a dry run.
    """
    dataset = Dataset(spark, data_dir)
    job_output = JobOutput.of(spark, output, "matching")
    matcher = Matcher(index_schemes(dataset, job_output, encoder), encoder, model)
    return job_output.store_table(matcher.reports(dataset.table("profiles")), "reports")


def serve_requests(
    index_dir: str,
    requests: DataFrame,
    current_catalog: DataFrame,
    encoder: Encoder,
    model: LanguageModel,
) -> DataFrame:
    """Serve requests from a stored index without modifying it, and count their outdated hits."""
    index = StoredIndex.load(requests.sparkSession, index_dir)
    return Matcher(index, encoder, model).checked_reports(requests, current_catalog)


def serve_from_existing_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder = HashingEncoder(),
    model: LanguageModel = DigestModel(),
) -> DataFrame:
    """Serve all requests from an existing index and flag hits revised since it was built.

    If ``output`` already contains an index, e.g. from ``build_vector_index``, no schemes are
    embedded. Otherwise, an index is built there first.
    """
    dataset = Dataset(spark, data_dir)
    job_output = JobOutput.of(spark, output, "serving")
    index = StoredIndex.find(spark, job_output.path("index"))
    if not (index and index.manifest.ready):
        index_schemes(dataset, job_output, encoder)
    current_catalog = revised(
        dataset.table("schemes"), dataset.table("scheme_revisions")
    )
    return serve_requests(
        job_output.path("index"),
        dataset.table("profiles"),
        current_catalog,
        encoder,
        model,
    )


def refresh_stored_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder = HashingEncoder(),
    model: LanguageModel = DigestModel(),
) -> DataFrame:
    """Refresh stored reports after catalog revisions, calling the model only for new prompts.

    If ``output`` contains no reports yet, they are first built from the unrevised catalog.
    """
    dataset = Dataset(spark, data_dir)
    job_output = JobOutput.of(spark, output, "reports")
    index = get_or_build_index(dataset, job_output, encoder)
    profiles = dataset.table("profiles")
    reports = StoredReports(spark, job_output.path("reports"))
    if reports.table.last_batch < 0:
        reports.rebuild(Matcher(index, encoder, model), profiles)
    apply_revisions(index, dataset.table("scheme_revisions"), encoder)
    reports.refresh(Matcher(index, encoder, model), profiles)
    return reports.read()


def language_model(spark: SparkSession) -> LanguageModel:
    """Return the configured instruction-tuned model, falling back to the rule-based checker."""
    if model_path := spark.conf.get(LANGUAGE_MODEL_SETTING, None):
        return gguf_model(model_path)
    logger.warning(
        "%s is not set; checking the criteria by rule", LANGUAGE_MODEL_SETTING
    )
    return CriteriaChecker()


def match_profiles_with_language_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write reports with real verdicts, reasons and benefits, and the model name in ``model``.

    Set ``spark.aidmatch.language_model`` to a GGUF file and ``spark.aidmatch.sentence_model`` to
    an ONNX directory. If unset, they fall back to a rule-based checker and a fitted encoder.
    """
    dataset = Dataset(spark, data_dir)
    job_output = JobOutput.of(spark, output, "matching")
    encoder = load_or_fit_sentence_encoder(dataset, job_output)
    model = language_model(spark)
    matcher = Matcher(index_schemes(dataset, job_output, encoder), encoder, model)
    reports = matcher.reports(dataset.table("profiles")).withColumn(
        "model", lit(model.name)
    )
    return job_output.store_table(reports, "verdict_reports")


def match_from_stored_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each encoded request's two nearest schemes with their names, criteria and benefits.

    The precomputed vectors are saved with a CSV copy of the catalog, and only those files are
    searched.
    """
    dataset = Dataset(spark, data_dir)
    index_dir = JobOutput.of(spark, output, "matching").path("index")
    schemes = dataset.table("schemes")
    catalog_vectors = join_with_minimal_shuffle(
        dataset.scheme_vectors(), schemes, "scheme_id", "left_semi"
    )
    manifest = Manifest("scheme_id", OUTSIDE_ENCODER, DEFAULT_WIDTH)
    StoredIndex.save(catalog_vectors, curate(schemes), index_dir, manifest)
    index = StoredIndex.load(spark, index_dir)
    return attach_payload(
        knn_join(dataset.profile_vectors(), index.vectors()), index.catalog()
    )


def match_other_catalog(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Find the two documents nearest to the first user message of each conversation."""
    dataset = Dataset(spark, data_dir)
    user_turns = (
        dataset.table("conversations")
        .filter("role = 'user'")
        .dropna(subset=["turn", "text"])
    )
    first_questions = top_k(user_turns, ["conv_id"], ["turn", "text"], 1, rank=None)
    doc_vectors = embed_text_by_key(
        spread(dataset.table("documents"), "doc_id"), "doc_id", "text", encoder
    )
    query_vectors = embed_text_by_key(first_questions, "conv_id", "text", encoder)
    return knn_join(
        query_vectors, materialize(doc_vectors), DEFAULT_K, "conv_id", "doc_id"
    )
