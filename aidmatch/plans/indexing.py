"""Jobs that embed texts and store vector indexes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    count,
    count_if,
    lit,
    posexplode,
    size,
)

from aidmatch.functions.vectors import (
    DEFAULT_WIDTH,
    is_valid_vector,
    norm,
    vector_validation_error,
)
from aidmatch.models.encoders import (
    Encoder,
    HashingEncoder,
    onnx_sentence_encoder,
    embed_text_by_key,
)
from aidmatch.models.latent import LatentEncoder
from aidmatch.operators.curation import curate, search_context
from aidmatch.operators.indexing import build_index, build_index_in_slices
from aidmatch.plans.outputs import JobOutput
from aidmatch.runtime import repartition_for_compute
from aidmatch.sources.dataset import Dataset
from aidmatch.sources.index_store import OUTSIDE_ENCODER, Manifest, StoredIndex
from aidmatch.sources.tables import store

logger = logging.getLogger(__name__)

SENTENCE_MODEL_SETTING = "spark.aidmatch.sentence_model"


def explode_nonzero_elements(vectors: DataFrame, key: str, *columns: str) -> DataFrame:
    """Explode vectors into sparse form: one row per non-zero ``value``, with its zero-based ``pos``."""
    elements = posexplode("embedding").alias("pos", "value")
    return vectors.select(key, elements, *columns).filter("value != 0")


def index_schemes(
    dataset: Dataset, job_output: JobOutput, encoder: Encoder
) -> StoredIndex:
    """Curate and index the catalog for jobs that require a stored index."""
    build_index(curate(dataset.table("schemes")), job_output.path("index"), encoder)
    return StoredIndex.load(dataset.spark, job_output.path("index"))


def get_or_build_index(
    dataset: Dataset, job_output: JobOutput, encoder: Encoder
) -> StoredIndex:
    """Reuse the index that an earlier run built from the same catalog, or build a new one."""
    job_output.require_unchanged(dataset, "schemes")
    index = StoredIndex.find(dataset.spark, job_output.path("index"))
    return (
        index
        if index and index.manifest.ready
        else index_schemes(dataset, job_output, encoder)
    )


def load_or_fit_sentence_encoder(dataset: Dataset, job_output: JobOutput) -> Encoder:
    """Load the pretrained encoder set in the Spark config, or fit one on the catalog."""
    if model_dir := dataset.spark.conf.get(SENTENCE_MODEL_SETTING, None):
        return onnx_sentence_encoder(model_dir)
    logger.warning(
        "%s is not set; learning an encoder from the catalog", SENTENCE_MODEL_SETTING
    )
    texts = dataset.table("schemes").select(search_context().alias("text"))
    encoder = LatentEncoder.fit(texts, DEFAULT_WIDTH)
    encoder.save(dataset.spark, job_output.path("encoder.npz"))
    return encoder


def build_vector_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Index the curated table, save a CSV snapshot of it, and return the stored vectors."""
    job_output = JobOutput.of(spark, output, "index")
    curated = job_output.store_table(
        curate(Dataset(spark, data_dir).table("schemes")), "indexed_schemes"
    )
    build_index(curated, job_output.path("index"), encoder)
    index = StoredIndex.load(spark, job_output.path("index"))
    entries = index.vectors().join(index.catalog(), "scheme_id")
    return explode_nonzero_elements(entries, "scheme_id", "scheme_name")


def build_index_with_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Index the catalog with a Parquet snapshot, which unlike CSV distinguishes null from empty text."""
    index_dir = JobOutput.of(spark, output, "index").path("index")
    curated = curate(Dataset(spark, data_dir).table("schemes"))
    build_index(curated, index_dir, encoder, catalog_format="parquet")
    index = StoredIndex.load(spark, index_dir)
    nonzero = array_remove("embedding", lit(0).cast("float"))
    counts = index.vectors().select("scheme_id", size(nonzero).alias("n_nonzero"))
    columns = [
        "scheme_id",
        "scheme_name",
        "eligibility",
        "benefits",
        "application",
        "search_context",
    ]
    return (
        index.catalog()
        .select(columns)
        .join(counts, "scheme_id", "left")
        .fillna({"n_nonzero": 0})
    )


def build_index_with_sentence_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the catalog with dense sentence embeddings; the ``encoder`` column names the model.

    Set ``spark.aidmatch.sentence_model`` to the directory of a pretrained ONNX model. If unset,
    an encoder of the same dimension is fitted on the catalog and saved alongside the index.
    """
    dataset = Dataset(spark, data_dir)
    job_output = JobOutput.of(spark, output, "index")
    index = index_schemes(
        dataset, job_output, load_or_fit_sentence_encoder(dataset, job_output)
    )
    embedding_stats = index.vectors().select(
        "scheme_id", size("embedding").alias("width"), norm("embedding").alias("norm")
    )
    encoder_name = lit(index.manifest.encoder).alias("encoder")
    entries = index.catalog().select("scheme_id", "scheme_name", encoder_name)
    return entries.join(embedding_stats, "scheme_id", "left")


def resume_index_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder = HashingEncoder(),
    n_slices: int = 3,
    slices_per_run: int = 2,
) -> DataFrame:
    """Build the index incrementally, with each run resuming where the previous one stopped.

    Given the ``output`` of an interrupted build, only the remaining slices are embedded.
    """
    if slices_per_run < 1:
        raise ValueError("A run must be allowed at least one slice")
    index_dir = JobOutput.of(spark, output, "index").path("index")
    curated = curate(Dataset(spark, data_dir).table("schemes"))
    while True:
        index = build_index_in_slices(
            curated, index_dir, encoder, "scheme_id", n_slices, slices_per_run
        )
        if index.manifest.ready:
            return explode_nonzero_elements(index.vector_rows(), "scheme_id", "run_no")


def embed_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Embed each profile's text and store the vectors for later searches."""
    profiles = repartition_for_compute(
        Dataset(spark, data_dir).profiles("profile"), "profile_id"
    )
    vectors = embed_text_by_key(profiles, "profile_id", "profile", encoder)
    index_dir = JobOutput.of(spark, output, "profiles").path("index")
    manifest = Manifest("profile_id", encoder.name, encoder.width)
    index = StoredIndex.save(vectors, None, index_dir, manifest)
    return explode_nonzero_elements(index.vectors(), "profile_id")


def store_vector_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an external encoder's valid vectors as an index and quarantine the invalid ones."""
    dataset = Dataset(spark, data_dir)
    job_output = JobOutput.of(spark, output, "index")
    manifest = Manifest("scheme_id", OUTSIDE_ENCODER, DEFAULT_WIDTH)
    index = StoredIndex.save(
        dataset.scheme_vectors(), None, job_output.path("index"), manifest
    )
    invalid_vectors = dataset.table("scheme_vectors").filter(
        ~is_valid_vector("embedding")
    )
    quarantined = store(
        invalid_vectors.withColumn("status", vector_validation_error("embedding")),
        job_output.path("quarantine"),
    )
    stored = index.vectors().withColumns(
        {"status": lit("stored"), "norm": norm("embedding")}
    )
    return stored.unionByName(quarantined, allowMissingColumns=True).select(
        "scheme_id", "status", array_size("embedding").alias("width"), "norm"
    )


def summarise_vectors(vectors: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return one row with the total, non-null and valid vector counts and the dimension range."""
    return vectors.agg(
        count("*").alias("n_rows"),
        count("embedding").alias("n_vectors"),
        F.min(array_size("embedding")).alias("min_dim"),
        F.max(array_size("embedding")).alias("max_dim"),
        count_if(is_valid_vector("embedding", width)).alias("n_usable"),
    )


def vector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the scheme and profile vector tables."""
    dataset = Dataset(spark, data_dir)
    scheme_stats, profile_stats = (
        summarise_vectors(dataset.table(table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("scheme_vectors", "profile_vectors")
    )
    return scheme_stats.unionByName(profile_stats)
