"""Five-stage pipeline that converts raw documents into training tokens.

Each stage consumes the output of the previous one. All but the last return the ``documents``
schema and drop any extra columns. Every stage accepts nulls in any column, duplicate rows and
empty input; see the operators in `tripmill.llm` for how these are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tripmill.llm.bpe import encode_texts
from tripmill.llm.frames import stored, with_file_order_index
from tripmill.llm.jaccard import drop_near_duplicates
from tripmill.llm.language import identify_languages, train_language_model
from tripmill.llm.mixing import mix_sources, compute_temperature_weights
from tripmill.llm.queries import BYTE_RANKS_FILE, DOCUMENTS, read_documents
from tripmill.llm.secret_scan import redact_secrets
from tripmill.llm.vocabularies import read_ranks, vocabulary_path

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose top language outscores all others combined, and set ``lang`` to it.

    The model is trained on the input's existing labels. Texts with no letters are dropped, and
    the result is empty if no document is labelled.
    """
    scored_df = identify_languages(docs.select(*DOCUMENTS), train_language_model(docs))
    confident_df = scored_df.filter(col("score") > MIN_LANGUAGE_SCORE)
    return confident_df.withColumn("lang", col("lang_pred")).select(*DOCUMENTS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENTS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_secrets(docs.select(*DOCUMENTS))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and interleave sources using temperature weights, preserving the total row count.

    Sources above their target share are downsampled; those below it are upsampled by repetition.
    """
    return mix_sources(
        docs.select(*DOCUMENTS), compute_temperature_weights(docs)
    ).select(*DOCUMENTS)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each sampled document's text with its ``token_ids`` and token count.

    Encoding shuffles the rows, so ``position`` records the mixture order to use for training.
    """
    indexed_df = with_file_order_index(docs.select(*DOCUMENTS), "position")
    encoded_df = encode_texts(indexed_df, read_ranks(vocabulary_path(BYTE_RANKS_FILE)))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", balance_sources),
    ("bpe_encoding", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
