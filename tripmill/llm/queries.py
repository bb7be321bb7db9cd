"""Report queries that apply each corpus operator to a full table in a data directory.

The directory contains ``documents.parquet`` and ``pages.parquet``. Queries that can be expressed in
SQL are followed by a DuckDB reference query, and the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tripmill.llm.bpe import decode_tokens, encode_texts
from tripmill.llm.extraction import extract_main_text
from tripmill.llm.jaccard import jaccard_join
from tripmill.llm.language import identify_languages, train_language_model
from tripmill.llm.mixing import schedule_sources, compute_temperature_weights
from tripmill.llm.quality import apply_quality_rules
from tripmill.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tripmill.llm.token_counts import count_tokens
from tripmill.llm.urls import ALLOW, BLOCK, build_rule_index, filter_urls
from tripmill.llm.vocabularies import read_ranks, read_word_pieces, vocabulary_path
from tripmill.schemas import to_ddl
from tripmill.sources.workspace import create_small_df

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGES = {"page_id": "bigint", "url": "string", "html": "string"}

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_PIECES_FILE = "piece_bpe_32k.model"

URL_RULES = (
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, ignoring columns outside the `DOCUMENTS` schema."""
    return spark.read.schema(to_ddl(DOCUMENTS)).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web pages table, ignoring columns outside the `PAGES` schema."""
    return spark.read.schema(to_ddl(PAGES)).parquet(f"{data_dir}/pages.parquet")


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's positions in a corpus-sized mixture that rebalances the sources."""
    docs = read_documents(spark, data_dir).select("doc_id", "source")
    return schedule_sources(docs, compute_temperature_weights(docs))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    pieces = read_word_pieces(vocabulary_path(WORD_PIECES_FILE))
    counts_df = count_tokens(read_documents(spark, data_dir), pieces)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, verdict and text without per-source boilerplate."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "clean_text",
    )


DOCUMENT_QUALITY_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, [word, lead(word, 1) OVER ahead, lead(word, 2) OVER ahead] AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+')
            AS form
    FROM (
        SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line,
            generate_subscripts(string_split(body, chr(10)), 1) AS place
        FROM docs
    )
), cleaned AS (
    SELECT doc_id,
        count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0)
            AS n_dup_lines,
        count(*) FILTER (frequent) AS n_removed_lines,
        coalesce(sum(line_words) FILTER (frequent), 0)::BIGINT AS n_removed_words,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT frequent), '') AS clean_text
    FROM (
        SELECT *, count(DISTINCT content) OVER (PARTITION BY source, form) AS holders,
            count(DISTINCT content) OVER (PARTITION BY source) AS host_documents,
            line_words > 0 AND (holders > 10 OR holders >= 3 AND 100 * holders > 5 * host_documents)
                AS frequent
        FROM lines
    )
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM docs LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= greatest(50, n_words / 4) AS kept,
    n_removed_lines, n_removed_words, clean_text
FROM measured JOIN cleaned USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and link count."""
    return jaccard_join(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded bytes."""
    ranks = read_ranks(vocabulary_path(BYTE_RANKS_FILE))
    encoded_df = encode_texts(
        read_documents(spark, data_dir).select("doc_id", "text"), ranks
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return decode_tokens(encoded_df, ranks).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_pages(spark, data_dir))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`. URLs that match no rule are allowed."""
    rules = create_small_df(
        spark, URL_RULES, {"host": "string", "path": "string", "verdict": "string"}
    )
    verdicts_df = filter_urls(
        read_pages(spark, data_dir).drop("html"), build_rule_index(rules)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(verdict, domain, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || start) DESC) = 1
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of pattern findings, plus the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
