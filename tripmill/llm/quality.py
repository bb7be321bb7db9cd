"""Text quality rules: per-document metrics and per-host boilerplate removal.

Boilerplate such as menus, notices and signatures is detected by its document frequency within a
host. Lines are counted by hash, and only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tripmill.functions.columns import quoted
from tripmill.llm.frames import (
    evaluate_once,
    row_key,
    unique_column_name,
    stored,
    sanitize_text,
    with_struct_fields,
)
from tripmill.operators.joins import join_lookup

MIN_WORDS = 50

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_IRREGULAR_WHITESPACE = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"
_NGRAM_SIZE = 3


def add_text_metrics(
    docs: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics for each text, splitting words on spaces, tabs and line breaks.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words covered by a repeated trigram). ``base_failed`` is true if the text
    has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them are repeated.

    All rows are preserved. Metrics are 0 for null and empty texts. Existing columns with the same
    names are overwritten.
    """
    sanitized = sanitize_text(text)
    lines = F.filter(split(sanitized, "\n"), lambda line: line.rlike(_WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(sanitized, lit(_SYMBOL)),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    with_metrics = with_struct_fields(
        docs,
        evaluate_once(regexp_extract_all(sanitized, lit(_WORD), 0), compute_metrics),
    )
    return with_metrics.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    *,
    max_documents: int = 10,
    max_host_percent: int = 5,
    min_documents: int = 3,
    min_words: int = MIN_WORDS,
    min_kept_percent: int = 25,
    text: str = "text",
    host: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove boilerplate lines that occur in too many distinct documents from the same host.

    A line is removed if it occurs in more than ``max_documents`` documents. To cover small hosts,
    it is also removed if it occurs in more than ``max_host_percent`` of the host's documents and in
    at least ``min_documents``.

    Line matching ignores case, spacing and numeric values. Documents are counted by distinct text,
    so duplicate documents and rows don't inflate line frequencies.

    All rows are preserved, with ``clean_text``, ``n_removed_lines``, ``n_removed_words`` and
    ``depleted`` added or overwritten. ``depleted`` is true if a line was removed and fewer than
    ``min_words`` words, or less than ``min_kept_percent`` of the original words, remain.

    Null hosts and ids are treated as ordinary values, and null text as empty. Blank lines are never
    removed.
    """
    sanitized = sanitize_text(text)
    host_hash = xxhash64(quoted(host), quoted(host).isNull())
    key_col = unique_column_name(docs, "row_key")
    line_numbers_col = unique_column_name(docs, "line_numbers")
    join_key = row_key(id_column, host_hash, sanitized)
    hashes = _line_hashes(sanitized, host_hash).alias("lines")
    hashed = stored(docs.select(join_key.alias("key"), host_hash.alias("site"), hashes))
    lines = hashed.select(
        "key", "site", posexplode("lines").alias("number", "line")
    ).dropna()
    distinct_doc_count = count_distinct("key.content")
    doc_frequency = col("documents")
    host_counts = stored(
        hashed.groupBy("site").agg(distinct_doc_count.alias("host_documents"))
    )
    candidate_lines = (
        lines.groupBy("site", "line")
        .agg(distinct_doc_count.alias("documents"))
        .filter((doc_frequency > max_documents) | (doc_frequency >= min_documents))
    )
    frequent_lines = join_lookup(candidate_lines, host_counts, ["site"]).filter(
        (doc_frequency > max_documents)
        | (100 * doc_frequency > max_host_percent * col("host_documents"))
    )
    # Materialize this side so AQE can split a join skewed by heavily duplicated rows.
    removals = stored(
        join_lookup(lines.drop("site"), frequent_lines.select("line"), ["line"], "semi")
        .groupBy(col("key").alias(key_col))
        .agg(collect_set("number").alias(line_numbers_col))
    )
    with_removals = docs.withColumn(key_col, join_key).join(
        removals.hint("merge"), key_col, "left"
    )
    removed_indices = coalesce(col(line_numbers_col), array())

    def remove_lines(all_lines: Column) -> Column:
        def join_lines(indices: Column) -> Column:
            return array_join(
                transform(indices, lambda index: get(all_lines, index)), "\n"
            )

        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), removed_indices
        )
        return struct(
            join_lines(retained_indices).alias("clean_text"),
            size(removed_indices).cast("bigint").alias("n_removed_lines"),
            _word_count(join_lines(removed_indices)).alias("n_removed_words"),
        )

    def has_too_few_words(remaining_count: Column) -> Column:
        original_count = remaining_count + col("n_removed_words")
        return (remaining_count < min_words) | (
            100 * remaining_count < min_kept_percent * original_count
        )

    is_depleted = (col("n_removed_lines") > 0) & evaluate_once(
        _word_count(col("clean_text")), has_too_few_words
    )
    cleaned = with_struct_fields(
        with_removals, evaluate_once(split(sanitized, "\n"), remove_lines)
    ).drop(key_col, line_numbers_col)
    return cleaned.withColumn("depleted", is_depleted)


def apply_quality_rules(
    docs: DataFrame, *, min_words: int = MIN_WORDS, text: str = "text", **line_options
) -> DataFrame:
    """Apply `add_text_metrics` and `remove_frequent_lines`, and add a ``kept`` flag.

    ``kept`` is true if the row is neither ``base_failed`` nor ``depleted``.
    """
    with_metrics = add_text_metrics(docs, min_words=min_words, text=text)
    cleaned = remove_frequent_lines(
        with_metrics, min_words=min_words, text=text, **line_options
    )
    return cleaned.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def _word_count(text: Column) -> Column:
    return regexp_count(text, lit(_WORD)).cast("bigint")


def _line_hashes(text: Column, host_hash: Column) -> Column:
    """Hash each normalized line together with its host. Blank lines map to null."""
    normalized = regexp_replace(
        regexp_replace(lower(text), "[0-9]+", "0"), _IRREGULAR_WHITESPACE, " "
    )
    return transform(
        split(normalized, "\n"),
        lambda line: when(trim(line) != "", xxhash64(host_hash, trim(line))),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""
    num_ngrams = size(words) - (_NGRAM_SIZE - 1)
    fields = [f"word{offset}" for offset in range(_NGRAM_SIZE)]
    shifted = (
        F.slice(words, offset + 1, num_ngrams).alias(name)
        for offset, name in enumerate(fields)
    )
    ngrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), num_ngrams).alias("start"))
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            is_equal = lit(True)
            for name in reversed(fields):
                is_equal &= (
                    get(sorted_ngrams, index)[name]
                    == get(sorted_ngrams, index - 1)[name]
                )
            return is_equal

        def get_word_positions(index: Column) -> Column:
            starts = [get(sorted_ngrams, index - lag)["start"] for lag in (0, 1)]
            return array(
                *(start + offset for start in starts for offset in range(_NGRAM_SIZE))
            )

        duplicate_indices = F.filter(sequence(lit(1), num_ngrams - 1), equals_previous)
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return when(num_ngrams > 1, evaluate_once(ngrams, count_covered_words)).otherwise(0)
