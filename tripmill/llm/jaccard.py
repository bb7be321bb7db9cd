"""Exact Jaccard similarity self-join over word shingles, using prefix trees.

1. Documents with identical shingle sets are deduplicated, with the minimum id as representative.
2. `shingles` sorts every set by one global token order. Sets that overlap too little with the rest
   of the corpus to have any match are pruned.
3. `forest` partitions the remaining sets into bounded-size trees, co-locating near-duplicates, and
   generates candidate tree pairs.
4. `prefix_tree` joins each tree pair. Matches are counted and merged locally, never enumerated.
5. `components` merges the results of these joins into connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from tripmill.errors import ConfigurationError
from tripmill.functions.columns import quoted
from tripmill.llm.forest import connect_sets, join_sets, resolve_roots
from tripmill.llm.frames import (
    salted_left_join,
    unique_column_name,
    stored,
    sanitize_text,
)
from tripmill.llm.shingles import ordered_tokens, compute_shingle_stats


def jaccard_join(
    docs: DataFrame,
    *,
    percent: int = 75,
    width: int = 5,
    count_links: bool = True,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` of each document.

    A document's set holds its distinct shingles of ``width`` words, after lowercasing ASCII letters
    and splitting on spaces, tabs and line breaks. A shorter text is a single shingle. Two documents
    match if their Jaccard similarity is greater than or equal to ``percent`` percent.
    ``component_id`` is the minimum id in the connected component, and ``n_links`` counts matching
    documents, including exact duplicates. Shingles are compared by 64-bit hashes.

    Counting matches compares every pair of distinct near-duplicates, distributed across many tasks.
    With ``count_links=False``, ``n_links`` is omitted and large groups are connected in linear time.

    Ids are integers. Rows are deduplicated by id, keeping the text that sorts last, and rows with a
    null id are dropped. Null or blank texts have no shingles and no matches. Other columns are
    ignored, and empty input produces empty output.
    """
    texts_df = docs.select(
        quoted(id_column).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    result_df = _run_jaccard_join(
        _deduplicate_by_id(texts_df, "id", "text"), percent, width, count_links
    )
    return result_df.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    percent: int = 75,
    width: int = 5,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep the document with the minimum id in each `jaccard_join` component, with all columns.

    Rows are first deduplicated by id, keeping the text that sorts last. Null-id rows are preserved.
    """
    doc_id = quoted(id_column).cast("bigint")
    duplicate_id_column = unique_column_name(docs, "copy")
    unique_docs_df = _deduplicate_by_id(docs, id_column, text)
    texts_df = unique_docs_df.select(
        doc_id.alias("id"), sanitize_text(text).alias("text")
    )
    components_df = _run_jaccard_join(texts_df, percent, width, count_links=False)
    duplicates_df = components_df.filter("id != component_id").select(
        col("id").alias(duplicate_id_column)
    )
    deduplicated_df = unique_docs_df.join(
        duplicates_df.hint("merge"), doc_id == col(duplicate_id_column), "anti"
    )
    return deduplicated_df.union(docs.filter(doc_id.isNull()))


def _deduplicate_by_id(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Return one row per non-null id. Texts are shuffled only if there are duplicate ids."""
    non_null_df = docs.filter(quoted(id_column).isNotNull())
    grouped_by_id = non_null_df.groupBy(quoted(id_column).alias("id"))
    if grouped_by_id.agg(count("*").alias("rows")).filter("rows > 1").count() == 0:
        return non_null_df
    return grouped_by_id.agg(
        max_by(struct("*"), sanitize_text(text)).alias("row")
    ).select("row.*")


def _run_jaccard_join(
    texts_df: DataFrame, percent: int, width: int, count_links: bool
) -> DataFrame:
    if percent not in range(1, 101) or width < 1:
        raise ConfigurationError(
            "percent must be a whole number from 1 to 100, and width positive"
        )
    shingle_stats = compute_shingle_stats(texts_df, width)
    distinct_sets_df = stored(
        shingle_stats.sets.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.min("size").alias("size"),
            count("*").alias("copies"),
        )
    )
    token_sets_df = ordered_tokens(texts_df, shingle_stats, width).join(
        distinct_sets_df.drop("digest").hint("merge"), "id"
    )
    candidates_df = stored(
        token_sets_df.filter(100 * col("remaining")[0] >= percent * col("size"))
    )
    matches_df = (join_sets if count_links else connect_sets)(candidates_df, percent)

    match_counts_df = matches_df.groupBy("id").agg(F.sum("partners").alias("partners"))
    set_results_df = (
        distinct_sets_df.join(resolve_roots(matches_df).hint("merge"), "id", "left")
        .join(match_counts_df.hint("merge"), "id", "left")
        .selectExpr(
            "digest",
            "coalesce(root, id) AS root",
            "copies - 1 + coalesce(partners, 0) AS links",
        )
    )
    result_df = salted_left_join(
        shingle_stats.sets, set_results_df, "digest", spread_by="id"
    ).selectExpr(
        "id",
        "size AS n_shingles",
        "coalesce(root, id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )
    return result_df if count_links else result_df.drop("n_links")
