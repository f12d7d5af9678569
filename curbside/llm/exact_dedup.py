"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Two texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps
the text with the most code points, breaking ties by the smallest ``doc_id``.

Only hashes are shuffled to find duplicate candidates. Only those candidates are then grouped by
their bytes, so a hash collision can never merge different texts. Both groupings use map-side
partial aggregation and both joins are salted, so no single task processes an entire group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.joins import broadcast_if_small, with_unique_id, with_group_totals
from curbside.operators.salting import explode_salts, hash_salt, salt_bitmask_agg
from curbside.workspace import materialize

WHITESPACE = " \t\n\v\f\r"

ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def mark_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each row of ``docs``.

    Null, empty and blank texts form one group. Null ids sort last in ties. Exactly one row per
    group is marked ``kept``, even if rows share the same id and text. Texts are compared in full,
    other columns are ignored, and empty input produces an empty result.
    """
    keyed_df = _with_dedup_keys(docs, content_hash).drop("row")
    digest = F.sha2("content", 256)
    hash_stats_df = _aggregate_by_hash(
        keyed_df, F.min("doc_id").alias("doc_id"), F.min(digest).alias("digest")
    )
    unique_df = hash_stats_df.filter("size = 1").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.lit(True).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
    candidates_df = with_unique_id(
        keyed_df.join(
            _get_salted_duplicate_hashes(hash_stats_df), ["hash", "salt"], "left_semi"
        ),
        "number",
    )
    grouped_df = with_group_totals(
        candidates_df,
        "content",
        spread="number",
        group_size=F.count("*"),
        best=F.min(F.struct("rank", "number")),
    )
    marked_df = grouped_df.select(
        "doc_id",
        F.col("best.rank.doc_id").alias("keep_id"),
        "group_size",
        (F.col("number") == F.col("best.number")).alias("kept"),
        digest.alias("text_sha256"),
    )
    return unique_df.unionByName(marked_df)


def drop_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` marks as kept, with all columns unchanged."""
    keyed_df = _with_dedup_keys(docs, content_hash)
    duplicate_hashes_df = _get_salted_duplicate_hashes(_aggregate_by_hash(keyed_df))
    # Both joins read the same three columns, so the texts are shuffled at most once.
    rows_df = keyed_df.select("hash", "salt", "row")
    unique_df = rows_df.join(duplicate_hashes_df, ["hash", "salt"], "left_anti").select(
        "row.*"
    )
    candidates_df = rows_df.join(
        duplicate_hashes_df, ["hash", "salt"], "left_semi"
    ).select("row.*")
    groups = _with_dedup_keys(candidates_df, content_hash).groupBy("hash", "content")
    return unique_df.union(
        groups.agg(F.min_by("row", "rank").alias("row")).select("row.*")
    )


def _with_dedup_keys(docs: DataFrame, content_hash: ContentHash) -> DataFrame:
    """Return each row with its normalized content, hash, salt and rank (lowest rank is kept)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = text
    for char in WHITESPACE:
        content = F.replace(content, F.lit(char))
    content = content.cast("binary")
    rank = F.struct(
        (-F.length(text)).alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
    )
    return docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        content.alias("content"),
        # A non-nullable hash avoids a null filter on the join key, which would recompute the hash.
        F.coalesce(content_hash(content), F.lit(b"")).alias("hash"),
        F.coalesce(hash_salt("doc_id"), F.lit(0)).alias("salt"),
        rank.alias("rank"),
    )


def _aggregate_by_hash(keyed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    base_aggs = F.count("*").alias("size"), salt_bitmask_agg("salt").alias("salts")
    return materialize(keyed_df.groupBy("hash").agg(*base_aggs, *extra_aggs))


def _get_salted_duplicate_hashes(hash_stats_df: DataFrame) -> DataFrame:
    """Return the distinct (hash, salt) pairs for hashes that occur in multiple rows."""
    duplicate_hashes_df = hash_stats_df.filter("size > 1").select(
        "hash", explode_salts("salts").alias("salt")
    )
    return broadcast_if_small(duplicate_hashes_df)


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER ranked AS keep_id, count(*) OVER alike AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, coalesce(length(text), 0) AS n,
           regexp_replace(coalesce(text, ''), '[ \x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW alike AS (PARTITION BY content), ranked AS (alike ORDER BY n DESC, doc_id NULLS LAST)
"""
