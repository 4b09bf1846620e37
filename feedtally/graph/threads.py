"""Reconstruct conversation threads from each reply's parent reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.operators.feed import REPLY_SCHEMA, post_uri, parse_create_events
from feedtally.operators.joins import skew_join
from feedtally.operators.payloads import prefilter_by_string
from feedtally.sources.scratch import Scratch, materialize
from feedtally.vocabulary import COLLECTIONS, POST


def extract_reply_parents(frames: DataFrame) -> DataFrame:
    """Return each `post_uri` in the feed and its `parent`, using the minimum if frames conflict."""
    posts = parse_create_events(
        prefilter_by_string(frames, COLLECTIONS[POST]), REPLY_SCHEMA
    )
    return (
        posts.where(post_uri().isNotNull())
        .groupBy(post_uri().alias("post_uri"))
        .agg(F.min("record.reply.parent.uri").alias("parent"))
    )


def threads(parents: DataFrame) -> DataFrame:
    """Compute each post's `root_uri`, `depth` and `thread_posts`.

    All three are null if the post's parent chain contains a cycle. A chain ends at a post with no
    parent or at a URI that matches no known post. Each iteration of pointer jumping replaces a
    post's ancestor with that ancestor's ancestor, so a depth of n takes log2(n) iterations. Posts
    whose root is resolved are not rewritten.
    """
    with Scratch(parents.sparkSession) as scratch:
        resolved, cyclic = _resolve_thread_roots(scratch, parents)
        resolved = resolved.select(
            "post_uri", F.col("ancestor").alias("root_uri"), F.col("depth").cast("int")
        )
        thread_sizes = resolved.groupBy("root_uri").agg(
            F.count("*").alias("thread_posts")
        )
        with_sizes = skew_join(resolved, thread_sizes, ["root_uri"]).select(
            *resolved.columns, "thread_posts"
        )
        return materialize(
            with_sizes.unionByName(cyclic.select("post_uri"), allowMissingColumns=True)
        )


def _resolve_thread_roots(
    scratch: Scratch, parents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the posts with `ancestor` resolved to their root, and those that lead into a cycle."""
    current = scratch.table(
        parents.select(
            "post_uri",
            F.coalesce("parent", "post_uri").alias("ancestor"),
            F.col("parent").isNotNull().cast("bigint").alias("depth"),
            F.col("parent").isNull().alias("at_root"),
        )
    )
    resolved = current.where("at_root")
    unresolved = current.where("NOT at_root")
    unresolved_count = unresolved.count()
    while unresolved_count:
        current = scratch.table(
            _pointer_jump(unresolved, unresolved_count, resolved.union(unresolved))
        )
        resolved = resolved.union(current.where("at_root"))
        unresolved = current.where("NOT at_root")
        # Each iteration resolves the shallowest post, unless all remaining posts lead into cycles.
        prev_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count == prev_count:
            break
    return resolved, unresolved


def _pointer_jump(
    unresolved: DataFrame, row_count: int, all_posts: DataFrame
) -> DataFrame:
    ancestors = all_posts.toDF(
        "ancestor", "next_ancestor", "next_depth", "next_at_root"
    )
    return skew_join(unresolved, ancestors, ["ancestor"], "left", row_count).select(
        "post_uri",
        F.coalesce("next_ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + F.zeroifnull("next_depth")).alias("depth"),
        F.coalesce("next_at_root", F.lit(True)).alias("at_root"),
    )
