"""Performance metrics and topic clustering for video tags."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.functions.numbers import sum_aggregates
from reachmart.functions.text import split_tags
from reachmart.operators.graphs import connected_components
from reachmart.operators.joins import lookup
from reachmart.operators.overlap import find_overlap_edges
from reachmart.scratch import materialize

# Minimum co-occurrence count and Jaccard similarity required for an edge between two tags.
MIN_SHARED_VIDEOS = 2
MIN_SHARE = Fraction(1, 4)


def tag_performance(videos: DataFrame, video_days: DataFrame) -> DataFrame:
    """Aggregate metrics per tag. Daily rows are summed per video, then attributed in full to each of its tags."""
    measures = ["views", "engagements_total"]
    sum_exprs = sum_aggregates(*measures)
    video_totals = videos.join(
        video_days.groupBy("video_id").agg(*sum_exprs), "video_id", "left"
    ).fillna(0, measures)
    video_tags = video_totals.withColumn("tag", F.explode(split_tags("tags")))
    return video_tags.groupBy("tag").agg(
        F.count("*").alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
        *sum_exprs,
        F.try_divide(F.sum("engagements_total"), F.sum("views")).alias(
            "engagement_rate"
        ),
        F.min_by("video_id", F.struct(-F.col("views"), "video_id")).alias(
            "top_video_id"
        ),
    )


def group_tags_by_topic(videos: DataFrame) -> DataFrame:
    """Group tags into topics: connected components of the co-occurrence graph, each named after its first tag."""
    video_tags = materialize(
        videos.select(F.explode(split_tags("tags")).alias("tag"), "video_id"), "tags"
    )
    edges = find_overlap_edges(
        video_tags.toDF("item", "basket"), MIN_SHARED_VIDEOS, MIN_SHARE
    )
    components = connected_components(edges).select(
        F.col("node").alias("tag"), F.col("component").alias("topic")
    )
    tag_topics = (
        video_tags.groupBy("tag")
        .agg(F.count("*").alias("videos"))
        .join(components, "tag", "left")
    )
    tag_topics = materialize(
        tag_topics.withColumn("topic", F.coalesce("topic", "tag")), "topics"
    )
    tag_counts = tag_topics.groupBy("topic").agg(F.count("*").alias("topic_tags"))
    video_counts = (
        lookup(video_tags, tag_topics, ["tag"])
        .groupBy("topic")
        .agg(F.count_distinct("video_id").alias("topic_videos"))
    )
    return lookup(tag_topics, tag_counts.join(video_counts, "topic"), ["topic"])
