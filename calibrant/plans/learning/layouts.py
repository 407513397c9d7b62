"""Cluster certificate layouts into families and report extraction quality for each."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibrant.functions.replies import OK
from calibrant.operators.components import connected_components
from calibrant.operators.joins import lookup_join, filter_pending
from calibrant.operators.shaping import alias_columns
from calibrant.operators.spreading import repartition_small_input
from calibrant.plans.models.accuracy import LABELLED_FIELDS
from calibrant.plans.models.certificates import is_incomplete
from calibrant.storage import materialize

# A caption is a sequence of words without digits that starts a line or grid cell and ends at a colon or pipe.
# A caption at the end of a line is detached from its value, so the newline is captured to distinguish it.
CAPTION_PATTERN = r"(?:\A|(?<=[\n|])) *+(\p{L}[^\n:|0-9]*+(?:\||:\n?))"
NO_CAPTIONS = "(no captions)"
# Minimum Jaccard similarity for a layout to count as a variant of a more frequent one.
SIMILARITY_THRESHOLD = 0.4


def _caption_bigrams(captions: Column) -> Column:
    """Pair each caption with the preceding caption."""
    prev_captions = F.array_prepend(captions, "")
    return F.slice(
        F.arrays_zip(prev_captions.alias("before"), captions.alias("caption")),
        1,
        F.size(captions),
    )


def build_layout_signature(captions: Column) -> Column:
    """Return the captions in reading order, deduplicated by bigram to drop repeats such as those on later pages."""
    layout = F.array_distinct(_caption_bigrams(captions))["caption"]
    return F.when(F.size(captions) > 0, layout).otherwise(F.lit([NO_CAPTIONS]))


def assign_families(
    layouts: DataFrame, min_similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Assign each distinct layout a ``family_id`` shared by variants of the same template, even a rare one.

    A layout's terms are its captions and caption bigrams. Each term hash defines a bucket, and a layout
    is first compared with the most frequent layout in each of its buckets. If none meets the threshold,
    it is compared with every more frequent layout that could meet it. Each layout is linked only to its
    best match, so an outlier that mixes two templates cannot merge their families.
    """
    bigrams = F.transform(
        _caption_bigrams(F.col("layout")),
        lambda pair: F.concat_ws(">", pair["before"], pair["caption"]),
    )
    term_hashes = F.transform(
        F.array_union("layout", bigrams), lambda term: F.xxhash64(term)
    )
    nodes = layouts.withColumns({"node": F.xxhash64("layout"), "terms": term_hashes})
    postings = nodes.select("node", "documents", F.explode("terms").alias("bucket"))
    frequency_key = F.struct("documents", "node")
    buckets = postings.groupBy("bucket").agg(
        F.max_by("node", frequency_key).alias("leader"), F.count("*").alias("size")
    )
    postings_with_leader = materialize(lookup_join(postings, buckets, "bucket"))
    edges = materialize(
        _find_nearest_leader(postings_with_leader, nodes, min_similarity)
    )

    # Prefix filtering: any match that meets the threshold must share at least one of the layout's rarest terms.
    node_window = Window.partitionBy("node")
    term_rank = F.row_number().over(node_window.orderBy("size", "bucket"))
    num_terms = F.count("*").over(node_window)
    unmatched = filter_pending(postings_with_leader, edges, "node").withColumn(
        "share_left", (num_terms - term_rank + 1) / num_terms
    )
    probes = unmatched.filter(F.col("share_left") >= min_similarity).drop("leader")
    members = postings.select(
        "bucket", F.col("node").alias("leader"), frequency_key.alias("commonness")
    )
    fallback_edges = _find_nearest_leader(
        probes.join(members, "bucket").filter(F.col("commonness") > frequency_key),
        nodes,
        min_similarity,
    )
    clustered = lookup_join(
        nodes, connected_components(edges.union(fallback_edges)), "node"
    )
    return clustered.select(
        *layouts.columns, F.coalesce("component", "node").alias("family_id")
    )


def _find_nearest_leader(
    pairs: DataFrame, nodes: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the most similar ``leader`` for each ``node``, ignoring pairs below the Jaccard similarity threshold."""
    candidates = pairs.select("node", "leader").filter("node != leader").distinct()
    for join_key in ("node", "leader"):
        candidates = lookup_join(
            candidates,
            nodes.select("node", "terms").toDF(join_key, f"{join_key}_terms"),
            join_key,
        )

    intersection_size, union_size = (
        F.size(set_op("node_terms", "leader_terms"))
        for set_op in (F.array_intersect, F.array_union)
    )
    matches = candidates.filter(intersection_size / union_size >= min_similarity)
    return matches.groupBy("node").agg(
        F.max_by("leader", F.struct(intersection_size / union_size, "leader")).alias(
            "leader"
        )
    )


def cluster_layouts(
    texts: DataFrame,
    parsed: DataFrame,
    labels: DataFrame,
    min_similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return one row per family, named after its most frequent layout, with a rate for each failure type.

    Texts are reduced to layout signatures before the aggregation shuffle, and only distinct layouts are clustered.
    """
    documents = (
        repartition_small_input(texts)
        .withColumn(
            "captions", F.regexp_extract_all("raw_text", F.lit(CAPTION_PATTERN), 1)
        )
        .select(
            "pdf_filename",
            F.struct(
                "file_date", build_layout_signature(F.col("captions")).alias("layout")
            ).alias("text"),
        )
        .groupBy("pdf_filename")
        .agg(F.max("text")["layout"].alias("layout"))
    )
    responses = materialize(parsed)
    is_accepted = F.col("ai_status") == OK
    has_error = ~is_accepted | F.greatest(
        *(field.is_missed() for field in LABELLED_FIELDS.values())
    )
    labelled = lookup_join(labels, responses, "pdf_filename", "inner")
    error_flags = labelled.groupBy("pdf_filename").agg(
        F.bool_or(has_error).alias("is_wrong")
    )
    count_aggs = {
        "documents": F.count("*"),
        "replies": F.count("ai_status"),
        "rejected": F.count_if(~is_accepted),
        "incomplete": F.count_if(is_accepted & is_incomplete()),
        "labelled": F.count("is_wrong"),
        "wrong": F.count_if("is_wrong"),
    }
    layouts = materialize(
        documents.join(responses, "pdf_filename", "left")
        .join(error_flags, "pdf_filename", "left")
        .groupBy("layout")
        .agg(*alias_columns(count_aggs), F.min("pdf_filename").alias("example_file"))
    )
    frequency_key = F.struct("documents", "layout")
    return (
        assign_families(layouts, min_similarity)
        .groupBy("family_id")
        .agg(
            F.translate(
                F.array_join(F.max(frequency_key)["layout"], " "), "\n", "¶"
            ).alias("family"),
            F.max_by("example_file", frequency_key).alias("example_file"),
            F.count("*").alias("layouts"),
            *(F.sum(name).alias(name) for name in ("documents", "replies", "labelled")),
            F.try_divide(F.sum("rejected"), F.sum("replies")).alias("rejected_rate"),
            F.try_divide(F.sum("incomplete"), F.sum("replies")).alias(
                "incomplete_rate"
            ),
            F.try_divide(F.sum("wrong"), F.sum("labelled")).alias("label_error_rate"),
        )
        .drop("family_id")
    )
