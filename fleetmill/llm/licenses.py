"""Detect the licence of every file in a collection of source trees using only native Spark expressions.

A file's *notices* are the comments, lines, paragraphs and runs of lines, anywhere in the text, that overlap enough
with the templates to be possible matches. The full text of a licence file also counts as one notice. Each distinct
notice is converted to a sparse TF-IDF vector of unigrams and bigrams, then joined to the templates on term to compute
cosine similarities. A file with no matching notice inherits from the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from fleetmill.llm.license_notices import (
    NoticeFinder,
    build_bigrams,
    tokenize_license_text,
)
from fleetmill.llm.support.columns import sanitize_text
from fleetmill.operators.joins import join_dimension
from fleetmill.workspace import scratch_tables, materialize_to_parquet

# SPDX value for a licence that is present but could not be identified.
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[sc]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
)


def scan_licenses(
    files: DataFrame, templates: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return the applicable ``license`` for each row of ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    ``templates`` has ``license`` and ``text`` columns. ``similarity`` is the cosine similarity of the selected notice
    and must be at least ``threshold``. ``origin`` is ``header``, ``license_file`` or ``inherited``, and
    ``origin_path`` is the file containing the notice. All four output columns are null when no licence applies.

    For a licence file, a whole-file match takes precedence over passage matches. Otherwise, when several notices in
    a file or directory match, the one with the largest dot product with its template is selected, with ties going to
    the licence name that sorts last. An unmatched licence file is ``NOASSERTION`` and overrides those in ancestor
    directories.

    Null text is treated as empty, a null ``repo`` is treated as a regular repository, and a file without a path
    inherits nothing. Duplicate rows and null ids are preserved.
    """
    with scratch_tables(files.sparkSession) as materialize:
        postings, idf_weights, unknown_idf = _build_template_index(
            templates, materialize
        )
        finder = NoticeFinder(dict(idf_weights.collect()), unknown_idf, threshold)
        parsed_files = materialize(_described(files, finder))
        notices = parsed_files.select("row_id", inline("notices")).withColumn(
            "notice", md5("text")
        )
        vectors = materialize(
            _compute_tfidf_vectors(
                notices.select("notice", "text").distinct(), idf_weights, unknown_idf
            )
        )
        matches = materialize(_find_best_templates(vectors, postings, threshold))
        matched_notices = join_dimension(
            notices.drop("text"), matches, ["notice"], "inner", spread_by="row_id"
        )
        file_matches = matched_notices.groupBy("row_id").agg(
            F.max(struct("is_whole", "match"))["match"].alias("match")
        )

        unrecognized = _match_struct(
            lit(0.0), lit(UNRECOGNIZED), lit(None).cast("double")
        )
        match = coalesce("match", when(col("is_license_file"), unrecognized)).withField(
            "path", col("path")
        )
        classified_files = materialize(
            parsed_files.drop("notices")
            .join(file_matches, "row_id", "left")
            .withColumn("match", match)
        )
        resolved_files = join_dimension(
            classified_files,
            materialize(_resolve_inherited_licenses(classified_files, materialize)),
            ["repo", "directory"],
            spread_by="row_id",
        )

        effective_match = coalesce("match", "inherited")
        origin = when(col("is_license_file"), "license_file").when(
            col("match").isNotNull(), "header"
        )
        return materialize_to_parquet(
            resolved_files.select(
                "doc_id",
                "repo",
                "path",
                effective_match["license"].alias("license"),
                effective_match["similarity"].alias("similarity"),
                origin.when(effective_match.isNotNull(), "inherited").alias("origin"),
                effective_match["path"].alias("origin_path"),
            )
        )


def _described(files: DataFrame, finder: NoticeFinder) -> DataFrame:
    """Replace each file's text with its candidate ``notices`` and add ``directory`` as an array of path segments."""
    path_segments = F.filter(
        split("path", r"[/\\]"), lambda segment: ~segment.isin("", ".")
    )
    normalized = files.select(
        "doc_id",
        "repo",
        "path",
        lower(sanitize_text()).alias("text"),
        path_segments.alias("names"),
    )
    is_license_file = coalesce(
        try_element_at("names", lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )

    def build_notice(text: Column, is_whole: bool) -> Column:
        return struct(text.alias("text"), lit(is_whole).alias("is_whole"))

    passage_notices = transform(
        finder.notices(col("text")), lambda passage: build_notice(passage, False)
    )
    whole_file_notice = when(
        is_license_file, array(build_notice(col("text"), True))
    ).otherwise(array())
    return normalized.select(
        monotonically_increasing_id().alias("row_id"),
        "doc_id",
        "repo",
        "path",
        when(size("names") > 0, F.slice("names", 1, size("names") - 1)).alias(
            "directory"
        ),
        is_license_file.alias("is_license_file"),
        concat(passage_notices, whole_file_notice).alias("notices"),
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear (log-scaled) frequency of each ``term`` in each lower-cased ``text``."""
    tokenized = texts.select(*keys, tokenize_license_text(col("text")).alias("words"))
    terms = tokenized.select(
        *keys, explode(concat("words", build_bigrams(col("words")))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("frequency"))


def _build_template_index(
    templates: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame, float]:
    """Return the templates' TF-IDF postings, the IDF (``rarity``) of each term, and the IDF for unknown terms.

    IDF is computed over the templates only, so a file's result does not depend on the other files. A term that is
    in no template gets the maximum IDF, which lowers the similarity.
    """
    templates = (
        templates.select("license", lower("text").alias("text")).dropna().distinct()
    )
    templates = materialize(templates.withColumn("template", md5("text")))
    template_count = templates.count()

    template_terms = _term_frequencies(templates, "license", "template")
    idf_weights = materialize(
        template_terms.groupBy("term").agg(
            (1 + log((1 + template_count) / (1 + count("*")))).alias("rarity")
        )
    )
    weight = col("frequency") * col("rarity")
    weighted_terms = template_terms.join(idf_weights, "term").select(
        "term", "license", "template", weight.alias("known_weight")
    )
    norms = weighted_terms.groupBy("license", "template").agg(
        sqrt(F.sum(col("known_weight") ** 2)).alias("known_norm")
    )
    return (
        materialize(weighted_terms.join(norms, ["license", "template"])),
        idf_weights,
        1 + math.log((1 + template_count) / 2),
    )


def _compute_tfidf_vectors(
    notices: DataFrame, idf_weights: DataFrame, unknown_idf: float
) -> DataFrame:
    """Compute the TF-IDF ``weight`` of each ``term`` in each notice."""
    terms = join_dimension(
        _term_frequencies(notices, "notice"), idf_weights, ["term"], spread_by="notice"
    )
    weight = col("frequency") * coalesce("rarity", lit(unknown_idf))
    return terms.select("notice", "term", weight.alias("weight"))


def _find_best_templates(
    vectors: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Return the most similar template for each notice, dropping matches below ``threshold``."""
    dot_products = (
        join_dimension(vectors, postings, ["term"], "inner", spread_by="notice")
        .groupBy("notice", "license", "template", "known_norm")
        .agg(F.sum(col("weight") * col("known_weight")).alias("product"))
        .join(
            vectors.groupBy("notice").agg(
                sqrt(F.sum(col("weight") ** 2)).alias("norm")
            ),
            "notice",
        )
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    cosine = F.round(col("product") / col("norm") / col("known_norm"), 9)
    sort_key = struct(
        cosine,
        _match_struct(F.round("product", 6), col("license"), cosine).alias("match"),
    )
    return (
        dot_products.where(cosine >= threshold)
        .groupBy("notice")
        .agg(F.max(sort_key)["match"].alias("match"))
    )


def _match_struct(
    dot_product: Column, license_name: Column, similarity: Column
) -> Column:
    return struct(
        dot_product.alias("evidence"),
        license_name.alias("license"),
        similarity.alias("similarity"),
    )


def _resolve_inherited_licenses(
    classified_files: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the nearest licence file's match for each directory, using a single join on all its ancestor paths."""
    license_files = classified_files.where("is_license_file").withColumnRenamed(
        "directory", "ancestor"
    )
    directory_licenses = materialize(
        license_files.groupBy("repo", "ancestor").agg(F.max("match").alias("match"))
    )
    directories = (
        classified_files.select("repo", "directory")
        .where("directory is not null")
        .distinct()
    )
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), size("directory")))
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    ancestor_matches = join_dimension(
        ancestors,
        directory_licenses,
        ["repo", "ancestor"],
        "inner",
        spread_by="directory",
    )
    return ancestor_matches.groupBy("repo", "directory").agg(
        max_by("match", "depth").alias("inherited")
    )
