"""Detect each file's declared licence, falling back to that of the nearest licence file.

Passages are matched against licence templates by the cosine similarity of their TF-IDF vectors,
stored sparsely as (term, weight) rows. Licences from licence files are then propagated down the
directory tree. Only DataFrame operations are used; no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    exists,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from cartledger.llm.documents import literal_table, text_or_empty
from cartledger.llm.license_templates import standard_templates
from cartledger.llm.tasks import stored
from cartledger.operators.joins import lookup, prevent_broadcast

MIN_SIMILARITY = 0.75
# Assigned to licence files that match no template.
UNRECOGNIZED = "NOASSERTION"

TERM_PATTERN = r"[\p{L}\p{N}]++(?:\.\d++)?"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?\z"
)
COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;)[^\n]*+\n?)++"
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?]) ++(?=\p{Lu})"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Resolve the declared or inherited licence of each file.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``declared_in`` and ``inherited`` for
    each input row.

    ``files`` holds documents with a ``path``, and ``templates`` holds (licence, text) pairs. Every
    sentence, paragraph and comment block is a candidate header, regardless of position, as is the
    full text of a licence file. Among candidates that reach ``min_similarity``, the highest score
    (similarity times the passage's TF-IDF norm) wins; ties go to the smallest licence id.

    Files that declare no licence, including null and empty ones, inherit from the nearest ancestor
    directory with a licence file, even an unrecognised one. Multiple licence files in a directory
    are ranked by highest similarity, then smallest path. If there is no such directory, or the path
    is null, the licence is null.
    """
    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
    files = files.select(
        "doc_id", "path", text_or_empty(), is_license_file.alias("is_license_file")
    )
    files = files.withColumn("content", struct(unhex(md5("text")), "is_license_file"))
    declared = _detect_declared_licenses(
        files, templates or standard_templates(), min_similarity
    )

    unrecognized = when(col("is_license_file"), UNRECOGNIZED)
    file_licenses = lookup(files.drop("text"), declared, "content", "left").withColumns(
        {
            "license": coalesce("license", unrecognized),
            "folder": _parent_dirs(col("path")),
        }
    )
    return _inherit_licenses(stored(file_licenses.drop("content"), "declared-licenses"))


def _detect_declared_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and ``similarity`` for each distinct ``content`` with a match."""
    file_terms = files.select(explode(array_distinct(_tokenize("text"))).alias("term"))
    doc_freqs = stored(
        file_terms.groupBy("term").agg(count("*").alias("files")), "frequencies"
    )
    idf = log((1 + files.count()) / (1 + coalesce("files", lit(0)))) + 1

    def compute_tfidf(texts: DataFrame, *keys: str) -> DataFrame:
        terms = texts.select(*keys, explode(_tokenize("text")).alias("term"))
        term_counts = terms.groupBy(*keys, "term").count()
        weighted = lookup(prevent_broadcast(term_counts), doc_freqs, "term", "left")
        weighted = weighted.withColumn("weight", (1 + log("count")) * idf)
        norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy(*keys)))
        return weighted.withColumn("norm", norm).withColumn(
            "weight", expr("weight / norm")
        )

    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    template_df = literal_table(
        files.sparkSession, rows, ("template", "license", "text")
    )
    # Only one row per template term, so this is safe to broadcast and collect.
    template_df = stored(compute_tfidf(template_df, "template", "license"), "templates")
    passages = stored(
        _extract_passages(files, _select_prefilter_terms(template_df, min_similarity)),
        "passages",
    )

    postings = template_df.select(
        "term", "template", "license", col("weight").alias("known_weight")
    )
    cosine = F.round(F.sum(col("weight") * col("known_weight")), 9)
    matches = (
        compute_tfidf(passages.select("passage", "text").distinct(), "passage")
        .join(broadcast(postings), "term")
        .groupBy("passage", "template", "license")
        .agg(cosine.alias("similarity"), F.max("norm").alias("norm"))
        .filter(col("similarity") >= min_similarity)
    )
    match_score = F.round(col("similarity") * col("norm"), 6)
    match = struct((-match_score).alias("rank"), "license", "similarity")
    by_passage = matches.groupBy("passage").agg(F.min(match).alias("match"))
    by_content = lookup(passages.drop("text"), by_passage, "passage").groupBy("content")
    best_matches = by_content.agg(F.min("match").alias("match"))
    return best_matches.select("content", "match.license", "match.similarity")


def _select_prefilter_terms(templates: DataFrame, min_similarity: float) -> list[str]:
    """Return prefilter terms: a passage must contain at least one to match any template.

    A template's most frequent terms are excluded while their cumulative norm in its unit vector is
    below ``min_similarity``. By Cauchy-Schwarz, those terms alone cannot reach the threshold.
    """
    frequency_window = Window.partitionBy("template").orderBy(
        desc_nulls_last("files"), "term"
    )
    cumulative_norm = sqrt(F.sum(col("weight") ** 2).over(frequency_window))
    prefilter_terms = templates.withColumn("length", cumulative_norm).filter(
        F.round("length", 9) >= min_similarity
    )
    return sorted({row.term for row in prefilter_terms.select("term").collect()})


def _extract_passages(files: DataFrame, prefilter_terms: list[str]) -> DataFrame:
    has_prefilter_term = exists(
        _tokenize("text"), lambda term: term.isin(prefilter_terms)
    )
    segments = concat(
        split("text", SENTENCE_BREAK_PATTERN),
        split("text", PARAGRAPH_BREAK_PATTERN),
        regexp_extract_all("text", lit(COMMENT_BLOCK_PATTERN), 0),
        when(col("is_license_file"), array("text")).otherwise(array()),
    )
    passages = files.filter(has_prefilter_term).select(
        "content", explode(array_distinct(segments)).alias("text")
    )
    return passages.filter(has_prefilter_term).withColumn("passage", unhex(md5("text")))


def _inherit_licenses(file_licenses: DataFrame) -> DataFrame:
    """Fill in missing licences from the nearest ancestor directory with a licence file."""
    license_info = struct("license", "similarity", col("path").alias("declared_in"))
    rank = struct(-coalesce("similarity", lit(0)), "path", "license")
    dir_licenses = (
        file_licenses.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(min_by(license_info, rank).alias("grant"))
    )
    depths = sequence(lit(0), size("folder"))
    ancestor = explode(transform(depths, lambda depth: F.slice("folder", 1, depth)))
    dirs = file_licenses.select("folder").filter(isnotnull("folder")).distinct()
    nearest_licenses = (
        lookup(
            prevent_broadcast(dirs.withColumn("ancestor", ancestor)),
            dir_licenses,
            "ancestor",
        )
        .groupBy("folder")
        .agg(max_by("grant", size("ancestor")).alias("from_above"))
    )
    is_declared = isnotnull("license")
    resolved = lookup(file_licenses, nearest_licenses, "folder", "left").select(
        "doc_id",
        "path",
        when(is_declared, license_info).otherwise(col("from_above")).alias("grant"),
        (~is_declared & isnotnull("from_above")).alias("inherited"),
    )
    return resolved.select("doc_id", "path", "grant.*", "inherited")


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(TERM_PATTERN), 0)


def _parent_dirs(path: Column) -> Column:
    """Return the directory components of a file path, starting at the root."""
    parts = split(path, "/")
    return F.filter(
        F.slice(parts, 1, size(parts) - 1), lambda part: ~part.isin("", ".")
    )
