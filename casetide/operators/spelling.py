"""Fuzzy name matching by edit distance, using equi-joins to avoid an all-pairs comparison.

Both operators return exact results and expect DataFrames of distinct strings in a ``form`` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.operators.groups import look_up, spread

# Names up to this length are indexed by deletion variants, whose number grows quadratically with length.
# Longer names are indexed by segments, which are then long enough to be selective.
_SHORT_TEXT_LENGTH = 32


def find_fuzzy_matches(
    names: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return all (``form``, ``candidate``) pairs within ``max_edits`` edits, with their Levenshtein ``distance``.

    Matching strings become equal after at most ``max_edits`` deletions from each. Also, if one is split
    into ``max_edits + 1`` segments, at least one segment appears unchanged in the other, shifted by at
    most ``max_edits`` positions.
    """
    length = F.length("form")
    names = spread(names)
    candidates = spread(candidates)
    index = _deletion_signatures(
        candidates.filter(length <= _SHORT_TEXT_LENGTH), max_edits
    ).unionByName(
        _segment_signatures(
            candidates.filter(length > _SHORT_TEXT_LENGTH), max_edits + 1, slack=0
        )
    )
    probes = _deletion_signatures(
        names.filter(length <= _SHORT_TEXT_LENGTH + max_edits), max_edits
    ).unionByName(
        _segment_signatures(
            names.filter(length > _SHORT_TEXT_LENGTH - max_edits),
            max_edits + 1,
            slack=max_edits,
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores exploded rows, so it could wrongly choose a broadcast.
    return (
        probes.join(
            index.withColumnRenamed("form", "candidate").hint("merge"), "signature"
        )
        .select(
            "form",
            "candidate",
            F.levenshtein("form", "candidate").cast("long").alias("distance"),
        )
        .filter(F.col("distance") <= max_edits)
        .distinct()
    )


def build_one_edit_edges(forms: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs at edit distance 1.

    A pattern is a form with one character replaced by a wildcard, or with a wildcard inserted. Forms
    are one edit apart if and only if they share a pattern, so each is linked to the lexicographically
    smallest form for each of its patterns.
    """
    form, position = F.col("form"), F.col("at")
    pattern = F.concat_ws(
        ":", position, F.overlay(form, F.lit(""), position, F.col("replaced"))
    )
    patterns = (
        spread(forms)
        .withColumn("replaced", _explode_range(0, 1))
        .withColumn("at", _explode_range(1, F.length(form) + 1 - F.col("replaced")))
        .select(form.alias("a"), F.unhex(F.md5(pattern)).alias("pattern"))
    )
    pattern_groups = patterns.groupBy("pattern").agg(
        F.min("a").alias("b"), F.count("*").alias("forms")
    )
    edges = look_up(
        patterns.hint("merge"),
        pattern_groups.filter(F.col("forms") > 1),
        ["pattern"],
        "inner",
    )
    return edges.filter(F.col("a") != F.col("b")).select("a", "b")


def _explode_range(start: Column | int, end: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end)))


def _deletion_signatures(forms: DataFrame, max_edits: int) -> DataFrame:
    variants = forms.select(
        "form", F.col("form").alias("variant"), F.lit(1).alias("at")
    )
    for _ in range(max_edits):
        # Delete left to right to generate each combination once; the position past the end is a no-op.
        variants = variants.withColumn(
            "at", _explode_range(F.col("at"), F.length("variant") + 1)
        )
        variants = variants.withColumn(
            "variant", F.overlay("variant", F.lit(""), "at", 1)
        )
    return variants.select("form", F.xxhash64("variant").alias("signature"))


def _segment_signatures(forms: DataFrame, num_segments: int, slack: int) -> DataFrame:
    """Hash each form's segments, allowing string length and segment offset to vary by up to ``slack``."""
    segment_length = (F.col("length") / num_segments).cast("int")
    segment = F.substr(
        "form", F.col("piece") * segment_length + F.col("shift") + 1, segment_length
    )
    return (
        forms.withColumn(
            "length", _explode_range(F.length("form") - slack, F.length("form") + slack)
        )
        .withColumn("piece", _explode_range(0, num_segments - 1))
        .withColumn("shift", _explode_range(-slack, slack))
        .select("form", F.xxhash64("length", "piece", segment).alias("signature"))
    )
