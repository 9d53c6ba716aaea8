"""Remove near-duplicate lines using an exact set-similarity join.

Each line is treated as a set of words, sorted by ascending frequency. Two similar lines must share a word in their
prefixes (prefix filter), have similar sizes (length filter), and have enough words remaining after the shared one
(positional filter; Xiao et al., 2008). A 128-bit parity bitmap per line gives a lower bound on the number of words in
which they differ (Sandes et al., 2020). The filters have no false negatives, and candidates are verified on the words.

Identical sets are deduplicated first, and clusters of near-duplicates are compared against a leader. Only lines
that remain unmatched probe the index, which avoids a quadratic self-join within each cluster.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.evaluation import evaluate_once
from fieldtally.llm.execution import repartition_if_small, store_step
from fieldtally.llm.line_sets import (
    DOCUMENT_KEY,
    LINE_KEY,
    build_signatures_arrow,
    build_signatures_native,
    hashed_lines,
    explode_lines,
    tokenize_line,
)
from fieldtally.operators.joins import lookup, bloom_prefilter
from fieldtally.operators.sizing import spread

# Minimum number of lines with the same size and anchor token that count as a cluster.
CROWD = 8

_POSTING = [*LINE_KEY, "size", "left", "parity_0", "parity_1"]
_LAST_ID = 2**63 - 1


def _with_document_keys(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    text = F.col("text").cast("string")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    return docs.select(
        doc_id.alias("doc"), F.xxhash64(text).alias("version"), *extra_cols
    )


def _distinct_sets(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the first line for each distinct word set and add ``beyond``, the number of words after its prefix."""
    signature_cols = ["size", "parity_0", "parity_1"]
    first_lines = signatures.groupBy("digest", *signature_cols).agg(
        F.min(F.struct(*LINE_KEY, "prefix")).alias("first")
    )
    suffix_length = F.expr(
        f"int((size * {threshold.numerator}L - 1) DIV {threshold.denominator})"
    )
    return store_step(
        first_lines.select("first.*", *signature_cols), "line-sets"
    ).withColumn("beyond", suffix_length)


def _postings(word_sets: DataFrame) -> DataFrame:
    """Explode prefixes into one row per ``token``, with ``left`` counting the words from that token onward."""
    tokens = word_sets.select("*", F.posexplode("prefix").alias("at", "token"))
    return tokens.withColumn("left", F.expr("size(prefix) - at + beyond")).select(
        "token", *_POSTING
    )


def _index_prefix_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep postings with enough words left to match an equal or larger line: roughly the rarer half of a prefix."""
    numerator = threshold.numerator
    terms_sum = threshold.numerator + threshold.denominator
    # A plain filter would be pushed below the postings shuffle, causing that shuffle to be written twice.
    return postings.withColumn(
        "head", evaluate_once(F.expr(f"{terms_sum}L * left >= {2 * numerator}L * size"))
    ).filter("head")


def _candidates(probes: DataFrame, index: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the line keys of the posting pairs that pass all filters.

    Each probe is joined to postings of earlier lines, and to ``head`` postings of later but smaller lines.
    """
    numerator = threshold.numerator
    terms_sum = threshold.numerator + threshold.denominator
    size_sum = "(a.size + b.size)"
    probe_key = "(a.doc, a.version, a.line_no)"
    index_key = "(b.doc, b.version, b.line_no)"
    hamming_distance = (
        "bit_count(a.parity_0 ^ b.parity_0) + bit_count(a.parity_1 ^ b.parity_1)"
    )
    filters = [
        f"{terms_sum}L * ({hamming_distance}) <= {terms_sum - 2 * numerator}L * {size_sum}",
        f"{threshold.denominator}L * least(a.size, b.size) >= {numerator}L * greatest(a.size, b.size)",
        f"{terms_sum}L * least(a.left, b.left) >= {numerator}L * {size_sum}",
        f"({index_key} < {probe_key} OR b.head AND b.size < a.size)",
    ]
    pairs = probes.alias("a").join(
        index.alias("b"), F.expr(" AND ".join(["a.token = b.token", *filters]))
    )
    return pairs.selectExpr(
        f"greatest({probe_key}, {index_key}) AS later",
        f"least({probe_key}, {index_key}) AS earlier",
    )


def _verified(
    texts: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later line's key for each pair that meets the threshold. Only candidate lines are re-tokenized."""
    pairs = store_step(candidates.distinct(), "line-candidates")
    if pairs.isEmpty():
        return pairs.select("later.*")
    line_keys = pairs.select(F.inline(F.array("later", "earlier"))).distinct()
    lines = (
        bloom_prefilter(
            explode_lines(bloom_prefilter(texts, line_keys, "doc")),
            line_keys,
            *LINE_KEY,
        )
        .join(line_keys, LINE_KEY, "left_semi")
        .distinct()
    )
    lines = store_step(
        lines.select(F.struct(*LINE_KEY).alias("place"), "line"), "candidate-lines"
    )
    line_pairs = pairs.join(lines.toDF("earlier", "theirs"), "earlier").join(
        lines.toDF("later", "ours"), "later"
    )
    for side in ("ours", "theirs"):
        line_pairs = line_pairs.withColumn(
            side, evaluate_once(F.array_distinct(tokenize_line(side)))
        )
    overlap = F.size(F.array_intersect("ours", "theirs")).cast("long")
    size_sum = F.size("ours") + F.size("theirs")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum.cast("long") * threshold.numerator
    )
    return store_step(
        line_pairs.filter(is_similar).select("later.*").distinct(), "matched-lines"
    )


def _leader_candidates(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return at most one candidate pair per line, pairing it with an earlier cluster leader.

    Each token's leader is the first line in a different half of the cluster, so one outlier cannot lead every token.
    """
    anchors = word_sets.withColumn("anchor", F.array_min("prefix"))
    clusters = anchors.groupBy("anchor", "size").count().filter(F.col("count") >= CROWD)
    members = lookup(
        anchors,
        store_step(clusters.drop("count"), "line-crowds"),
        ["anchor", "size"],
        "left_semi",
    )
    sampled_by_token = (
        _postings(members).filter(F.xxhash64("token", *LINE_KEY) < 0).groupBy("token")
    )
    leaders = sampled_by_token.agg(
        F.min(F.struct(*_POSTING)).alias("first"), F.count("*").alias("lines")
    ).filter("lines > 1")
    leaders = store_step(leaders.select("token", "first.*"), "line-leaders").withColumn(
        "head", F.lit(False)
    )
    pairs = _candidates(
        bloom_prefilter(_postings(word_sets), leaders, "token"), leaders, threshold
    )
    return pairs.groupBy("later").agg(F.min("earlier").alias("earlier"))


def _first_occurrences(
    texts: DataFrame, threshold: Fraction, native: bool
) -> DataFrame:
    """Return the keys of non-blank lines that match no earlier line."""
    if native:
        with hashed_lines(repartition_if_small(texts)) as lines:
            word_sets = _distinct_sets(
                build_signatures_native(lines, threshold), threshold
            )
    else:
        word_sets = _distinct_sets(
            build_signatures_arrow(repartition_if_small(texts), threshold), threshold
        )
    leader_matches = _verified(
        texts, _leader_candidates(word_sets, threshold), threshold
    )
    unmatched = word_sets.join(leader_matches, LINE_KEY, "left_anti")
    # Both sides of the join reuse one shuffle of the unmatched postings, which make up nearly all postings.
    probes = spread(_postings(unmatched), "token")
    matched_postings = spread(
        _postings(word_sets.join(leader_matches, LINE_KEY, "left_semi")), "token"
    ).withColumn("head", F.lit(False))
    candidates = _candidates(
        probes,
        _index_prefix_postings(probes, threshold)
        .unionByName(matched_postings)
        .hint("merge"),
        threshold,
    )
    return word_sets.select(*LINE_KEY).join(
        leader_matches.unionByName(_verified(texts, candidates, threshold)),
        LINE_KEY,
        "left_anti",
    )


def _deduplicate(docs: DataFrame, similarity: float, native: bool) -> DataFrame:
    """Return each original ``row`` with its deduplicated ``text``, ``n_lines`` and ``removed_lines``."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    texts = _with_document_keys(docs, F.col("text").cast("string"))
    first_lines = _first_occurrences(
        texts, Fraction(similarity).limit_denominator(10**6), native
    )
    retained_by_doc = store_step(
        first_lines.groupBy(*DOCUMENT_KEY).agg(
            F.collect_list("line_no").alias("firsts")
        ),
        "first-lines",
    )
    joined = _with_document_keys(docs, F.struct("*").alias("row")).join(
        retained_by_doc.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )
    non_blank_sql = r"array_remove(transform(lines, (line, at) -> if(line RLIKE '\\S', at, -1)), -1)"
    removed_sql = (
        f"coalesce(array_except({non_blank_sql}, coalesce(firsts, array())), array())"
    )
    retained_sql = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), at -> lines[at])"
    return (
        joined.select(
            "row",
            "firsts",
            evaluate_once(F.split(F.col("row.text").cast("string"), "\n")).alias(
                "lines"
            ),
        )
        .withColumn("removed_lines", evaluate_once(F.expr(removed_sql)))
        .withColumn(
            "text",
            F.when(
                F.col("lines").isNotNull(), F.array_join(F.expr(retained_sql), "\n")
            ),
        )
        .select(
            "row",
            "text",
            F.expr("coalesce(array_size(lines), 0)").alias("n_lines"),
            "removed_lines",
        )
    )


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, native: bool = True
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and zero-based ``removed_lines``.

    A line is removed if its word set has a Jaccard similarity of at least ``similarity`` with any earlier line in any
    document, even one that was itself removed. Lines are split on line feeds and words on ASCII whitespace; matching
    is case-sensitive. Lines are ordered by ``doc_id`` (nulls last), then text hash, then position. Blank lines and
    null texts are preserved. Rows with the same id and text count as one document, and each receives its result.
    Other columns are ignored. Before verification, words and word sets are identified by hashes of at least 56 bits.

    If ``native`` is true, no Python runs on the executors. Otherwise words are counted and sorted in Arrow batches,
    with the same result.
    """
    result = _deduplicate(
        docs.select(F.col("doc_id").cast("long"), "text"), similarity, native
    )
    return result.select("row.doc_id", "text", "n_lines", "removed_lines")


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, native: bool = True
) -> DataFrame:
    """Deduplicate text as in :func:`dedup_lines`, keeping all columns and dropping rows that become blank."""
    result = _deduplicate(docs, similarity, native).withColumn(
        "text", evaluate_once(F.col("text"))
    )
    remaining = result.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
