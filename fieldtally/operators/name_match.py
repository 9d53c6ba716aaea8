"""Fuzzy-match user-entered names against the taxonomy by trigram similarity, with no false negatives.

Batches of queries are equi-joined to the names on trigrams. Lossless filters keep that join small:

* *Prefix filter.* With all sets sorted rarest first, similar sets must share a trigram in their prefixes, so
  frequent trigrams are rarely joined.
* *Length and position filters.* Two sets share no more trigrams than either has left from their first common one on.
  That bounds the sizes of the candidates for each trigram, and the size bands of both sets are part of the join key.
* *Bitmap filter.* Each set is hashed into a signature of a few words. Every differing bit implies an unshared trigram.
* *Early termination.* A query with enough close matches skips the search at the lower threshold.

The few remaining candidate pairs are then scored on their full sets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.evaluation import evaluate_once
from fieldtally.functions.numbers import number_at
from fieldtally.functions.trigrams import (
    is_similar,
    padded_words,
    shared_trigrams,
    similarity,
    trigrams,
)
from fieldtally.operators.joins import SPLITS_PER_TASK
from fieldtally.operators.sizing import fits_broadcast, spread
from fieldtally.session import run_concurrently, task_count
from fieldtally.sources.scratch import materialize

# Maps a trigram to its numeric sort and join key. Collisions can only add candidates.
Token = Callable[[Column], Column]

CLOSE_MATCH = Fraction(3, 5)

_SIGNATURE_WORDS = 4
_OF_SET = ["id", "size", *(f"bits{word}" for word in range(_SIGNATURE_WORDS))]
# Trigrams are counted in this many hash slots, which bounds the histogram collected to the driver.
_FREQUENCY_SLOTS = 2**15
_BANDS_PER_DOUBLING = 3
# Each stored byte of a set expands to at most this many bytes of postings.
_POSTING_GROWTH = 200
# Partitioning by trigram is uneven. This many tasks per shuffle partition keeps even the largest task small.
_TASKS_PER_PARTITION = 2
# A trigram that occurs in at most this many prefixes is not worth salting.
_LEAST_PIECE_SIZE = 2**12
_BOTH_SIZES = "query_size + name_size"


def best_match_first() -> list[Column]:
    return [F.desc("similarity"), F.asc("name"), F.asc("taxon_id")]


def match_one_name(
    query: str, taxa: DataFrame, threshold: Fraction, include_if: Column | None = None
) -> DataFrame:
    """Return the taxa whose name meets the threshold or that satisfy ``include_if``, with their ``similarity``.

    Most names overlap too little with the query to match at any length, and are pruned before their sets are built.
    """
    include_if = F.lit(False) if include_if is None else include_if
    return (
        taxa.withColumns(
            {
                "wanted": trigrams(padded_words(F.lit(query))),
                "padded": evaluate_once(padded_words("name")),
            }
        )
        .withColumns(
            {
                "shared": evaluate_once(shared_trigrams("wanted", "padded")),
                "query_size": F.size("wanted"),
            }
        )
        .filter(
            F.expr("shared > 0")
            & is_similar("shared", "query_size + shared", threshold)
            | include_if
        )
        .withColumn("name_size", F.size(trigrams("padded")))
        .filter(is_similar("shared", _BOTH_SIZES, threshold) | include_if)
        .select(*taxa.columns, similarity("shared", _BOTH_SIZES).alias("similarity"))
    )


def _build_frequency_order(names: DataFrame) -> Token:
    """Return a key function that orders trigrams by their frequency in ``names``, then by hash."""

    def hash_slot(trigram: Column | str) -> Column:
        return F.pmod(F.hash(trigram), F.lit(_FREQUENCY_SLOTS))

    occurrences = names.select(F.explode(trigrams("padded")).alias("trigram"))
    counts = dict(occurrences.groupBy(hash_slot("trigram")).count().collect())
    frequencies = [counts.get(index, 0) for index in range(_FREQUENCY_SLOTS)]
    return lambda trigram: F.shiftleft(
        number_at(hash_slot(trigram), frequencies), 33
    ) + F.hash(trigram)


def _band(size: str) -> str:
    return f"int({_BANDS_PER_DOUBLING} * log2({size}))"


def _min_match_size(threshold: Fraction) -> str:
    numerator, denominator = threshold.as_integer_ratio()
    return f"(size * {numerator}L + {denominator - 1}) div {denominator}"


def _prefix_trigrams(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set into its prefix: the trigrams that could be the first it shares with a similar set."""
    prefix_length = f"int(size - {_min_match_size(threshold)}) + 1"
    return sets.selectExpr(
        *_OF_SET, f"posexplode(slice(tokens, 1, {prefix_length})) AS (place, token)"
    )


def _build_postings(
    prefixes: DataFrame, side: str, other_side: str, threshold: Fraction
) -> DataFrame:
    """Return one row per set, prefix trigram and candidate size band for which it could be the first shared trigram."""
    numerator, denominator = threshold.as_integer_ratio()
    min_size = _min_match_size(threshold)
    max_size = f"greatest((size - place) * {numerator + denominator}L div {numerator} - size, {min_size})"
    return prefixes.selectExpr(
        "*", f"explode(sequence({_band(min_size)}, {_band(max_size)})) AS band"
    ).selectExpr(
        "token",
        f"band AS {other_side}_band",
        f"{_band('size')} AS {side}_band",
        *(f"{name} AS {side}_{name}" for name in [*_OF_SET, "place"]),
    )


def _salt_counts(sides: list[DataFrame], num_tasks: int) -> list[Column]:
    """Return each side's salt count per token, sized so that one task can process several splits."""
    slot = F.pmod(F.hash("token"), F.lit(_FREQUENCY_SLOTS))
    histograms = run_concurrently(
        sides[0].sparkSession,
        lambda side: dict(side.groupBy(slot).count().collect()),
        sides,
    )
    total_rows = sum(sum(histogram.values()) for histogram in histograms)
    rows_per_split = max(_LEAST_PIECE_SIZE, total_rows / num_tasks / SPLITS_PER_TASK)

    def build_salt_count(histogram: dict[int, int]) -> Column:
        counts = [
            math.ceil(histogram.get(index, 1) / rows_per_split)
            for index in range(_FREQUENCY_SLOTS)
        ]
        return number_at(slot, counts) if max(counts) > 1 else F.lit(1)

    return [build_salt_count(histogram) for histogram in histograms]


def _repartition_by_token(
    queries: DataFrame, names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides' prefix trigrams so that a join whose keys include ``token`` needs no further shuffle.

    A hot token's rows are salted, and the other side's rows are replicated to each salt value. Every pair of salt
    values is hashed into a separate token.
    """
    spark = names.sparkSession
    num_tasks = _TASKS_PER_PARTITION * max(
        task_count(spark), spark.sparkContext.defaultParallelism
    )
    salt_counts = dict(
        zip(["query_piece", "name_piece"], _salt_counts([queries, names], num_tasks))
    )

    def salt_and_repartition(
        prefixes: DataFrame, own_salt: str, other_salt: str
    ) -> DataFrame:
        salted = prefixes.withColumn(
            own_salt, F.pmod(F.hash("id"), salt_counts[own_salt])
        )
        replicated = salted.withColumn(
            other_salt, F.explode(F.sequence(F.lit(0), salt_counts[other_salt] - 1))
        )
        keyed = replicated.withColumn(
            "token", F.hash("token", "query_piece", "name_piece")
        ).drop(own_salt, other_salt)
        # After a plain repartition on a subset of the join keys, the join would shuffle both sides again.
        return keyed.repartitionById(num_tasks, "token")

    return salt_and_repartition(
        queries, "query_piece", "name_piece"
    ), salt_and_repartition(names, "name_piece", "query_piece")


@dataclass(frozen=True)
class TrigramSets:
    """The distinct ``padded`` texts of both join sides, each with an ``id``, sorted ``tokens`` and a bitmap signature.

    For a name, ``count`` is the number of taxa with that name. For a query, it is the number of matches requested.
    """

    queries: DataFrame
    names: DataFrame

    @classmethod
    def of(cls, requests: DataFrame, taxa: DataFrame) -> "TrigramSets":
        distinct_texts = [
            requests.groupBy(padded_words("query_text").alias("padded")).agg(
                F.min("request_id"), F.max("lim")
            ),
            taxa.groupBy(padded_words("name").alias("padded")).agg(
                F.min("taxon_id"), F.count("*")
            ),
        ]
        to_token = _build_frequency_order(
            spread(taxa, "taxon_id").select(padded_words("name").alias("padded"))
        )
        signature_exprs = [
            f"aggregate(tokens, 0L, (bits, t) -> if(pmod(shiftright(t, 6), {_SIGNATURE_WORDS}) = {word}, "
            f"bits | shiftleft(1L, int(t & 63)), bits)) AS bits{word}"
            for word in range(_SIGNATURE_WORDS)
        ]

        def build_sets(side: DataFrame) -> DataFrame:
            sets = spread(side.toDF("padded", "id", "count"), "id")
            sets = sets.withColumn(
                "tokens",
                evaluate_once(F.sort_array(F.transform(trigrams("padded"), to_token))),
            )
            with_signature = sets.selectExpr(
                "*", "size(tokens) AS size", *signature_exprs
            )
            return materialize(with_signature.filter("size > 0"), "trigram-sets")

        return cls(*run_concurrently(taxa.sparkSession, build_sets, distinct_texts))

    def collisions(self, threshold: Fraction) -> DataFrame:
        """Return the pairs of postings that share a join key. Their number determines the cost of the join.

        Each prefix trigram expands to several postings, so they are only generated in the task that joins them.
        """
        if fits_broadcast(self.queries, _POSTING_GROWTH):
            queries = _prefix_trigrams(self.queries, threshold)
            names = _prefix_trigrams(spread(self.names, "id"), threshold)
            strategy = "broadcast"
        else:
            queries, names = _repartition_by_token(
                _prefix_trigrams(self.queries, threshold),
                _prefix_trigrams(self.names, threshold),
            )
            strategy = "merge"
        query_postings = _build_postings(queries, "query", "name", threshold).hint(
            strategy
        )
        return _build_postings(names, "name", "query", threshold).join(
            query_postings, ["token", "query_band", "name_band"]
        )

    def matches(self, threshold: Fraction) -> DataFrame:
        """Return each ``query`` and ``padded`` name pair meeting the threshold, with ``similarity`` and both counts."""
        hamming = " + ".join(
            f"bit_count(query_bits{word} ^ name_bits{word})"
            for word in range(_SIGNATURE_WORDS)
        )
        may_match = is_similar(
            "least(query_size - query_place, name_size - name_place)",
            _BOTH_SIZES,
            threshold,
        )
        may_match &= is_similar(
            f"shiftright({_BOTH_SIZES} - ({hamming}), 1)", _BOTH_SIZES, threshold
        )
        candidates = (
            self.collisions(threshold)
            .filter(may_match)
            .select("query_id", "name_id", "query_size", "name_size")
        )
        query_trigrams = self.queries.select(
            F.col("id"), "padded", "count", trigrams("padded")
        )
        return (
            candidates.distinct()
            .join(self.names.selectExpr("id AS name_id", "padded", "count"), "name_id")
            .join(
                query_trigrams.toDF("query_id", "query", "wanted", "trigrams"),
                "query_id",
            )
            .withColumn("shared", evaluate_once(shared_trigrams("trigrams", "padded")))
            .filter(is_similar("shared", _BOTH_SIZES, threshold))
            .select(
                "query",
                "padded",
                "wanted",
                "count",
                similarity("shared", _BOTH_SIZES).alias("similarity"),
            )
        )

    def best_matches(self, threshold: Fraction) -> DataFrame:
        """Return a subset of :meth:`matches` that includes each query's requested top matches."""
        if threshold >= CLOSE_MATCH:
            return self.matches(threshold)
        close_matches = self.matches(CLOSE_MATCH).withColumn(
            "found", F.sum("count").over(Window.partitionBy("query"))
        )
        resolved = materialize(
            close_matches.filter("found >= wanted").drop("found"), "close-matches"
        )
        unresolved = self.queries.join(
            resolved.selectExpr("query AS padded"), "padded", "left_anti"
        )
        return resolved.union(
            TrigramSets(materialize(unresolved, "open-queries"), self.names).matches(
                threshold
            )
        )


def match_names(requests: DataFrame, taxa: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the top ``lim`` taxa per ``query`` (the padded ``query_text``), with ``rank_no`` and ``similarity``.

    Texts that differ only in case or punctuation are deduplicated before matching, as are names shared by several taxa.
    """
    matches = TrigramSets.of(requests, taxa).best_matches(threshold)
    joined = matches.join(taxa.withColumn("padded", padded_words("name")), "padded")
    ranked = joined.withColumn(
        "rank_no",
        F.row_number().over(Window.partitionBy("query").orderBy(best_match_first())),
    )
    top_matches = ranked.filter("rank_no <= wanted").select(
        "query", "rank_no", *taxa.columns, "similarity"
    )
    return materialize(top_matches, "name-matches")
