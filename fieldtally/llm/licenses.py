"""License detection using only DataFrame operations: MinHash LSH finds candidates and exact containment verifies them.

Templates are grouped by length. For each group, texts are split into sliding windows with 50% overlap, sized so that
any occurrence fits entirely within one window. Texts are never shuffled.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.evaluation import evaluate_once
from fieldtally.llm.execution import (
    repartition_if_small,
    select_id_and_text,
    store_step,
)
from fieldtally.llm.license_notices import NOTICES

# Templates are embedded in the query plan and broadcast, so their total size must be limited.
MAX_TEMPLATE_CHARS = 100_000


@dataclass(frozen=True)
class ScanSettings:
    """Shingling and MinHash LSH settings for a license scan.

    A window matches a template if it contains at least ``min_containment`` of the template's shingles, each
    ``shingle_words`` words long. The number of bands, each with ``band_rows`` hashes, is chosen so that the false
    negative rate is at most ``miss_probability``.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    band_rows: int = 2
    miss_probability: float = 1e-4

    def needed(self, template_shingles: int) -> int:
        return math.ceil(round(self.min_containment * template_shingles, 9))

    def bands(self, template_shingles: int, window_shingles: int) -> int:
        """Return the number of LSH bands required at the lowest Jaccard similarity a matching window can have."""
        min_overlap = self.needed(template_shingles)
        similarity = min_overlap / (template_shingles + window_shingles - min_overlap)
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(similarity**self.band_rows))
        )


def _words(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(text_col), r"[^a-z0-9\p{L}\p{N}]+"), "")


def _map_shingles_sql(value_sql: str, width: int) -> str:
    """Build SQL mapping each shingle of ``words`` to ``value_sql``, which can use its first ``word`` and index ``at``."""
    return f"transform(slice(words, 1, greatest(size(words) - {width - 1}, 0)), (word, at) -> {value_sql})"


def _shingle_hash(width: int) -> str:
    return (
        "xxhash64(word"
        + "".join(f", words[at + {offset}]" for offset in range(1, width))
        + ")"
    )


def _distinct_shingles(width: int) -> Column:
    return F.array_distinct(
        F.expr(
            _map_shingles_sql(f"array_join(slice(words, at + 1, {width}), ' ')", width)
        )
    )


def _with_band_keys(shingle_sets: DataFrame, band_rows: int) -> DataFrame:
    """Explode each row into one row per LSH band, with a ``band_key`` hashed from the band's MinHash values."""
    minhashes = [
        f"array_min(transform(hashes, one -> xxhash64(one ^ (band + {row}))))"
        for row in range(band_rows)
    ]
    return (
        shingle_sets.withColumn(
            "hashes",
            evaluate_once(F.expr("transform(shingles, shingle -> xxhash64(shingle))")),
        )
        .withColumn(
            "band",
            F.expr(f"explode(sequence(0L, (bands - 1L) * {band_rows}, {band_rows}L))"),
        )
        .withColumn(
            "band_key", F.expr(f"xxhash64(stride, band, {', '.join(minhashes)})")
        )
    )


def _templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]], settings: ScanSettings
) -> DataFrame:
    """Return each template's words, shingles and ``stride``, a power of two that allows for some inserted words."""
    records = [
        {"license": name, "wording": wording}
        for name in notices
        for wording in notices[name]
    ]
    if (
        not 0
        < sum(len(template["wording"]) for template in records)
        <= MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"there must be templates, of at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    rows = F.inline(
        F.from_json(
            F.lit(json.dumps(records)),
            "array<struct<license: string, wording: string>>",
        )
    )
    max_span = F.floor(
        (F.size("words") - settings.shingle_words + 1) * (2 - settings.min_containment)
    )
    return (
        spark.range(1, numPartitions=1)
        .select(rows)
        .withColumn("words", _words("wording"))
        .withColumn("shingles", _distinct_shingles(settings.shingle_words))
        .withColumn("stride", F.pow(2, F.ceil(F.log2(max_span))).cast("int"))
    )


def _window_groups(templates: DataFrame, settings: ScanSettings) -> Column:
    """Build a map literal from each stride to its number of ``bands`` and minimum shingles ``needed`` for a match."""
    groups: dict[int, dict[str, int]] = {}
    for wording, stride, num_shingles in templates.select(
        "wording", "stride", F.size("shingles")
    ).collect():
        if not num_shingles:
            raise ValueError(
                f"the template {wording!r} has fewer than {settings.shingle_words} words"
            )
        group = groups.setdefault(stride, {"needed": num_shingles, "bands": 1})
        group["needed"] = min(group["needed"], settings.needed(num_shingles))
        group["bands"] = max(group["bands"], settings.bands(num_shingles, 2 * stride))
    entry_sql = "{}, struct({needed} AS needed, {bands} AS bands)"
    return F.expr(
        f"map({', '.join(entry_sql.format(stride, **group) for stride, group in groups.items())})"
    )


def _windows(
    docs: DataFrame, templates: DataFrame, groups: Column, width: int
) -> DataFrame:
    """Return each window's shingles. Windows with too few template shingles to match are pruned before MinHashing."""
    known_hashes = (
        templates.selectExpr(
            f"explode({_map_shingles_sql(_shingle_hash(width), width)})"
        )
        .distinct()
        .collect()
    )
    is_known = f"{_shingle_hash(width)} IN ({', '.join(f'{hash_value}L' for hash_value, in sorted(known_hashes))})"
    match_positions = F.array_remove(
        F.expr(_map_shingles_sql(f"if({is_known}, at, -1)", width)), -1
    )
    block_starts = "array_distinct(transform(familiar, at -> at - at % stride))"
    window_starts = f"array_distinct(flatten(transform({block_starts}, at -> array(greatest(at - stride, 0), at))))"
    # Slice the windows before exploding; otherwise each output row would copy the document's full word array.
    windows_sql = f"transform({window_starts}, at -> struct(at, slice(words, at + 1, 2 * stride + {width - 1})))"
    return (
        repartition_if_small(select_id_and_text(docs))
        .select("doc_id", evaluate_once(_words("text")).alias("words"))
        .withColumn("familiar", evaluate_once(match_positions))
        .filter("size(familiar) > 0")
        .select("*", F.explode(groups).alias("stride", "group"))
        .select(
            "doc_id",
            "stride",
            "group",
            F.inline(F.expr(windows_sql)).alias("first_word", "words"),
        )
        .filter(F.size(match_positions) >= F.col("group.needed"))
        .withColumn("shingles", evaluate_once(_distinct_shingles(width)))
        .selectExpr(
            "doc_id",
            "first_word",
            "first_word + size(words) AS end_word",
            "stride",
            "group.bands",
            "shingles",
        )
    )


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with the highest ``containment`` among its templates.

    ``first_word`` and ``end_word`` are the zero-based word offsets of the first window with that containment, where
    words are lower-cased runs of letters and digits. Licenses with near-identical notices may both match; the higher
    containment distinguishes them. Texts are scanned in full, and null, empty or too-short texts produce no rows.
    Rows with the same id, including null, are aggregated together. Other columns are ignored.
    """
    templates = store_step(
        _templates(docs.sparkSession, notices, settings), "license-templates"
    )
    groups = _window_groups(templates, settings)
    index = _with_band_keys(
        templates.withColumn("bands", groups[F.col("stride")]["bands"]),
        settings.band_rows,
    )
    windows = _with_band_keys(
        _windows(docs, templates, groups, settings.shingle_words), settings.band_rows
    )
    candidates = windows.join(
        F.broadcast(index.selectExpr("band_key", "license", "shingles AS template")),
        "band_key",
    )
    scored = candidates.withColumn(
        "containment",
        F.expr("size(array_intersect(template, shingles)) / size(template)"),
    )
    matches = scored.filter(F.col("containment") >= settings.min_containment).groupBy(
        "doc_id", "license"
    )
    best_match = F.min(
        F.struct(
            (-F.col("containment")).alias("order"),
            "containment",
            "first_word",
            "end_word",
        )
    )
    return (
        matches.agg(best_match.alias("best"))
        .select("doc_id", "license", "best.*")
        .drop("order")
    )
