"""Detect benchmark contamination, including item variants with different numbers, names or units.

Documents and items are normalised to templates that replace those words with typed placeholders
(slots). Sliding windows over both the templates and the original words are hashed and joined, using
only each item's distinctive windows as seeds. Each match is extended to a candidate passage that
spans the full item length at that offset. A reparameterised passage counts as a match if it fills
the item's slots consistently: where the item repeats a value, so does the passage.

The implementation uses only the DataFrame API. Only matching windows are shuffled or, if the
benchmark is too large to broadcast, only the windows that pass its Bloom filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tierload.functions.columns import column
from tierload.llm.runtime import broadcast_if_small, materialize_to_parquet
from tierload.operators.skew import join_lookup
from tierload.storage import Staging

# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese.
UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\x{20000}-\x{3FFFF}"
)
WORD_PATTERN = (
    rf"[\p{{L}}&&[^{UNSPACED_SCRIPT_RANGES}]][a-z[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]*+"
    r"|\p{L}\p{M}*+|[0-9]++(?:[.,][0-9]++)*+"
)
CAPITALISED_PATTERN = r"^\p{Lu}\p{Ll}"

# Words never start with "#", so they cannot collide with these placeholders.
NUMBER, NAME, UNIT = "#number", "#name", "#unit"

# English number words, and common units of money, time, length, mass, volume and data.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
).split()
UNIT_NOUNS = (
    "cent dollar euro pound second minute hour day week month year millimeter centimeter meter "
    "kilometer millimetre centimetre metre kilometre yard mile milligram gram kilogram ounce ton "
    "tonne milliliter liter millilitre litre cup pint quart gallon degree byte"
).split()
UNIT_WORDS = [
    *UNIT_NOUNS,
    *(f"{noun}s" for noun in UNIT_NOUNS),
    *"inch inches foot feet percent mm cm km mg kg ml lb lbs oz mph kph kb mb gb usd eur".split(),
]

# Each benchmark window takes about 100 bytes when broadcast.
MAX_BROADCAST_WINDOWS = 1_000_000

# Maximum Bloom filter size for larger benchmarks, in 64-bit words (one broadcast row per word).
MAX_FILTER_WORDS = 2_000_000


@dataclass(frozen=True)
class OverlapCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching runs of at least `window` words must cover `min_words` of the item's words, or the
    fraction `min_share` of a shorter item. An item shorter than a window must match in full,
    however short it is. In scripts without spaces, each character counts as a word.

    Text shared by more than `max_sharing` distinct items, such as an instruction, does not identify
    an item, so the remaining words must meet the same thresholds. An item with no remaining words
    must match in full. A reparameterised match must include at least `fixed_words` non-slot words.

    A slot conflict occurs when one item value maps to multiple replacements, or two names map to
    the same one. Unrelated quantities are sometimes equal by chance, so a passage is allowed one
    conflict, plus one for every `slots_per_conflict` slots.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.7
    max_sharing: int = 2
    fixed_words: int = 4
    slots_per_conflict: int = 20


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    overlap: OverlapCriteria = OverlapCriteria(),
) -> DataFrame:
    """Return one row per document-item match, with both ids, `coverage` and `reparameterised`.

    `coverage` is the fraction of the item's words matched in the document, and `reparameterised` is
    true if any slot values differ. Matching ignores case, punctuation and whitespace. Null and
    empty texts never match, and documents with a null id are excluded. Items with identical words
    are deduplicated to the smallest id, and rows with the same id are treated as one document.
    Other columns are ignored.
    """
    items = benchmark.select(
        column(item_id).alias("item_id"), column(item_text).alias("text")
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text).alias("text")
    ).dropna()
    with Staging(docs.sparkSession) as staging:
        items = staging.keep(_deduplicate_items(items))
        width_rows = (
            items.select(least("length", lit(overlap.window))).distinct().collect()
        )
        widths = sorted(row[0] for row in width_rows) or [overlap.window]
        windows = staging.keep(_build_item_windows(items, widths, overlap))
        seeds = staging.keep(_select_seed_windows(windows, overlap))
        passages = staging.keep(_passages(_normalise_text(texts), seeds, widths))
        candidate_docs = texts.join(
            broadcast_if_small(passages.select("id")), "id", "left_semi"
        )
        items = _with_distinctive_positions(items, windows, overlap)
        matches = _score_candidates(
            passages, _normalise_text(candidate_docs), items, overlap
        )
        matches = matches.withColumnRenamed("id", id_column)
        return materialize_to_parquet(matches, "benchmark-items")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return each row's id, a `contaminated` flag and `n_items` matched by `find_benchmark_items`.

    `item_id`, `coverage` and `reparameterised` describe the match with the highest coverage. Ties
    prefer verbatim matches over reparameterised ones, then the smallest item id. For uncontaminated
    documents these columns are null, 0 and false, respectively.
    """
    matches = find_benchmark_items(docs, benchmark, id_column=id_column, **options)
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "reparameterised", "item_id")
    )
    matches = matches.groupBy(column(id_column)).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        docs.select(column(id_column))
        .join(matches, id_column, "left")
        .select(
            column(id_column),
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce(-col("best.rank"), lit(0.0)).alias("coverage"),
            coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows of `docs` that match no benchmark item, preserving all columns."""
    matches = find_benchmark_items(docs, benchmark, id_column=id_column, **options)
    contaminated_ids = broadcast_if_small(matches.select(column(id_column).alias("id")))
    return docs.join(
        contaminated_ids, docs[f"`{id_column}`"] == contaminated_ids["id"], "left_anti"
    )


def _normalise_text(rows: DataFrame) -> DataFrame:
    """Replace the `text` column with its lowercase `words` and their placeholder `template`."""

    def to_template_token(raw_word: Column, word: Column) -> Column:
        is_number = (word < ":") | word.isin(NUMBER_WORDS)
        is_name = when(raw_word == word, False).otherwise(
            raw_word.rlike(CAPITALISED_PATTERN)
        )
        placeholder = when(is_number, NUMBER).when(word.isin(UNIT_WORDS), UNIT)
        return placeholder.when(is_name, NAME).otherwise(word)

    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return (
        rows.withColumn("written", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn("words", transform("written", lambda word: lower(word)))
        .withColumn("template", zip_with("written", "words", to_template_token))
        .drop("text", "written")
    )


def _deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate items by their words, adding the hashes `item` (words) and `form` (template)."""
    first_item = F.min(struct("item_id", "template"))
    unique_items = _normalise_text(items).groupBy("words").agg(first_item.alias("it"))
    return unique_items.selectExpr(
        "xxhash64(words) AS item",
        "xxhash64(it.template) AS form",
        "size(words) AS length",
        "words",
        "it.*",
    ).filter("length > 0")


def _hash_windows(rows: DataFrame, widths: list[int]) -> DataFrame:
    """Explode rows into word and template windows, with start position `place` and hash `key`."""

    def hash_window(source: str, width: int) -> Column:
        tokens = [get(source, col("place") + offset) for offset in range(width)]
        return when(tokens[-1].isNotNull(), xxhash64(lit(source == "words"), *tokens))

    keys = [
        hash_window(source, width)
        for width in widths
        for source in ("words", "template")
    ]
    last_start = greatest(size("words") - min(widths), lit(0))
    positions = rows.withColumn("place", explode_outer(sequence(lit(0), last_start)))
    return positions.select("*", posexplode_outer(array(*keys)).alias("variant", "key"))


def _build_item_windows(
    items: DataFrame, widths: list[int], overlap: OverlapCriteria
) -> DataFrame:
    """Build each item's lookup windows, with `sharing` counting the distinct templates per key.

    Template windows are kept only if they have enough fixed words. If an item has so many
    placeholders that none qualify, its windows with the most fixed words are used instead, and the
    passage is extended from those.
    """
    width = least("length", lit(overlap.window))

    def count_fixed_at(pos: Column) -> Column:
        return _count_fixed_tokens(F.slice("template", pos + 1, width))

    max_fixed = array_max(
        transform(sequence(lit(0), col("length") - width), count_fixed_at)
    )
    has_enough_fixed = _count_fixed_tokens(col("template")) >= overlap.fixed_words
    required_fixed = when(has_enough_fixed, least(max_fixed, lit(overlap.fixed_words)))
    windows = (
        _hash_windows(items.withColumn("needed", required_fixed), widths)
        .filter(col("key").isNotNull())
        .filter(lit(widths)[floor(col("variant") / 2).cast("int")] == width)
        .filter(
            (col("variant") % 2 == 0) | (count_fixed_at(col("place")) >= col("needed"))
        )
        .select(
            "key", "item", "item_id", "form", "length", "place", width.alias("width")
        )
    )
    template_counts = windows.groupBy("key").agg(
        count_distinct("form").alias("sharing")
    )
    return join_lookup(windows, template_counts, "key", "inner")


def _select_seed_windows(windows: DataFrame, overlap: OverlapCriteria) -> DataFrame:
    """Select each item's distinctive windows as seeds, falling back to its rarest windows.

    Items with the same template are variants of each other, so the one with the smallest id
    represents all those that share a key.
    """
    min_sharing = F.min("sharing").over(Window.partitionBy("item"))
    with_limit = windows.withColumn(
        "limit", greatest(min_sharing, lit(overlap.max_sharing))
    )
    first_item = F.min(struct("item_id", "item", "length"))
    seeds = (
        with_limit.filter("sharing <= limit")
        .groupBy("key", "form", "place")
        .agg(first_item.alias("it"))
    )
    return seeds.select("key", "it.item", "it.length", col("place").alias("item_place"))


def _with_distinctive_positions(
    items: DataFrame, windows: DataFrame, overlap: OverlapCriteria
) -> DataFrame:
    """Add `own`, the word positions not covered by any window that exceeds `max_sharing`."""
    common_positions = (
        windows.filter(col("sharing") > overlap.max_sharing)
        .selectExpr("item", "explode(sequence(place, place + width - 1)) AS at")
        .groupBy("item")
        .agg(collect_set("at").alias("common"))
    )
    distinctive_positions = expr(
        "array_except(sequence(0, length - 1), coalesce(common, array()))"
    )
    annotated = items.join(common_positions, "item", "left").withColumn(
        "own", distinctive_positions
    )
    return annotated.select("item", "item_id", "words", "template", "own")


def _passages(docs: DataFrame, seeds: DataFrame, widths: list[int]) -> DataFrame:
    """Find candidate passages: each document `offset` where a seed match implies an item starts."""
    windows = _hash_windows(docs, widths).select("id", "place", "key")
    n_seeds = seeds.count()
    if n_seeds <= MAX_BROADCAST_WINDOWS:
        hits = windows.join(broadcast(seeds), "key")
    else:
        hits = _apply_bloom_filter(windows, seeds, min(n_seeds, MAX_FILTER_WORDS)).join(
            seeds, "key"
        )
    return hits.selectExpr(
        "id", "item", "length", "place - item_place AS offset"
    ).distinct()


def _apply_bloom_filter(
    windows: DataFrame, seeds: DataFrame, n_words: int
) -> DataFrame:
    """Prefilter windows with a blocked Bloom filter in which each seed sets bits in one word."""
    word_index = pmod("key", lit(n_words))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = seeds.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (
        col("bits").bitwiseAND(bitmask) == bitmask
    )
    return windows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _score_candidates(
    passages: DataFrame, docs: DataFrame, items: DataFrame, overlap: OverlapCriteria
) -> DataFrame:
    """Align each passage with its item word by word, validate its slots and aggregate coverage.

    The size of the arrays collected per row is bounded by the item length.
    """

    def align_to_item(col_name: str) -> str:
        return f"transform(sequence(0, length - 1), at -> get({col_name}, offset + at)) AS seen_{col_name}"

    def find_run_positions(condition: str) -> Column:
        """Return the positions in matching runs that span a window, or all of a shorter item."""
        mask = (
            f"array_join(transform(words, (word, at) -> IF({condition}, '1', '0')), '')"
        )
        min_run_length = f"least(length, {overlap.window})"
        clear_short_run = (
            f"run -> IF(len(run) < {min_run_length}, repeat('0', len(run)), run)"
        )
        mask = f"array_join(transform(split({mask}, '0'), {clear_short_run}), '0')"
        positions = (
            f"transform(split({mask}, ''), (mark, at) -> IF(mark = '1', at, NULL))"
        )
        return array_compact(expr(positions))

    def build_binding(pos: Column) -> Column:
        aliases = {"template": "kind", "words": "original", "seen_words": "value"}
        return struct(
            *(get(source, pos).alias(name) for source, name in aliases.items())
        )

    def count_conflicts(bindings: Column, field: str) -> Column:
        """Return the number of distinct bindings minus the number of distinct `field` values."""
        return size(array_distinct(bindings)) - size(array_distinct(bindings[field]))

    bindings = transform("matched", build_binding)
    slots = col("slots")
    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    n_conflicts = count_conflicts(slots, "original") + count_conflicts(
        name_slots, "value"
    )
    is_reparameterised = (
        exists(slots, lambda slot: slot["original"] != slot["value"])
        & (n_conflicts <= 1 + size(slots) / overlap.slots_per_conflict)
        & (size("matched") - size(slots) >= overlap.fixed_words)
    )
    coverage_stats = (
        passages.join(docs, "id")
        .selectExpr("id", "item", "length", *map(align_to_item, ("words", "template")))
        .join(items, "item")
        .withColumn(
            "matched",
            find_run_positions(
                "word = seen_words[at] OR template[at] = seen_template[at]"
            ),
        )
        .withColumn(
            "slots", F.filter(bindings, lambda binding: _is_placeholder(binding.kind))
        )
        .withColumn("retold", is_reparameterised)
        .withColumn("copied", find_run_positions("word = seen_words[at]"))
        .withColumn("at", explode(expr("IF(retold, matched, copied)")))
        .withColumn("own_at", expr("IF(array_contains(own, at), at, NULL)"))
        .groupBy("id", "item", "item_id", "length", size("own").alias("own_length"))
        .agg(
            size(collect_set("at")).alias("found"),
            size(collect_set("own_at")).alias("own_found"),
            bool_or("retold").alias("reparameterised"),
        )
    )

    def meets_threshold(count_col: str, length_col: str) -> str:
        return f"({count_col} >= {overlap.min_words} OR {count_col} >= {overlap.min_share} * {length_col})"

    is_identified = f"IF(own_length > 0, {meets_threshold('own_found', 'own_length')}, found = length)"
    matches = coverage_stats.filter(meets_threshold("found", "length")).filter(
        is_identified
    )
    return matches.selectExpr(
        "id", "item_id", "found / length AS coverage", "reparameterised"
    )


def _is_placeholder(token: Column) -> Column:
    return token.startswith("#")


def _count_fixed_tokens(template: Column) -> Column:
    return size(F.filter(template, lambda token: ~_is_placeholder(token)))
