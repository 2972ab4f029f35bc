"""Detect benchmark passages in training documents by winnowing (Schleimer et al., 2003), using only Spark SQL.

A *window* is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. Both sides
hash their word k-grams and select the minimum hash of every window-sized span (a *stretch*) as a fingerprint. A
document that contains a window therefore shares its fingerprint, even though only about one hash in five is selected.
The two sides are joined on fingerprint, each hit is expanded to the candidate windows around it, and the candidates
are verified word by word. As a result, there are no false negatives, and hash collisions cause no false positives.

A bounded-size Bloom filter of the benchmark's fingerprints drops nearly all non-matching fingerprints before the
shuffle. Storage and shuffle volume therefore scale with the overlap, even if the benchmark is too large to broadcast.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    expr,
    split,
    translate,
)

from revtide.functions.columns import aliased_columns
from revtide.joins import balanced_join, bloom_prefilter, anti_join_keys
from revtide.llm.tables import (
    LARGE_ROW_WRITE_OPTIONS,
    Materializer,
    keep,
    to_keyed_rows,
    row_key,
    workspace,
)
from revtide.sizing import estimate_plan_bytes

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_MAX_GRAM_WORDS = 6
# The low bits of each hash store its position, so the minimum carries its own location and the leftmost wins ties.
_POSITION_BITS = 30
_MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row of ``documents``.

    Tokenisation lower-cases A-Z and splits on non-alphanumeric ASCII characters. ``n_hit`` counts the words covered by
    any occurrence of a window from ``benchmark`` (``item_id``, ``text``), and ``item_ids`` is the sorted list of
    matching items. A document is contaminated if ``n_hit`` is positive and at least ``min_hit_percent`` of ``n_words``.

    Null text is treated as empty on both sides. Duplicate documents are all returned; duplicate items count once. An
    item with a null id contributes to ``n_hit`` but is omitted from ``item_ids``. An empty benchmark matches nothing.
    Other columns are ignored.
    """
    contamination = _compute_contamination(
        documents, benchmark, window_words, min_hit_percent
    )
    return contamination.select(
        "key.doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`find_contamination` does not flag, unchanged."""
    contamination = _compute_contamination(
        documents, benchmark, window_words, min_hit_percent
    )
    contaminated_keys = keep(
        contamination.filter("contaminated").select("key").distinct(), "contaminated"
    )
    return anti_join_keys(to_keyed_rows(documents), contaminated_keys, "key").select(
        "row.*"
    )


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = documents.select(row_key(), "text")
    with workspace(documents.sparkSession, "winnowing") as materialize:
        items = materialize(_prepare_benchmark_items(benchmark, window_words))
        # The collect is small: one stretch for full windows, plus at most one per smaller power of two.
        stretches = sorted(
            row.stretch for row in items.select("stretch").distinct().collect()
        ) or [window_words]
        windows = materialize(_build_benchmark_windows(items, stretches))
        fingerprints = materialize(
            windows.groupBy("fingerprint").agg(
                *aliased_columns(around="collect_set(struct(depth, length))")
            )
        )
        winnowed = materialize(_winnow(texts, fingerprints, stretches))
        hits = balanced_join(
            winnowed.filter("fingerprint IS NOT NULL"), fingerprints, ["fingerprint"]
        )
        overlaps = _aggregate_overlaps(
            _extract_hit_passages(texts, hits, materialize), windows, materialize
        )

        empty_item_ids = array().cast(overlaps.schema["item_ids"].dataType)
        hit_counts = (
            winnowed.filter("fingerprint IS NULL")
            .join(overlaps, "key", "left")
            .select(
                "key",
                "n_words",
                *aliased_columns(
                    n_hit="coalesce(n_hit, 0)",
                    item_ids=coalesce("item_ids", empty_item_ids),
                ),
            )
        )
        is_contaminated = expr(
            f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"
        )
        return keep(
            hit_counts.withColumn("contaminated", is_contaminated), "contamination"
        )


def _words() -> Column:
    """Tokenise ``text``. Separators are mapped to spaces first, because a single-character split avoids a regex."""
    source_chars = string.ascii_uppercase + _SEPARATORS
    target_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalised = translate(
        expr("coalesce(string(text), '')"), source_chars, target_chars
    )
    return array_remove(split(normalised, " "), "").alias("words")


def _with_kgram_hashes(
    df: DataFrame, passthrough_columns: list[str], stretches: list[int]
) -> DataFrame:
    """Explode ``words`` to one row per ``start``, with ``n_words`` and the :func:`_kgram_columns` of every stretch.

    Spark interprets the lambdas of higher-order functions, whereas codegen fuses a generator and the projections after
    it into one loop that never materializes these rows. A lambda is therefore used only to hash individual words.
    """
    word_exprs = (
        f"coalesce(get(hashes, start + {offset - 1}), 0) AS word_{offset}"
        for offset in range(max(stretches) + 1)
    )
    kgram_exprs = {}
    for stretch in stretches:
        for offset, name in enumerate(_kgram_columns(stretch)):
            hash_expr = " ^ ".join(
                f"shiftleft(word_{offset + i}, {i})"
                for i in range(min(stretch, _MAX_GRAM_WORDS))
            )
            kgram_exprs[name] = (
                f"shiftleft({hash_expr}, {_POSITION_BITS}) | (start + {offset - 1})"
            )
    return (
        df.selectExpr(
            *passthrough_columns, "transform(words, word -> xxhash64(word)) AS hashes"
        )
        .selectExpr(
            "*",
            "bigint(size(hashes)) AS n_words",
            "explode(sequence(0, size(hashes))) AS start",
        )
        .selectExpr(*passthrough_columns, "n_words", "start", *word_exprs)
        .select(
            *passthrough_columns, "n_words", "start", *aliased_columns(**kgram_exprs)
        )
    )


def _kgram_columns(stretch: int) -> list[str]:
    """Return column names for the k-gram at ``start - 1`` and the k-grams in the ``stretch`` words from ``start``."""
    k = min(stretch, _MAX_GRAM_WORDS)
    return [f"gram_{k}_{offset}" for offset in range(stretch - k + 2)]


def _least_sql(columns: list[str]) -> str:
    return f"least({', '.join(columns)})" if len(columns) > 1 else columns[0]


def _new_min_hash_sql(stretch: int) -> str:
    """Build SQL for the minimum hash of the stretch at ``start``; null if it overruns the text or is unchanged."""
    columns = _kgram_columns(stretch)
    is_new = f"start = 0 OR {_least_sql(columns[1:])} <> {_least_sql(columns[:-1])}"
    return f"if(start + {stretch} <= n_words AND ({is_new}), {_least_sql(columns[1:])}, NULL)"


def _fingerprint_and_position() -> list[Column]:
    return aliased_columns(
        fingerprint=f"shiftright(least, {_POSITION_BITS})",
        position=f"int(least & {2**_POSITION_BITS - 1})",
    )


def _prepare_benchmark_items(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Tokenise items and add their window ``length`` and ``stretch``, the number of words used to fingerprint it."""
    items = benchmark.select("item_id", _words()).selectExpr(
        "*", f"least(size(words), {window_words}) AS length"
    )
    stretch_expr = f"if(length = {window_words}, length, shiftleft(1, length(bin(length)) - 1)) AS stretch"
    return items.filter("length > 0").selectExpr("*", stretch_expr)


def _build_benchmark_windows(items: DataFrame, stretches: list[int]) -> DataFrame:
    """Return each window as a ``passage``, with its fingerprint and that fingerprint's offset (``depth``) in it."""
    when_clauses = " ".join(
        f"WHEN {stretch} THEN {_least_sql(_kgram_columns(stretch)[1:])}"
        for stretch in stretches
    )
    return (
        _with_kgram_hashes(items, items.columns, stretches)
        .filter("start + length <= n_words")
        .selectExpr("*", f"CASE stretch {when_clauses} END AS least")
        .select(
            "*",
            *_fingerprint_and_position(),
            *aliased_columns(
                passage="array_join(slice(words, start + 1, length), ' ')"
            ),
        )
        .selectExpr(
            "item_id", "passage", "length", "fingerprint", "position - start AS depth"
        )
    )


def _winnow(
    texts: DataFrame, fingerprints: DataFrame, stretches: list[int]
) -> DataFrame:
    """Return each document ``fingerprint`` that passes a Bloom filter of ``fingerprints``, with its ``position``.

    Every document also gets a sentinel row with a null fingerprint, which provides ``n_words`` without a second pass.
    """
    min_hashes_expr = f"posexplode(array(NULL, {', '.join(map(_new_min_hash_sql, stretches))})) AS (slot, least)"
    winnowed = (
        _with_kgram_hashes(texts.select("key", _words()), ["key"], stretches)
        .selectExpr("key", "n_words", "start", min_hashes_expr)
        .filter("least IS NOT NULL OR (start = 0 AND slot = 0)")
        .select("key", "n_words", *_fingerprint_and_position())
    )
    null_fingerprint = texts.sparkSession.sql("SELECT bigint(NULL)")
    return bloom_prefilter(
        winnowed,
        fingerprints.select("fingerprint").union(null_fingerprint),
        "fingerprint",
    )


def _extract_hit_passages(
    texts: DataFrame, hits: DataFrame, materialize: Materializer
) -> DataFrame:
    """Extract the candidate passages around each hit. Only documents with hits are tokenised again."""
    spans_expr = "transform(around, window -> struct(position - window.depth AS start, window.length))"
    valid_spans = hits.selectExpr(
        "key", "n_words", f"explode({spans_expr}) AS place"
    ).filter("place.start BETWEEN 0 AND n_words - place.length")
    candidates = materialize(
        valid_spans.groupBy("key").agg(*aliased_columns(places="collect_set(place)"))
    )
    passage_expr = (
        "struct(place, array_join(slice(words, place.start + 1, place.length), ' '))"
    )
    passages_expr = f"transform(array(all_words), words -> transform(places, place -> {passage_expr}))[0]"
    return (
        _join_stored_table(texts, candidates, "key", materialize)
        .select("key", "places", _words().alias("all_words"))
        .selectExpr("key", f"inline({passages_expr}) AS (place, passage)")
    )


def _aggregate_overlaps(
    passages: DataFrame, windows: DataFrame, materialize: Materializer
) -> DataFrame:
    """Per document, count the words in passages that match a benchmark window and collect the matching item ids."""
    passage_items = materialize(windows.select("passage", "item_id").distinct())
    positions_expr = "flatten(transform(collect_set(place), place -> sequence(place.start, place.start + place.length - 1)))"
    return (
        _join_stored_table(passages, passage_items, "passage", materialize)
        .groupBy("key")
        .agg(
            *aliased_columns(
                n_hit=f"bigint(size(array_distinct({positions_expr})))",
                item_ids="sort_array(collect_set(item_id))",
            )
        )
    )


def _join_stored_table(
    df: DataFrame, stored_df: DataFrame, join_key: str, materialize: Materializer
) -> DataFrame:
    """Inner-join ``df`` with a materialized table, whose size is known from its files.

    A small table is broadcast. Otherwise, ``df`` is Bloom-filtered before the shuffle and hot keys are spread out.
    """
    if estimate_plan_bytes(stored_df) <= _MAX_BROADCAST_BYTES:
        return df.join(broadcast(stored_df), join_key)
    return balanced_join(
        materialize(
            bloom_prefilter(df, stored_df, join_key), **LARGE_ROW_WRITE_OPTIONS
        ),
        stored_df,
        [join_key],
    )
