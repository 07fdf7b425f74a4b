"""Detect benchmark items in documents, even when their numbers, names and units have changed.

Texts are normalised to templates in which those three token types are typed placeholders, and
sliding windows of the templates are hash-joined. Everything runs as DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions.columns import named_struct
from costline.llm.corpus import filter_documents, row_key, select_texts
from costline.llm.joins import broadcast_if_small, bloom_prefilter
from costline.workspace import spool

# English number words, and common units of length, mass, volume, time and money.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
    ninety hundred thousand million billion dozen""".split()
)
UNITS = frozenset(
    """mm cm m km meter meters metre metres centimeters centimetres kilometers kilometres inch
    inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees""".split()
)

_TOKEN_PATTERN = r"[0-9]+(?:[.,][0-9]+)*+|[\p{L}\p{M}]+"
_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_MIN_ITEM_LITERALS = 2


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for flagging a document as contaminated.

    A document leaks an item if matching windows cover ``min_tokens`` of its tokens, or all of a
    shorter item. An item shorter than ``window`` forms a single window; one shorter than
    ``min_item_tokens`` is treated as a common phrase and skipped. The fraction of substitutions
    that are one-to-one must be at least ``min_consistency``.

    A window of mostly placeholders matches either on its exact values, or on any values as part
    of a longer span. That span must contain half a window of literal words, or all of the item's
    literals if it has fewer. An item with at most one literal word is treated as a plain list
    and matches only on its exact values.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 6
    min_consistency: float = 0.9


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``contaminated`` and ``leaks`` for every input row.

    ``benchmark`` must have ``item_id`` and ``text``. ``leaks`` is an array of structs with
    ``item_id``, ``coverage`` (the fraction of the item's tokens matched) and ``reparameterised``
    (matched only with different placeholder values). Matching ignores whitespace, punctuation,
    and conversion of a whole item to lower or upper case. Empty texts match nothing, duplicate
    documents each get a result row, and duplicate items count once.
    """
    items = _build_item_windows(benchmark, rules)
    item_windows = _build_item_lookup(items, _window_join_key())
    item_spans = _build_item_lookup(
        _build_item_spans(items, rules), _span_join_key(), "lead"
    )
    widths = {rules.window, *item_windows.agg(F.collect_set("width")).first()[0]}
    texts = select_texts(documents)
    windows = _explode_windows(
        _build_templates(texts.select(row_key(), "text")), sorted(widths)
    )
    candidates = bloom_prefilter(
        windows.drop("words", "template"), item_windows, "window"
    )
    candidates = candidates.select(
        "row_key", "window", _window_join_key(), "position", "values"
    )
    if item_spans.isEmpty():
        matches = _join_item_matches(candidates, item_windows)
    else:
        candidates = spool(candidates)
        spans = _extract_document_spans(texts, candidates, item_spans)
        matches = _join_item_matches(candidates, item_windows).unionByName(
            _join_item_matches(spans, item_spans)
        )
    leaks = spool(_aggregate_leaks(_find_consistent_alignments(matches, rules), rules))
    return (
        texts.select("doc_id", "text_hash", row_key())
        .join(leaks, "row_key", "left")
        .select(
            "doc_id",
            "text_hash",
            F.col("leaks").isNotNull().alias("contaminated"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop documents that leak a benchmark item, preserving all input columns."""
    return filter_documents(
        documents,
        find_contamination(documents, benchmark, rules),
        ~F.col("contaminated"),
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lower-case ``words`` and their ``template``.

    Any capitalised word may be a name, even at the start of a sentence.
    """

    def to_template_token(token: Column, word: Column) -> Column:
        return (
            F.when((word < ":") | word.isin(*NUMBER_WORDS), _NUMBER)
            .when(word.isin(*UNITS), _UNIT)
            .when((token != word) & token.rlike(r"^\p{Lu}\p{Ll}"), _NAME)
            .otherwise(word)
        )

    return (
        texts.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("words", F.transform("tokens", F.lower))
        .withColumn("template", F.zip_with("tokens", "words", to_template_token))
        .drop("text", "tokens")
    )


def _explode_windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    """Emit one row per window with its ``width``, ``position``, hash, ``values`` and ``kinds``."""
    last_start = F.greatest(F.size("template") - F.col("width"), F.lit(0))
    return (
        templates.withColumn("width", F.explode(F.lit(widths)))
        .withColumn("position", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("window", _window_hash(F.col("position"), max(widths)))
        .withColumns(_window_columns())
    )


def _window_hash(start: Column, max_width: int) -> Column:
    width = F.col("width")
    tokens = [F.when(width > i, F.get("template", start + i)) for i in range(max_width)]
    return F.xxhash64(width, *tokens)


def _window_columns() -> dict[str, Column]:
    """Return the ``values`` and ``kinds`` of the ``width`` tokens starting at ``position``."""
    start = F.col("position") + 1
    width = F.col("width")
    return {
        "values": F.slice("words", start, width),
        "kinds": F.slice("template", start, width),
    }


def _is_placeholder(kind: Column) -> Column:
    return kind.isin(_NUMBER, _NAME, _UNIT)


def _is_mostly_placeholders() -> Column:
    return 2 * F.size(F.filter("kinds", _is_placeholder)) > F.col("width")


def _window_join_key() -> Column:
    """Return the join ``key``: a hash of the template, plus the words if most are placeholders.

    Joining on the template alone would match each run of numbers or names with every such run in
    the benchmark. Copies with different values are found via :func:`_build_item_spans` instead.
    """
    return F.xxhash64(
        "window", F.when(_is_mostly_placeholders(), F.col("values"))
    ).alias("key")


def _span_join_key() -> Column:
    return F.xxhash64("kinds").alias("key")


def _build_item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build the windows of each benchmark item from both its original and lower-cased text."""
    text = F.col("text").cast("string")
    case_variants = benchmark.select(
        "item_id",
        F.xxhash64(text).alias("item_hash"),
        F.explode(F.array(text, F.lower(text))).alias("text"),
    )
    items = (
        _build_templates(case_variants)
        .withColumn("item_tokens", F.size("template"))
        .filter(F.col("item_tokens") >= rules.min_item_tokens)
    )
    widths = list(range(min(rules.min_item_tokens, rules.window), rules.window + 1))
    return _explode_windows(items, widths).filter(
        F.col("width") == F.least("item_tokens", F.lit(rules.window))
    )


def _build_item_spans(windows: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Extend each window of mostly placeholders into every span with just enough literal words.

    A span is looked up wherever its anchor ``window`` occurs. The anchor contains a literal word
    and starts ``lead`` tokens into the span.
    """
    literals = F.col("literals")
    start = F.col("position")
    end = start + F.col("width")
    literal_positions = F.transform(
        "template", lambda kind, i: F.when(~_is_placeholder(kind), i)
    )
    min_literals = F.least(F.size(literals), F.lit((rules.window + 1) // 2))

    def count_literals_before(limit: Column) -> Column:
        return F.size(F.filter(literals, lambda position: position < limit))

    first_literal_indices = F.sequence(
        F.greatest(count_literals_before(end) - min_literals, F.lit(0)),
        F.least(count_literals_before(start), F.size(literals) - min_literals),
    )
    span_start = F.least(start, F.get(literals, F.col("first_literal")))
    span_end = F.greatest(
        end, F.get(literals, F.col("first_literal") + min_literals - 1) + 1
    )
    anchor = F.least(F.get(literals, F.col("first_literal")), span_end - F.col("width"))
    # A long span extended from deep inside a run of placeholders contains a shorter span that
    # already counts as a leak.
    is_redundant = (
        (count_literals_before(start) == count_literals_before(end))
        & (span_end - span_start > rules.min_tokens)
        & (start > 0)
        & (end < F.col("item_tokens"))
    )
    return (
        windows.filter(_is_mostly_placeholders())
        .withColumn("literals", F.array_compact(literal_positions))
        .filter(F.size(literals) >= _MIN_ITEM_LITERALS)
        .withColumn("first_literal", F.explode(first_literal_indices))
        .filter(~is_redundant)
        .withColumns(
            {
                "window": _window_hash(anchor, rules.window),
                "lead": anchor - span_start,
                "position": span_start,
                "width": span_end - span_start,
            }
        )
        .withColumns(_window_columns())
    )


def _build_item_lookup(segments: DataFrame, *keys: Column | str) -> DataFrame:
    """Deduplicate item windows or spans and materialise them as a lookup table."""
    lookup = segments.select(
        "window",
        *keys,
        "width",
        "item_id",
        "item_hash",
        "item_tokens",
        F.col("position").alias("item_position"),
        F.col("values").alias("item_values"),
        "kinds",
    ).distinct()
    payload_bytes = 2 * (
        F.octet_length(F.array_join("item_values", "")) + 16 * F.col("width")
    )
    return broadcast_if_small(lookup, payload_bytes)


def _extract_document_spans(
    texts: DataFrame, candidates: DataFrame, item_spans: DataFrame
) -> DataFrame:
    """Extract each span around a candidate window once, even if several items need it."""
    span_shapes = broadcast_if_small(
        item_spans.select("window", "lead", "width").distinct()
    )
    spans = (
        candidates.join(span_shapes, "window")
        .withColumn("position", F.col("position") - F.col("lead"))
        .filter(F.col("position") >= 0)
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("position", "width")).alias("spans"))
    )
    spans = broadcast_if_small(spans, 32 * F.size("spans"))
    return (
        _build_templates(texts.select(row_key(), "text").join(spans, "row_key"))
        .select("row_key", "words", "template", F.inline("spans"))
        .withColumns(_window_columns())
        .select("row_key", _span_join_key(), "position", "values")
    )


def _join_item_matches(segments: DataFrame, item_lookup: DataFrame) -> DataFrame:
    return segments.drop("window").join(item_lookup.drop("window", "lead"), "key")


def _find_consistent_alignments(
    matches: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Compute the item positions ``covered`` by each alignment of an item with a document.

    Windows with changed values count only if the alignment's substitutions are consistent: a
    value repeated in the item always maps to the same value, and distinct names stay distinct.
    ``verbatim`` holds the positions that matched unchanged.
    """
    aligned_tokens = F.arrays_zip(
        F.col("kinds").alias("kind"),
        F.col("item_values").alias("old"),
        F.col("values").alias("new"),
    )
    placeholders = F.filter(aligned_tokens, lambda token: _is_placeholder(token.kind))
    is_verbatim = F.col("values") == F.col("item_values")
    positions = F.sequence("item_position", F.col("item_position") + F.col("width") - 1)

    def collect_distinct(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(arrays)))

    def count_duplicates(pairs: Column, field: str) -> Column:
        values = F.transform(pairs, lambda pair: pair[field])
        return F.size(values) - F.size(F.array_distinct(values))

    pairs = F.col("substitutions")
    conflicts = count_duplicates(pairs, "old") + count_duplicates(
        F.filter(pairs, lambda p: p.kind == _NAME), "new"
    )
    is_consistent = F.size(pairs) - conflicts >= rules.min_consistency * F.size(pairs)
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    return (
        matches.groupBy("row_key", "item_id", "item_tokens", "item_hash", shift)
        .agg(
            collect_distinct(positions).alias("matched"),
            collect_distinct(F.when(is_verbatim, positions)).alias("verbatim"),
            collect_distinct(placeholders).alias("substitutions"),
        )
        .withColumn(
            "covered",
            F.when(is_consistent, F.col("matched")).otherwise(F.col("verbatim")),
        )
    )


def _aggregate_leaks(alignments: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Aggregate alignments into a ``leaks`` array for each contaminated document.

    Coverage is combined across alignments because an edit can split one copy into several.
    """
    group_keys = ["row_key", "item_id", "item_tokens"]
    required_tokens = F.least("item_tokens", F.lit(rules.min_tokens))
    leak = named_struct(
        item_id="item_id",
        coverage=F.col("found") / F.col("item_tokens"),
        reparameterised=F.col("found_verbatim") < required_tokens,
    )
    return (
        alignments.withColumn("position", F.explode("covered"))
        .groupBy(*group_keys, "position")
        .agg(
            F.bool_or(F.array_contains("verbatim", F.col("position"))).alias("verbatim")
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("found"), F.count_if("verbatim").alias("found_verbatim")
        )
        .filter(F.col("found") >= required_tokens)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )
