"""Detect PII with regex rules, then bootstrap further matches from the surrounding context.

Rule matches are the seeds, and every other identifier-like string is a candidate. The words around
seeds and candidates form lexical patterns, and patterns and distinct identifiers form a bipartite
graph. Confidence scores are propagated over this graph: a pattern is trusted if it mostly occurs
with known PII of one kind, and its other identifiers are then labelled with that kind. For example,
the learned context "call me on" detects phone numbers without a country code.

Texts are scanned once, using only built-in functions. All later steps operate on the mentions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gaugeflow import scratch
from gaugeflow.llm.corpus import text_or_empty
from gaugeflow.operators.skew import HotKeys, split_hot_keys_join

PII_KINDS = ("email", "ip", "card", "phone")
_CANDIDATE = "candidate"

# One regex per kind. Possessive quantifiers and lookbehinds do not change the matches. They keep
# matching linear and prevent stack overflows on very long runs of letters or digits.
_PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Six or more digits in groups, or a word of six or more characters containing a digit, @ or _.
    _CANDIDATE: (
        r"(?<![\w.%+@-])(?:[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){5,}+(?![\w@])"
        r"|(?=[A-Za-z.%+-]*+[0-9@_])[\w@][\w.%+@-]{4,}\w)"
    ),
}

# Additive smoothing: every rate is computed as if this many extra non-PII identifiers were seen.
_PRIOR_PSEUDOCOUNT = 2
_CONTEXT_CHARS = 64


def find_personal_data(
    documents: DataFrame,
    min_confidence: float = 0.6,
    min_support: int = 3,
    max_passes: int = 4,
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for every row.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``learned`` and
    ``confidence``. Spans are sorted by start, then in ``PII_KINDS`` order. The rules take the
    leftmost non-overlapping matches of each kind and drop those that fail validation. Learned spans
    never overlap rule-based spans. A pattern is trusted once it occurs with ``min_support``
    distinct known identifiers and its confidence reaches ``min_confidence``. Bootstrapping stops
    when a pass finds nothing new, or after ``max_passes``, which limits semantic drift.

    A null or empty text has no spans. Rows with null or duplicate ids are reported separately, and
    duplicate texts do not increase pattern support. Empty input returns an empty DataFrame.
    """
    matches = scratch.snapshot(_extract_matches(documents))
    mentions = scratch.snapshot(
        _resolve_mentions(matches.filter(col("kind").isNotNull()))
    )
    is_seed = col("kind") != _CANDIDATE
    seeds = mentions.filter(is_seed).withColumn("confidence", lit(1.0))

    known = _bootstrap_identifiers(
        mentions, seeds, min_confidence, min_support, max_passes
    )
    candidates = mentions.filter(~is_seed).drop("kind")
    learned = split_hot_keys_join(
        candidates, known, ["identifier"], spread_by=["row", "start"]
    )

    detections = seeds.withColumn("learned", lit(False))
    detections = detections.unionByName(learned.withColumn("learned", lit(True)))
    span = struct("start", "end", "kind", "learned", "confidence").alias("span")
    sort_key = struct("start", array_position(lit(list(PII_KINDS)), col("kind")), span)
    spans = detections.groupBy("row").agg(
        sort_array(collect_list(sort_key))["span"].alias("spans")
    )
    rows = matches.filter(coalesce("position", lit(0)) == 0).select("row", "doc_id")
    return rows.join(spans.hint("merge"), "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _extract_matches(documents: DataFrame) -> DataFrame:
    """Return one row per regex match with its context, or one null match for a text with none."""
    text = col("text")
    has_digit = col("has_digit")
    prefilters = {
        "email": text.contains("@"),
        "ip": has_digit,
        "card": has_digit,
        "phone": has_digit & text.contains("+"),
        _CANDIDATE: has_digit | text.contains("@") | text.contains("_"),
    }
    matches_by_kind = [
        when(prefilters[kind], _match_with_context(text, kind)).otherwise(array())
        for kind in _PII_REGEXES
    ]
    rows = documents.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        text_or_empty().alias("text"),
        text_or_empty().rlike("[0-9]").alias("has_digit"),
    )
    exploded = posexplode_outer(concat(*matches_by_kind)).alias("position", "match")
    return rows.select("row", "doc_id", exploded).select(
        "row", "doc_id", "position", "match.*"
    )


def _match_with_context(text: Column, kind: str) -> Column:
    def with_context(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(_PII_REGEXES[kind]), 0),
            lambda value, index: struct(
                lit(kind).alias("kind"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    # Bind the gaps to a lambda variable so the text is split once rather than on every reference.
    return flatten(transform(array(split(text, _PII_REGEXES[kind])), with_context))


def _resolve_mentions(matches: DataFrame) -> DataFrame:
    """Compute match offsets, and keep valid seeds and the candidates that do not overlap them."""
    length, kind = F.length("value"), col("kind")
    kind_window = Window.partitionBy("row", "kind").orderBy("position")
    valid_matches = (
        matches.repartition("row")
        .withColumn("end", F.sum(col("gap") + length).over(kind_window))
        .withColumn("start", col("end") - length)
        .filter(_is_valid_match(kind, col("value")))
    )
    start = col("start")
    end = col("end")
    is_seed = kind != _CANDIDATE
    doc_window = Window.partitionBy("row")
    prev_seed_end = F.max(when(is_seed, end)).over(doc_window.orderBy(start))
    next_seed_start = F.min(when(is_seed, start)).over(doc_window.orderBy(start.desc()))
    overlaps = coalesce((prev_seed_end > start) | (next_seed_start < end), lit(False))
    return (
        valid_matches.withColumn("overlaps", overlaps)
        .filter(is_seed | ~col("overlaps"))
        .select(
            "row",
            "kind",
            "start",
            "end",
            lower("value").alias("identifier"),
            _context_patterns(col("before"), col("after")).alias("patterns"),
        )
    )


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    ipv4_regex = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
    return (
        when(kind == "ip", value.rlike(ipv4_regex))
        .when(
            kind == "card", when(F.length(digits).between(14, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build digit-masked patterns: previous word, previous two, one on each side, and next two."""

    def tokenize(context: Column) -> Column:
        masked = regexp_replace(lower(context), "[0-9]+", "0")
        return regexp_extract_all(masked, lit(r"\S+"), 0)

    left = reverse(tokenize(before))
    right = tokenize(after)
    space, placeholder = lit(" "), lit(" _ ")
    return array_compact(
        array(
            concat(get(left, 0), placeholder),
            concat(get(left, 1), space, get(left, 0), placeholder),
            concat(get(left, 0), placeholder, get(right, 0)),
            concat(placeholder, get(right, 0), space, get(right, 1)),
        )
    )


def _bootstrap_identifiers(
    mentions: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    min_support: int,
    max_passes: int,
) -> DataFrame:
    """Return ``kind`` and ``confidence`` for each seed or learned ``identifier``."""
    with scratch.workspace() as stage:
        edges = mentions.select("identifier", explode("patterns").alias("pattern"))
        edges = stage(edges.distinct())
        hot_identifiers = HotKeys(edges, ["identifier"])
        hot_patterns = HotKeys(edges, ["pattern"])
        total_identifiers = mentions.select("identifier").distinct().count()

        known, previous_count = stage(_select_most_likely_kind(seeds)), 0
        for _ in range(max_passes):
            totals = (
                known.groupBy("kind").agg(F.count("*"), F.sum("confidence")).collect()
            )
            known_count = sum(count for _, count, _ in totals)
            if known_count == previous_count:
                break
            labelled_edges = hot_identifiers.join(
                edges, known, "left", spread_by=["pattern"]
            )
            patterns = _score_patterns(
                labelled_edges,
                {kind: total for kind, _, total in totals},
                total_identifiers,
            )
            trusted = patterns.filter(
                (col("support") >= min_support) & (col("confidence") >= min_confidence)
            )
            inferred = hot_patterns.join(edges, trusted, spread_by=["identifier"])
            known = stage(
                _select_most_likely_kind(
                    known.unionByName(inferred.select(*known.columns))
                )
            )
            previous_count = known_count
        return scratch.snapshot(known)


def _score_patterns(
    labelled_edges: DataFrame, confidence_sums: dict[str, float], total_identifiers: int
) -> DataFrame:
    """Score each pattern and kind by the normalised gain in that kind's rate over the background.

    A generic pattern such as "the _" has the same distribution as the rest of the corpus, so it
    scores 0 even when nearly all identifiers are of one kind.
    """
    edge_count = F.count("*")

    def score_kind(kind: str) -> Column:
        is_kind = col("kind") == kind
        evidence = F.sum(when(is_kind, col("confidence")).otherwise(0.0))
        pattern_rate = evidence / (edge_count + _PRIOR_PSEUDOCOUNT)
        background_rate = (confidence_sums.get(kind, 0.0) - evidence) / (
            total_identifiers - edge_count + _PRIOR_PSEUDOCOUNT
        )
        return struct(
            lit(kind).alias("kind"),
            count_if(is_kind).alias("support"),
            F.round((pattern_rate - background_rate) / (1 - background_rate), 6).alias(
                "confidence"
            ),
        )

    scores = labelled_edges.groupBy("pattern").agg(
        array(*map(score_kind, PII_KINDS)).alias("scores")
    )
    return scores.select("pattern", inline("scores"))


def _select_most_likely_kind(predictions: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return predictions.groupBy("identifier").agg(best).select("identifier", "best.*")
