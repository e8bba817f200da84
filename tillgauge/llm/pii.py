"""Personal data in texts: validated formats, and identifiers that bootstrapping finds by their context.

Valid emails, addresses, cards and phone numbers are the seeds. The words around every identifier-like
token form lexical patterns, and patterns and tokens score each other in turns (Riloff and Jones, 1999).
A pattern that mostly stands beside known personal data vouches for the other tokens beside it.
Everything here is built-in functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    explode,
    expr,
    forall,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tillgauge.llm.frames import (
    column,
    digest,
    let,
    lookup_join,
    merge_spans,
    skew_join,
    unique_column_name,
    text_or_empty,
)
from tillgauge.storage import checkpoint

# The seed formats. Possessive quantifiers and the looks behind change no match. They keep a long run
# of letters or digits from taking quadratic time or overflowing the stack.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
PII_KINDS = (*PII_PATTERNS, DISCOVERED_KIND)

# What could be an identifier: 6 to 32 digits in groups, or a token of six or more characters with a digit or an @.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\w@.%+/-])(?:"
    r"[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){5,31}+(?![\p{L}\w@]|[./-]\w)"
    r"|(?=[A-Za-z_.%+/-]*+[0-9@])[\w@][\w@.%+/-]{4,}\w)"
)

# Context is looked for this far on either side, and never beyond the next candidate.
CONTEXT_CHARS = 64

PII_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, confidence: double>>"


def _passes_luhn(digits: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255),
        )
        .when(
            kind == "card", when(length(digits).between(16, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(True)
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """The contexts ``b _``, ``a b _``, ``b _ c`` and ``_ c d``, as far as there are such words."""
    windows = (F.right(before, lit(CONTEXT_CHARS)), F.left(after, lit(CONTEXT_CHARS)))

    def patterns(sides: Column) -> Column:
        a, b = (try_element_at(sides[0], lit(place)) for place in (-2, -1))
        c, d = (try_element_at(sides[1], lit(place)) for place in (1, 2))
        space, slot = lit(" "), lit("_")
        left = concat(b, space, slot)
        right = concat(space, c)
        forms = array(
            left,
            concat(a, space, left),
            concat(left, right),
            concat(slot, right, space, d),
        )
        return array_compact(forms)

    return let(
        array(
            *[regexp_extract_all(lower(side), lit(r"\p{L}+"), 0) for side in windows]
        ),
        patterns,
    )


def find_mentions(docs: DataFrame, text: str = "text") -> DataFrame:
    """``digest, kind, value, start, end, patterns, is_seed`` for the matches in each distinct text.

    These are the valid matches of every format, and the candidates with their lexical patterns.
    A candidate is a seed if it overlaps a valid match.
    """
    body = col("text")

    def scan(kind: str, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = when(size(values) > 0, split(body, pattern))
            return struct(
                lit(kind).alias("kind"), values.alias("value"), gaps.alias("before")
            )

        return let(regexp_extract_all(body, lit(pattern), 0), with_gaps)

    scans = array(
        *[
            scan(kind, pattern)
            for kind, pattern in {
                **PII_PATTERNS,
                DISCOVERED_KIND: _CANDIDATE_PATTERN,
            }.items()
        ]
    )
    is_candidate = col("kind") == DISCOVERED_KIND
    matches = (
        docs.select(text_or_empty(text).alias("text"))
        .filter(body.rlike("[0-9@]"))
        .withColumn("digest", digest(body))
        .select("digest", inline(scans))
        .withColumn("after", expr("slice(before, 2, size(value))"))
        .select(
            "digest",
            "kind",
            posexplode(arrays_zip("value", "before", "after")).alias("number", "match"),
        )
        .filter("match.value IS NOT NULL")
        .select(
            "digest",
            "kind",
            "number",
            "match.value",
            expr("length(match.before) + length(match.value) AS advance"),
            when(
                is_candidate,
                _extract_context_patterns(col("match.before"), col("match.after")),
            ).alias("patterns"),
        )
    )
    # Copies of a text merge before the shuffle, so each window below runs over a single text.
    end = (
        F.sum("advance")
        .over(Window.partitionBy("digest", "kind").orderBy("number"))
        .cast("int")
    )
    placed = matches.distinct().repartition("digest").withColumn("end", end)
    valid = placed.filter(_is_valid(col("kind"), col("value"))).withColumn(
        "start", col("end") - length("value")
    )
    in_text = Window.partitionBy("digest")
    reach = F.max(when(~is_candidate, col("end"))).over(in_text.orderBy("start"))
    upcoming = F.min(when(~is_candidate, col("start"))).over(
        in_text.orderBy(desc("start"))
    )
    is_seed = ((reach > col("start")) | (upcoming < col("end"))).eqNullSafe(True)
    return valid.select(
        "digest", "kind", "value", "start", "end", "patterns", is_seed.alias("is_seed")
    )


def bootstrap_identifiers(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    iterations: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 3,
) -> DataFrame:
    """``value, confidence`` for the seeds, at 1, and for the candidates that trusted patterns vouch for.

    A pattern's confidence is the sum of the confidences of its distinct values over their number plus one.
    It is trusted from ``min_confidence`` on, if ``min_support`` of its values are known. A value takes the
    confidence of its best trusted pattern, so confidence fades with the distance from the seeds.
    ``seeds`` may name further known identifiers in its first column.
    """
    candidates = mentions.filter(col("kind") == DISCOVERED_KIND)
    edges = checkpoint(
        candidates.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    seed_values = candidates.filter("is_seed").select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select(text_or_empty(seeds.columns[0])))
    known = checkpoint(seed_values.distinct().withColumn("confidence", lit(1.0)))
    for _ in range(iterations):
        # Decimals add up alike in any order, so a pattern at the bar falls on the same side in every run.
        total = F.sum(col("confidence").cast("decimal(10, 9)")).cast("double")
        trusted = (
            skew_join(edges, known, ["value"], "left")
            .groupBy("pattern")
            .agg(
                (total / (count("*") + 1)).alias("confidence"),
                count("confidence").alias("support"),
            )
            .filter(
                (col("confidence") >= min_confidence) & (col("support") >= min_support)
            )
        )
        vouched = skew_join(edges, trusted, ["pattern"]).select("value", "confidence")
        known = checkpoint(
            known.union(vouched)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
    return known


def _with_spans(docs: DataFrame, text: str, into: str, options: dict) -> DataFrame:
    mentions = checkpoint(find_mentions(docs, text))
    is_candidate = col("kind") == DISCOVERED_KIND
    discovered = skew_join(
        mentions.filter(is_candidate & ~col("is_seed")),
        bootstrap_identifiers(mentions, **options),
        ["value"],
    )
    found = (
        mentions.filter(~is_candidate)
        .withColumn("confidence", lit(1.0))
        .union(discovered)
    )
    rank = array_position(lit(list(PII_KINDS)), col("kind"))
    ranked = struct(rank, struct("kind", "start", "end", "confidence").alias("span"))
    spans = found.groupBy("digest").agg(
        sort_array(collect_list(ranked))["span"].alias("spans")
    )
    key = unique_column_name(docs, "digest")
    joined = lookup_join(
        docs.withColumn(key, digest(text_or_empty(text))), [col(key)], spans, into
    ).drop(key)
    return joined.withColumn(
        into, coalesce(col(into)["spans"], array().cast(PII_SPANS_TYPE))
    )


def find_pii(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Add ``pii_spans``: structs of ``kind, start, end, confidence``, ordered as ``KINDS`` and then by start.

    Offsets count code points from 0, with exclusive ends. Each format is matched on its own, leftmost and
    without overlaps, and a match that fails its check is dropped; spans of different formats may overlap.
    A discovered identifier is marked wherever it occurs, unless it overlaps such a span. ``options`` go to
    ``bootstrap``.

    Null and empty texts have no spans. Rows are judged by their text alone, and neither copies of a text nor
    repeats of a value add weight to a pattern.
    """
    work = unique_column_name(docs)
    return (
        _with_spans(docs, text, work, options)
        .withColumn("pii_spans", col(work))
        .drop(work)
    )


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """The text with the mask in place of every stretch that the spans cover."""

    def rebuild(parts: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The byte order mark is given so that the decoder takes no character of the text for one.
            piece = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(parts["wide"], start * 4 + 1, (end - start) * 4),
            )
            return decode(piece, "UTF-32")

        starts = array_prepend(parts["cuts"]["end"], 0)
        ends = array_append(parts["cuts"]["start"], length(text))
        return array_join(zip_with(starts, ends, between), mask)

    # At four bytes a character, a piece is found without counting from the start of the text.
    parts = struct(
        encode(text, "UTF-32").alias("wide"), merge_spans(spans).alias("cuts")
    )
    return when(size(spans) > 0, let(parts, rebuild)).otherwise(text)


def redact_pii(
    docs: DataFrame, text: str = "text", mask: str = "[PII]", **options
) -> DataFrame:
    """Replace what ``find_pii`` finds by the mask. Every row stays; a null text stays null."""
    work = unique_column_name(docs)
    return (
        _with_spans(docs, text, work, options)
        .withColumn(text, mask_spans(column(text), col(work), mask))
        .drop(work)
    )
