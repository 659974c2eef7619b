"""Finding and masking personal data, and the terms that give it away, with built-in expressions only.

Patterns find the protected entities: mail addresses, IP addresses, card and phone numbers. Masking those is not
enough if a word that stays, such as a rare name, points to one. So the corpus is asked how much each term t tells
about each entity c, as the share of c's information content that their pointwise mutual information reaches
(Sánchez and Batet, 2016):

    disclosure = PMI(c; t) / IC(c) = 1 + log P(c | t) / -log P(c)

Terms above one threshold are generalised to their kind, and above a second one removed, wherever they occur.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainloom.llm.corpus import stage, sanitize_text
from strainloom.llm.expressions import let, prefix_scan, total
from strainloom.llm.words import UNSPACED_SCRIPT_RANGES
from strainloom.operators.joins import join_skewed, never_broadcast

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
# A short number between white space, such as a page number, that is no part of a card or phone number.
ISOLATED_NUMBER_PATTERN = (
    r"[0-9](?<!\S.)(?<![0-9().-]\s.)[0-9]{0,8}+(?!\S|\s++[0-9().-])"
)
CHUNK_CHARS = 128
GENERALISED, REMOVED = "generalised", "removed"


@dataclass(frozen=True)
class DisclosureThresholds:
    """When a term gives an entity away.

    A term accompanies an entity within `window` characters. The evidence for a pair is the number of different
    texts that it is seen in. Texts that are equal but for lone numbers are copies, and count once in every probability.
    Pairs below `min_evidence` are taken for chance. Up to `max_broadcast` suspects are broadcast, at eight bytes each.
    In scripts without spaces, all overlapping sequences of `gram_lengths` characters are terms.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_evidence: int = 3
    window: int = 120
    max_broadcast: int = 2_000_000
    gram_lengths: tuple[int, ...] = (2, 3)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    digits = F.split(F.reverse(_extract_digits(match)), "").cast("array<int>")
    weighted = F.transform(
        digits,
        lambda digit, at: digit
        + at % 2 * F.when(digit > 4, digit - 9).otherwise(digit),
    )
    return F.length(_extract_digits(match)).between(14, 19) & (
        total(weighted) % 10 == 0
    )


class EntityPattern(NamedTuple):
    """An entity's pattern, a test that each match has to pass, and a character that every match holds."""

    regex: str
    accepts: Callable[[Column], Column]
    needs: str = ""


# Possessive repeats and the checks of what precedes a match change no match. They keep the search linear in time
# and flat on the stack.
ENTITY_PATTERNS = {
    "email": EntityPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        "@",
    ),
    "ip": EntityPattern(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address, "."
    ),
    "card": EntityPattern(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": EntityPattern(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        "+",
    ),
}
SPAN_KINDS = (*ENTITY_PATTERNS, GENERALISED, REMOVED)


def _make_span(start: Column, end: Column, kind: str) -> Column:
    """A span that sorts by its start and then by the order of `KINDS`."""
    rank = F.lit(SPAN_KINDS.index(kind))
    return F.struct(
        start.alias("start"),
        rank.alias("rank"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
    )


def _find_spans(
    text: Column,
    regex: str,
    span: Callable[[Column, Column, Column], Column],
    is_gram: bool = False,
) -> Column:
    """The spans that `span(match, start, end)` makes of the matches; it returns null to drop one."""

    def advance(match: Column) -> Column:
        return F.lit(1) if is_gram else F.length(match)

    def placed(match: Column, reached: Column) -> Column:
        return span(match, start := reached - advance(match), start + F.length(match))

    def locate(matches: Column) -> Column:
        steps = F.zip_with(
            F.split(text, regex),
            matches,
            lambda gap, match: F.length(gap) + advance(match),
        )
        reached = prefix_scan(
            F.slice(steps, 1, F.size(matches)), lambda before, step: before + step
        )
        return F.when(
            F.size(matches) > 0, F.array_compact(F.zip_with(matches, reached, placed))
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), int(is_gram)), locate)


def _apply_term_patterns(
    text: Column,
    limits: DisclosureThresholds,
    words: Callable[[str], Column],
    grams: Callable[[str], Column],
) -> Column:
    """What `words` finds with the class of a word's characters, and `grams` with patterns that look ahead at n-grams.

    Most texts have no script without spaces. One cheap range rules those out, and they need only the simpler class.
    """
    patterns = (
        f"(?=([{UNSPACED_SCRIPT_RANGES}&&[{TERM_CHARACTERS}]]{{{length}}}))."
        for length in limits.gram_lengths
    )
    both = F.concat(
        words(f"[{TERM_CHARACTERS}&&[^{UNSPACED_SCRIPT_RANGES}]]"),
        *map(grams, patterns),
    )
    has_unspaced = text.rlike(r"[\x{0E00}-\x{3FFFF}]") & text.rlike(
        f"[{UNSPACED_SCRIPT_RANGES}]"
    )
    return F.when(has_unspaced, both).otherwise(words(f"[{TERM_CHARACTERS}]"))


def _extract_terms(
    text: Column, limits: DisclosureThresholds, is_cut: bool = False
) -> Column:
    """All occurrences of terms, in lower case. If the text `is_cut` from a longer one, words at its ends are not."""

    def words(character: str) -> Column:
        pattern = (
            rf"(?<!{character})(?!\A){character}++(?!\z)" if is_cut else f"{character}+"
        )
        return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)

    return _apply_term_patterns(
        text,
        limits,
        words,
        lambda pattern: F.regexp_extract_all(text, F.lit(pattern), 1),
    )


def find_entity_spans(text: Column) -> Column:
    """The accepted ones of each kind's leftmost non-overlapping matches, sorted; positions count code points."""

    def of_kind(kind: str, pattern: EntityPattern) -> Column:
        found = _find_spans(
            text,
            pattern.regex,
            lambda match, *bounds: F.when(
                pattern.accepts(match), _make_span(*bounds, kind)
            ),
        )
        return F.when(text.contains(pattern.needs), found).otherwise(F.array())

    return F.sort_array(
        F.concat(*(of_kind(kind, pattern) for kind, pattern in ENTITY_PATTERNS.items()))
    )


def _split_into_chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Part of a text that was cut into `_chunks`. On the text itself, `substring` would walk from its start."""
    start = F.greatest(start, F.lit(0))
    length = F.greatest(end - start, F.lit(0))
    covering = F.slice(
        chunks,
        (start / CHUNK_CHARS).cast("int") + 1,
        (length / CHUNK_CHARS).cast("int") + 2,
    )
    return F.substring(F.array_join(covering, ""), start % CHUNK_CHARS + 1, length)


def _extract_mentions(texts: DataFrame, limits: DisclosureThresholds) -> DataFrame:
    """`content`, `entity` and the `terms` around it, for every entity span."""
    window = limits.window

    def mention(chunks: Column, span: Column) -> Column:
        start, end = span["start"] + 1, span["end"] + 1
        value = _chunked_substring(chunks, start, end)
        value = F.when(
            span["kind"].isin("card", "phone"), _extract_digits(value)
        ).otherwise(F.lower(value))
        around = F.concat_ws(
            " ",
            _chunked_substring(chunks, start - window, start),
            _chunked_substring(chunks, end, end + window),
        )
        terms = let(
            around, lambda context: _extract_terms(context, limits, is_cut=True)
        )
        return F.struct(
            F.xxhash64(span["kind"], value).alias("entity"), terms.alias("terms")
        )

    def mentions(spans: Column) -> Column:
        padded = _split_into_chunks(F.concat(F.lit(" "), "text", F.lit(" ")))
        found = let(
            padded,
            lambda chunks: F.transform(spans, lambda span: mention(chunks, span)),
        )
        return F.when(F.size(spans) > 0, found)

    return texts.select(
        "content", F.inline(let(find_entity_spans(F.col("text")), mentions))
    )


def _find_candidate_terms(mentions: DataFrame, min_evidence: int) -> DataFrame:
    """`term` (a hash), `evidence` and `entity_texts` for the pairs of a term and an entity with enough evidence."""
    pairs = (
        mentions.select("entity", "content", F.explode("terms").alias("term"))
        .groupBy("entity", F.xxhash64("term").alias("term"))
        .agg(F.count_distinct("content").alias("evidence"))
        .filter(F.col("evidence") >= min_evidence)
    )
    entities = mentions.groupBy("entity").agg(
        F.count_distinct("content").alias("entity_texts")
    )
    return join_skewed(pairs, entities, "entity").drop("entity").distinct()


def _find_term_occurrences(
    texts: DataFrame, wanted: DataFrame, limits: DisclosureThresholds
) -> DataFrame:
    """`key`, `content` and `term` for every occurrence of the terms of a stored table."""
    is_small = wanted.count() <= limits.max_broadcast
    wanted = wanted.select("term").distinct()
    terms = F.explode(_extract_terms(F.col("text"), limits)).alias("term")
    uses = texts.select("key", "content", terms).withColumn("term", F.xxhash64("term"))
    return join_skewed(
        uses, F.broadcast(wanted) if is_small else never_broadcast(wanted), "term"
    )


def _find_identifying_terms(
    texts: DataFrame, limits: DisclosureThresholds
) -> DataFrame:
    """`key` and `risks`, a map from the hash of a term to its disclosure, for the rows that hold a revealing term.

    Most suspects are common words. A sketch of their texts, which tasks merge, clears those that would be harmless
    at even half its estimate. Only for the others are the texts listed and counted exactly.
    """
    suspects = stage(
        _find_candidate_terms(
            stage(_extract_mentions(texts, limits)), limits.min_evidence
        )
    )
    information = F.log(
        F.lit(texts.select("content").distinct().count() + 1) / F.col("entity_texts")
    )
    disclosure = (
        1
        + F.log(F.least(F.col("evidence") / F.col("term_texts"), F.lit(1.0)))
        / information
    )

    def revealing(uses: DataFrame, term_texts: Column) -> DataFrame:
        counted = join_skewed(
            suspects, uses.groupBy("term").agg(term_texts.alias("term_texts")), "term"
        )
        worst = counted.groupBy("term").agg(F.max(disclosure).alias("disclosure"))
        return worst.filter(F.col("disclosure") >= limits.generalise_at)

    doubtful = stage(
        revealing(
            _find_term_occurrences(texts, suspects, limits),
            F.approx_count_distinct("content") / 2,
        )
    )
    uses = stage(_find_term_occurrences(texts, doubtful, limits).distinct())
    risks = revealing(uses, F.count_distinct("content"))
    entries = F.collect_set(F.struct("term", "disclosure"))
    return stage(
        join_skewed(uses, risks, "term")
        .groupBy("key")
        .agg(F.map_from_entries(entries).alias("risks"))
    )


def _add_term_spans(
    text: Column, spans: Column, risks: Column, limits: DisclosureThresholds
) -> Column:
    def term_span(match: Column, start: Column, end: Column) -> Column:
        risk = F.try_element_at(risks, F.xxhash64(F.lower(match)))
        removed, generalised = (
            _make_span(start, end, kind) for kind in (REMOVED, GENERALISED)
        )
        return F.when(risk >= limits.remove_at, removed).when(
            risk.isNotNull(), generalised
        )

    def outside_entities(ordered: Column) -> Column:
        def stays(span: Column, covered_to: Column) -> Column:
            return span["kind"].isin(*ENTITY_PATTERNS) | (
                span["end"] > F.coalesce(covered_to, F.lit(0))
            )

        reached = prefix_scan(ordered["end"], F.greatest)
        return let(
            reached,
            lambda ends: F.filter(
                ordered, lambda span, at: stays(span, F.get(ends, at - 1))
            ),
        )

    find = partial(_find_spans, text, span=term_span)
    terms = _apply_term_patterns(
        text,
        limits,
        lambda character: find(f"{character}+"),
        partial(find, is_gram=True),
    )
    merged = let(F.sort_array(F.concat(spans, terms)), outside_entities)
    return F.when(risks.isNull(), spans).otherwise(merged)


def _mask_spans(text: Column, spans: Column) -> Column:
    """The text without the characters that any span covers, and with labels, of which overlapping terms share one."""

    def label(chunks: Column, span: Column) -> Column:
        term = _chunked_substring(chunks, span["start"], span["end"])
        general = (
            F.when(term.rlike(r"\p{N}"), "[NUMBER]")
            .when(term.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[TERM]")
        )
        entity = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return (
            F.when(span["kind"] == REMOVED, "")
            .when(span["kind"] == GENERALISED, general)
            .otherwise(entity)
        )

    def rewrite(chunks: Column, reached: Column) -> Column:
        def piece(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(reached, at - 1), F.lit(0))
            before = _chunked_substring(chunks, done, span["start"])
            has_label = F.when(
                span["kind"].isin(*ENTITY_PATTERNS), span["end"] > done
            ).otherwise(span["start"] >= done)
            return F.when(has_label, F.concat(before, label(chunks, span)))

        rest = _chunked_substring(chunks, F.array_max(reached), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    reached = prefix_scan(spans["end"], F.greatest)
    rewritten = let(
        _split_into_chunks(text),
        lambda chunks: let(reached, lambda ends: rewrite(chunks, ends)),
    )
    return F.when(F.size(spans) == 0, text).otherwise(rewritten)


def _detect_and_mask_pii(docs: DataFrame, limits: DisclosureThresholds) -> DataFrame:
    """Each `row` without its text, its `spans`, and its masked `text`, which stays null if it was."""
    others = F.col("row").withField("text", F.lit(None).cast("string"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    rows = rows.select(
        others.alias("row"),
        F.isnull("text").alias("missing"),
        sanitize_text().alias("text"),
    )
    content = F.xxhash64(F.regexp_replace("text", ISOLATED_NUMBER_PATTERN, "0"))
    rows = rows.withColumns(
        {"content": content, "key": F.xxhash64("row.doc_id", F.xxhash64("text"))}
    )
    text = F.col("text")
    found = let(
        find_entity_spans(text),
        lambda spans: _add_term_spans(text, spans, F.col("risks"), limits),
    )
    joined = join_skewed(
        rows, _find_identifying_terms(rows, limits), "key", "left"
    ).withColumn("spans", found)
    return joined.select(
        "row",
        "spans",
        F.when(~F.col("missing"), _mask_spans(text, F.col("spans"))).alias("text"),
    )


def find_personal_data(
    docs: DataFrame, limits: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """`doc_id`, `spans` (with `kind`, `start` and `end` in code points) and the masked `text` for every input row.

    An entity becomes a label such as [EMAIL], a generalised term [NAME], [NUMBER] or [TERM], and a removed term
    nothing. Spans of different kinds may overlap, and ties in `start` follow the order of `KINDS`. A null text has
    no spans and stays null, texts of any length are searched whole, and rows with a null or repeated `doc_id` are
    treated like any other, though copies are evidence only once. Other columns are ignored, and no rows
    give no rows.
    """
    spans = F.transform("spans", lambda span: span.dropFields("rank"))
    return _detect_and_mask_pii(docs.select("doc_id", "text"), limits).select(
        "row.doc_id", spans.alias("spans"), "text"
    )


def mask_personal_data(
    docs: DataFrame, limits: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """All rows and columns, with `text` masked as by `find_personal_data`."""
    return (
        _detect_and_mask_pii(docs, limits)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )
