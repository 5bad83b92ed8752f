"""Sentence-based licence detection (German, Manabe and Inoue, 2010) in one pass with no shuffle.

Each text is split into sentences, each normalised sentence is mapped to a known identifier, and
the identifier sequence is matched against a catalog's ordered rules.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from cohortlake.functions.columns import any_of
from cohortlake.functions.json_text import typed_literal
from cohortlake.llm.licenses.catalog import BUILT_IN, CATEGORIES, Catalog, Rule
from cohortlake.llm.support.corpus import Corpus

UNKNOWN = "Unknown"
_UNRELATED_MARKER = "-"

_COMMENT_MARKER_PATTERN = r"(?m)^[ \t]*(?:/[/*]+|\*+/?|[#;%>]+|--|<!--)"
# Periods and colons that do not end a sentence.
_FALSE_SENTENCE_END_PATTERN = (
    r"(?i)\b(v|ver|inc|ltd|corp|e\.g|i\.e)\.|(?m)(^[ \t]*licen[cs]e|-identifier):"
)
# Lines are often wrapped, so a line break ends a sentence only before a blank line or a
# common sentence opener.
_SENTENCE_END_PATTERN = (
    r"""[.!?:]["')]?(?:\s|$)|\n(?=[ \t\r]*(?:\n|Copyright|Licen[cs]e[d ]+[^.\s]|SPDX|Released"""
    r"""|Distributed|Permission|Redistribution|Neither|All [Rr]ights|This |The ))"""
)


def scan_licenses(docs: DataFrame, catalog: Catalog = BUILT_IN) -> DataFrame:
    """Detect the licences declared in the full text of each document.

    Returns ``doc_id``, the sorted distinct ``licenses``, their most restrictive ``category``, and
    the identifiers of all licence-related ``sentences`` in text order. If no licence matches, the
    category is ``unknown`` when such a sentence exists and ``none`` otherwise.

    Null and empty texts get the category ``none``. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    df = Corpus(docs).rows
    df = _with_column_evaluated_once(df, lowered=lower("text"))
    sentences = when(
        _has_keyword(col("lowered"), catalog), normalize_sentences(col("text"))
    )
    sentence_ids = transform(
        sentences, lambda sentence: _classify_sentence(sentence, catalog)
    )
    df = _with_column_evaluated_once(
        df, identifiers=coalesce(sentence_ids, array())
    ).drop("text", "lowered")
    sequence = concat(lit(" "), array_join("identifiers", " "), lit(" "))
    rewritten = reduce(_apply_rule, enumerate(catalog.rules), sequence)
    rule_indices = regexp_extract_all(rewritten, lit(r" #(\d+)"))
    rule_indices = when(size("identifiers") > 0, rule_indices).otherwise(array())
    df = _with_column_evaluated_once(
        df, matched=transform(rule_indices, lambda i: _outcomes(catalog)[i.cast("int")])
    )
    has_grant = exists("matched", lambda rule: ~rule["fallback"])
    grants = when(has_grant, F.filter("matched", lambda rule: ~rule["fallback"]))
    df = _with_column_evaluated_once(df, found=coalesce(grants, "matched"))
    license_sentence_ids = array_remove("identifiers", _UNRELATED_MARKER)
    strictest_category = get(lit(list(CATEGORIES)), array_max("found.strictness"))
    default_category = when(size(license_sentence_ids) > 0, "unknown").otherwise("none")
    return df.select(
        "doc_id",
        sort_array(array_distinct("found.license")).alias("licenses"),
        coalesce(strictest_category, default_category).alias("category"),
        license_sentence_ids.alias("sentences"),
    )


def normalize_sentences(text: Column) -> Column:
    """Split text into normalised sentences, dropping comment markers and list numbering."""
    cleaned_text = regexp_replace(
        regexp_replace(text, _COMMENT_MARKER_PATTERN, ""),
        _FALSE_SENTENCE_END_PATTERN,
        "$1$2 ",
    )

    def normalize(sentence: Column) -> Column:
        words = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " "))
        return replace(words, lit("licenc"), lit("licens"))

    sentences = transform(split(cleaned_text, _SENTENCE_END_PATTERN), normalize)
    return F.filter(sentences, lambda sentence: length(sentence) > 2)


def _with_column_evaluated_once(df: DataFrame, **column: Column) -> DataFrame:
    """Add a column via a generator so it is evaluated once, however often it is referenced."""
    ((name, value),) = column.items()
    return df.withColumn(name, explode(array(value)))


def _has_keyword(lowercase_text: Column, catalog: Catalog) -> Column:
    return any_of(lowercase_text.contains(keyword) for keyword in catalog.keywords)


def _classify_sentence(sentence: Column, catalog: Catalog) -> Column:
    identifier = when(~_has_keyword(sentence, catalog), _UNRELATED_MARKER)
    for name, pattern in catalog.sentences.items():
        identifier = identifier.when(sentence.rlike(rf"\b(?:{pattern})\b"), name)
    return identifier.otherwise(UNKNOWN)


def _apply_rule(sequence: Column, numbered_rule: tuple[int, Rule]) -> Column:
    """Replace each match with the rule's index so later rules cannot match those sentences."""
    rule_index, rule = numbered_rule
    pattern_parts = (
        rf"(?: \Q{name.rstrip('?')}\E(?= ))" + "?" * name.endswith("?")
        for name in rule.sentences.split()
    )
    return regexp_replace(sequence, "".join(pattern_parts), f" #{rule_index}")


def _outcomes(catalog: Catalog) -> Column:
    outcomes = [
        {
            "license": r.license,
            "strictness": CATEGORIES.index(r.category),
            "fallback": r.fallback,
        }
        for r in catalog.rules
    ]
    return typed_literal(
        outcomes, "array<struct<license: string, strictness: int, fallback: boolean>>"
    )
