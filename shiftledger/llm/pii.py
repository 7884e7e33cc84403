"""Personal data in texts, found by weak supervision. All work on rows is done by SQL functions.

One pass counts how the labelers vote on the candidates of the whole corpus. From those counts, expectation-
maximisation estimates how reliable each labeler is for each kind, and a span classifier is trained. That classifier
is a column expression, so finding and redacting need no shuffle.
"""

from collections.abc import Callable, Mapping
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from shiftledger.llm.arrays import index_range, let, merge_spans, prefix_scan
from shiftledger.llm.frames import null_to_empty, select_texts
from shiftledger.llm.pii_labelers import (
    CONTEXT_CHARACTERS,
    DIGIT,
    PII_KINDS,
    LABELERS,
    EXTRA_FEATURES,
    PiiKind,
    extra_features,
)
from shiftledger.llm.weak_supervision import SpanClassifier

PiiModel = Mapping[str, SpanClassifier]


def fit_pii_model(docs: DataFrame) -> PiiModel:
    """A classifier for each kind, from all candidates in the documents. Without any, all labelers count the same."""
    candidates = select_texts(docs).select(inline(_extract_candidates(col("text"))))
    cells = sorted(candidates.groupBy("kind", "valid", "features").count().collect())

    def fit(kind: PiiKind) -> SpanClassifier:
        rows = [
            [cell["count"], cell.valid, *cell.features]
            for cell in cells
            if cell.kind == kind.name
        ]
        table = np.array(rows, float).reshape(
            -1, 2 + len(LABELERS) + len(EXTRA_FEATURES)
        )
        votes, features = np.hsplit(table[:, 2:], [len(LABELERS)])
        return SpanClassifier.fit(
            votes, features, certain=table[:, 1] > 0, counts=table[:, 0]
        )

    return {kind.name: fit(kind) for kind in PII_KINDS}


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """One row per input row: `doc_id` and its `spans` of personal data.

    A span has a `start` and an exclusive `end` in code points, a `kind`, and is `valid` if it passes its kind's
    formal test; the others are there because the classifier accepts them. Spans of different kinds may overlap. They
    are ordered by start, and on a tie as `KINDS` lists them.

    A null or empty text has no spans, and a long one is searched whole. Null and repeated ids are passed on, an
    empty table gives no rows, and other columns are ignored.
    """
    return select_texts(docs).select(
        "doc_id", _detect_spans(col("text"), model).alias("spans")
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """The documents with each span of `find_pii` replaced by its kind, as in `[EMAIL]`.

    Overlapping spans become one, named after the first. A null text stays null, and all other columns are unchanged.
    """

    def replace(spans: Column, characters: Column) -> Column:
        def kept(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def up_to_end_of(span: Column, number: Column) -> Column:
            lead = kept(zeroifnull(get(spans, number - 1)["end"]), span["start"])
            return concat(lead, lit("["), upper(span["kind"]), lit("]"))

        tail = kept(element_at(spans, -1)["end"], size(characters))
        return concat(array_join(transform(spans, up_to_end_of), ""), tail)

    def redacted(spans: Column) -> Column:
        # An array of characters can be sliced at any offset in constant time, unlike a UTF-8 string.
        replaced = let(split("text", ""), lambda characters: replace(spans, characters))
        return when(size(spans) > 0, replaced).otherwise(col("text"))

    return docs.withColumn(
        "text",
        let(
            merge_spans(
                _detect_spans(null_to_empty(col("text")), model), touching=False
            ),
            redacted,
        ),
    )


def _detect_spans(text: Column, model: PiiModel) -> Column:
    weights = expr(
        f"array({', '.join(_double_array_sql(model[kind.name].weights) for kind in PII_KINDS)})"
    )
    biases = expr(_double_array_sql([model[kind.name].bias for kind in PII_KINDS]))

    def accepted(candidate: Column) -> Column:
        terms = zip_with(
            candidate["features"],
            weights[candidate["order"]],
            lambda value, weight: value * weight,
        )
        return candidate["valid"] | (
            aggregate(terms, biases[candidate["order"]], lambda done, term: done + term)
            > 0
        )

    def span(candidate: Column) -> Column:
        return struct(
            *(candidate[name].alias(name) for name in ("start", "end", "kind", "valid"))
        )

    return transform(sort_array(F.filter(_extract_candidates(text), accepted)), span)


def _double_array_sql(values: list[float]) -> str:
    return f"array({', '.join(f'{value:.6f}D' for value in values)})"


def _extract_candidates(text: Column) -> Column:
    """All candidates in a text: `start`, the `order` and name of the `kind`, `end`, `valid` and `features`."""

    def search(has_digit: Column) -> Column:
        def matches(kind: PiiKind) -> Column:
            def with_gaps(found: Column) -> Column:
                gaps = split(text, kind.pattern).alias("gaps")
                return when(size(found) > 0, struct(found.alias("found"), gaps))

            clue = has_digit if kind.clue == DIGIT else text.contains(kind.clue or "")
            return when(
                clue, let(regexp_extract_all(text, lit(kind.pattern), 0), with_gaps)
            )

        return array(*map(matches, PII_KINDS))

    located = flatten(transform(let(text.rlike("[0-9]"), search), _locate_matches))
    return transform(located, _featurize_match)


def _locate_matches(matches: Column, order: Column) -> Column:
    """The offsets and surroundings of one kind's matches, from their lengths and those of the gaps between them."""
    found, gaps = matches["found"], matches["gaps"]
    numbers = index_range(size(found))
    shortest = lit([kind.shortest for kind in PII_KINDS])[order]

    def located(at: Column, ends: Column) -> Column:
        return struct(
            (ends[at] - length(found[at])).alias("start"),
            order.alias("order"),
            ends[at].alias("end"),
            found[at].alias("value"),
            right(gaps[at], lit(CONTEXT_CHARACTERS)).alias("before"),
            left(
                concat(left(gaps[at + 1], lit(2)), null_to_empty(get(found, at + 1))),
                lit(2),
            ).alias("after"),
        )

    long_enough = F.filter(numbers, lambda at: length(found[at]) >= shortest)
    all_ends = prefix_scan(
        transform(numbers, lambda at: length(gaps[at]) + length(found[at])), add
    )
    return let(
        all_ends, lambda ends: transform(long_enough, lambda at: located(at, ends))
    )


def _featurize_match(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def by_kind(expression: Callable[[PiiKind], Column]) -> Column:
        return coalesce(
            *(
                when(match["order"] == order, expression(kind))
                for order, kind in enumerate(PII_KINDS)
            )
        )

    def described(valid: Column) -> Column:
        votes = by_kind(lambda kind: array(*kind.votes(value, valid, before, after)))
        return struct(
            *(match[name].alias(name) for name in ("start", "order", "end")),
            by_kind(lambda kind: lit(kind.name)).alias("kind"),
            valid.alias("valid"),
            concat(votes, array(*extra_features(value, before, after))).alias(
                "features"
            ),
        )

    return let(by_kind(lambda kind: kind.is_valid(value)), described)
