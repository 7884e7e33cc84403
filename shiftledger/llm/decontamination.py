"""Passages of benchmark items in training documents, found by winnowing. All work is done by SQL functions.

Of the k-grams inside each window of words, the one with the least hash is a fingerprint. Neighbouring windows mostly
agree on it, so few are kept. A window that a document shares with an item has the same fingerprint in both, which is
why no shared span of a window's length is missed. The fingerprints of both sides are joined. Each hit is extended
to the windows that may have chosen it, those are confirmed word by word, and confirmed windows merge into spans.
An item that is shorter than a window is a single k-gram, and so its own fingerprint.

Words are the runs of ASCII letters, digits and all characters beyond ASCII, with A to Z lower-cased.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shiftledger.llm.arrays import index_range, let, merge_spans
from shiftledger.llm.frames import (
    BROADCAST_ROWS,
    DOC_KEY,
    broadcast_if_small,
    join_on_doc_key,
    null_to_empty,
    select_texts,
    with_text_hash,
    exclude_documents,
)
from shiftledger.operators.joins import lookup_join
from shiftledger.sources.staging import stage

# Java looks a named class up in a table, whereas it tests a list of ranges one by one.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]++"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Every occurrence in a document of `window` consecutive words of an item, or of a whole item that has fewer.

    `benchmark` has `item_id` and `text`. `gram` is the k of the k-grams; it affects the cost and never the result.
    Returns one row per input row: `doc_id`, `n_words`, the `spans` of hit words (`start` from 0, exclusive `end`),
    their number `n_hit`, and the sorted `item_ids` that occur.

    A null or empty text has no words, on either side, and a long one is searched whole. A window that several items
    have counts for each of them. Repeated items change nothing, and one with a null id hits words but is not listed.
    Rows with a null or repeated id each get the result for their own text. Without items nothing is hit, an empty
    table gives no rows, and other columns are ignored.
    """
    texts = select_texts(docs)
    occurrences, item_windows = _find_matching_windows(texts, benchmark, window, gram)
    items_hit = lookup_join(
        stage(occurrences.select(*DOC_KEY, "words").distinct()).rows,
        item_windows,
        ["words"],
    )
    sizes = with_text_hash(texts).select(
        *DOC_KEY, regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("n_words")
    )
    facts = sizes
    for more in (
        occurrences.select(*DOC_KEY, struct("start", "end").alias("span")),
        items_hit.drop("words"),
    ):
        facts = facts.unionByName(more, allowMissingColumns=True)
    results = facts.groupBy(*DOC_KEY).agg(
        count("n_words").cast("int").alias("copies"),
        F.max("n_words").alias("n_words"),
        sort_array(collect_set("span")).alias("windows"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda done, span: done + span["end"] - span["start"],
    )
    return (
        results.withColumn("spans", merge_spans(col("windows"), touching=True))
        .select(
            "doc_id", "n_words", "spans", n_hit.alias("n_hit"), "item_ids", "copies"
        )
        .withColumn("copies", explode(array_repeat(lit(True), col("copies"))))
        .drop("copies")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The documents in which `find_contamination` hits no word, with all their columns."""
    occurrences, _ = _find_matching_windows(select_texts(docs), benchmark, window, gram)
    return exclude_documents(docs, occurrences)


def winnow(worded: DataFrame, window: int, gram: int) -> DataFrame:
    """Replace each row's list of `words` by a row per `fingerprint`, with the `first` window that chose it.

    A window that gives no row has the fingerprint of the last one that did, which is at most `window - gram` before.
    """
    starts = index_range(size("words") - gram + 1)
    grams = transform(
        starts,
        lambda at: xxhash64(*(get("words", at + ahead) for ahead in range(gram))),
    )
    hashed = worded.withColumn("grams", grams).drop("words")
    # Windows are rows because generated code runs over those without copying the list, while lambdas are interpreted.
    windows = hashed.withColumn(
        "first", explode(index_range(size("grams") - (window - gram)))
    )
    just_left, *inside = (
        get("grams", col("first") + ahead) for ahead in range(-1, window - gram + 1)
    )
    least = reduce(F.least, inside)
    chooses_anew = (col("first") == 0) | (F.least(just_left, inside[-1]) <= least)
    return windows.where(chooses_anew).withColumn("fingerprint", least).drop("grams")


def _ngram_fingerprints(worded: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace each row's list of `words` by the `fingerprint`, `first` word and `length` of its grams of `lengths`."""
    return (
        worded.withColumn("length", explode(lit(lengths)))
        .withColumn("first", explode(index_range(size("words") - col("length") + 1)))
        .withColumn(
            "fingerprint", xxhash64(F.slice("words", col("first") + 1, col("length")))
        )
        .drop("words")
    )


def _extract_words(text: Column) -> Column:
    # `lower` is much faster than `translate`, but would also change letters beyond ASCII.
    is_ascii = F.length(text) == octet_length(text)
    lowered = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _sliding_windows(
    words: Column, first: Column, most: Column, length: Column
) -> Column:
    """The windows of `length` words from the `first` on, up to `most` of them."""

    def one(number: Column) -> Column:
        start = first + number
        joined = array_join(F.slice(words, start + 1, length), " ")
        return struct(
            start.alias("start"), (start + length).alias("end"), joined.alias("words")
        )

    return transform(index_range(F.least(most, size(words) - first - length + 1)), one)


def _find_matching_windows(
    texts: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """The `KEY`, `start`, `end` and `words` of each occurrence, and the `item_id` and `words` of each item window."""
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be positive")
    gram = min(gram, window)
    sized = benchmark.select(
        "item_id", _extract_words(null_to_empty(col("text"))).alias("words")
    )
    sized = sized.withColumn("length", F.least(size("words"), lit(window))).where(
        "length > 0"
    )
    is_short = col("length") < window
    items = stage(sized, short_lengths=collect_set(when(is_short, col("length"))))

    of_long_items = winnow(items.rows, window, gram).select("fingerprint", "length")
    wanted = stage(
        of_long_items.union(
            items.rows.where(is_short).select(xxhash64("words"), "length")
        ).distinct()
    )
    all_windows = _sliding_windows(col("words"), lit(0), size("words"), col("length"))
    item_windows = stage(
        items.rows.select(
            "item_id", explode(all_windows["words"]).alias("words")
        ).distinct()
    ).rows

    worded = with_text_hash(texts).select(
        *DOC_KEY, _extract_words(col("text")).alias("words")
    )
    fingerprints = winnow(worded, window, gram).withColumn("length", lit(window))
    if short_lengths := items.measures["short_lengths"]:
        fingerprints = fingerprints.unionByName(
            _ngram_fingerprints(worded, sorted(short_lengths))
        )
    if wanted.count <= BROADCAST_ROWS:
        hits = fingerprints.join(
            broadcast(wanted.rows), wanted.rows.columns, "left_semi"
        )
    else:
        hits = lookup_join(
            stage(fingerprints).rows, wanted.rows, wanted.rows.columns, "left_semi"
        )
    suspects = stage(
        hits.groupBy(*DOC_KEY).agg(collect_set(struct("first", "length")).alias("hits"))
    )

    def extended(words: Column) -> Column:
        def covered(hit: Column) -> Column:
            most = when(hit["length"] == window, window - gram + 1).otherwise(1)
            return _sliding_windows(words, hit["first"], most, hit["length"])

        return flatten(transform("hits", covered))

    suspect_texts = join_on_doc_key(
        texts, broadcast_if_small(suspects).select(*DOC_KEY), "left_semi"
    )
    windows = with_text_hash(join_on_doc_key(suspect_texts, suspects.rows, "inner"))
    windows = stage(
        windows.select(*DOC_KEY, inline(let(_extract_words(col("text")), extended)))
    ).rows
    return (
        lookup_join(windows, item_windows.select("words"), ["words"], "left_semi"),
        item_windows,
    )
