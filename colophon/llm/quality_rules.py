"""Rule-based quality filtering, with the rules tried in the order that does the least work.

A document is out at the first rule that rejects it, and later rules are not computed for it. So the
rules are timed on a sample, and those that reject most for their cost go first. The order changes
the work and which rule gets the blame, but never which documents stay.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    java_method,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from colophon.functions.chance import hash_uniform
from colophon.llm.documents import WORD_PATTERN, bind_once, text_or_empty, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3


class Rule(NamedTuple):
    """A named condition under which a document is rejected. Null counts as false."""

    name: str
    rejects: Column


class RuleProfile(NamedTuple):
    """What a sample says about some rules.

    ``nanoseconds`` is each rule's time on the whole sample. ``outcomes`` counts the documents by
    the set of rules that reject them, which shows where rules overlap.
    """

    nanoseconds: Mapping[str, int]
    outcomes: Mapping[frozenset[str], int]


def text_metrics(split: Column | None = None) -> dict[str, Column]:
    """Counts over a document's whole text, by name. ``split`` is its words, if a column has them.

    ``n_dup_lines`` are lines with a word that equal an earlier line. ``n_repeat_words`` are words
    inside any run of three that the text has twice or more. All are 0 for a null or empty text.
    """
    text = text_or_empty()
    split = words(text) if split is None else split
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measures = {
        "n_words": size(split),
        "word_chars": length(concat_ws("", split)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit("[A-Z]")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_lines": size(lines),
        "n_dup_lines": bind_once(
            lines, lambda own: size(own) - size(array_distinct(own))
        ),
        "n_repeat_words": bind_once(split, _count_repeated_words),
    }
    return {name: measure.cast("long") for name, measure in measures.items()}


def basic_rules(measures: Mapping[str, Column]) -> list[Rule]:
    """Reject texts of fewer than 50 words, and texts that are more than half repetition."""
    return [
        Rule("few_words", measures["n_words"] < 50),
        Rule(
            "repeated_words",
            _exceeds_percent(measures["n_repeat_words"], 50, measures["n_words"]),
        ),
    ]


def standard_rules(measures: Mapping[str, Column] | None = None) -> list[Rule]:
    """The basic rules, and signs of junk in any language that puts spaces between words."""
    measures = measures or text_metrics()
    n_words = measures["n_words"]
    word_chars = measures["word_chars"]
    return [
        *basic_rules(measures),
        Rule("word_length", ~try_divide(word_chars, n_words).between(2, 15)),
        Rule("symbols", _exceeds_percent(measures["n_symbols"], 25, n_words)),
        Rule("capitals", _exceeds_percent(measures["n_capitals"], 40, word_chars)),
        Rule("digits", _exceeds_percent(measures["n_digits"], 40, word_chars)),
        Rule(
            "repeated_lines",
            _exceeds_percent(measures["n_dup_lines"], 50, measures["n_lines"]),
        ),
    ]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000
) -> RuleProfile:
    """Run every rule on about ``sample_rows`` documents, and read the JVM's clock in between."""
    sample = docs.filter(hash_uniform("doc_id") * docs.count() < sample_rows)

    def clock() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def trial(rule: Rule) -> Column:
        # Behind a condition, no part of a rule is computed ahead of time for another rule's sake.
        rejecting = when(clock().isNotNull(), when(rule.rejects, rule.name))
        began = clock().alias("began")
        ended = clock().alias("ended")
        return struct(began, rejecting.alias("rejecting"), ended)

    trials = col("trials")
    groups = (
        sample.select(array(*map(trial, rules)).alias("trials"))
        .groupBy(array_compact("trials.rejecting").alias("rejecting"))
        .agg(
            count("*").alias("n_documents"),
            array(
                *[F.sum(trials[n].ended - trials[n].began) for n in range(len(rules))]
            ),
        )
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(times[n] for _, _, times in groups)
            for n, rule in enumerate(rules)
        },
        {frozenset(rejecting): n_documents for rejecting, n_documents, _ in groups},
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Take next the rule that rejects most of what is left per cost; on a tie, the cheaper one."""
    left, outcomes, ordered = (
        {rule.name: rule for rule in rules},
        dict(profile.outcomes),
        [],
    )

    def merit(name: str) -> tuple[float, int]:
        cost = max(profile.nanoseconds[name], 1)
        return (
            sum(n for rejecting, n in outcomes.items() if name in rejecting) / cost,
            -cost,
        )

    while left:
        best = max(left, key=merit)
        ordered.append(left.pop(best))
        outcomes = {
            rejecting: n for rejecting, n in outcomes.items() if best not in rejecting
        }
    return ordered


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    profile: RuleProfile | None = None,
) -> DataFrame:
    """Add ``rejected_by``: the name of the first rule of the cascade to reject a row, else null.

    Without a ``profile``, one is taken from a sample of the rows. Every row is judged on its own,
    whatever its id, and texts of any length are read whole. Under the standard rules a null or
    empty text has too few words. A column ``rejected_by`` is replaced and all others stay. An
    empty table gives no rows.
    """
    rules = rules or standard_rules()
    cascade = order_rules(rules, profile or profile_rules(docs, rules))
    verdicts = [when(rule.rejects, rule.name) for rule in cascade]
    return docs.withColumn("rejected_by", coalesce(*verdicts))


def _exceeds_percent(part: Column, percent: int, whole: Column) -> Column:
    return 100 * part > percent * whole


def _count_repeated_words(split: Column) -> Column:
    """Sort the runs as 32 bits of hash and 32 of position, then the suspects by their words."""

    def run(start: Column) -> list[Column]:
        return [split[start], *(split[start + n] for n in range(1, REPEAT_NGRAM_SIZE))]

    def spelled_out(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(concat_ws(" ", *run(start)).alias("words"), start.alias("start"))

    packed = transform(
        sequence(lit(0), size(split) - REPEAT_NGRAM_SIZE),
        lambda start: shiftleft(xxhash64(*run(start)), 32).bitwiseOR(start),
    )
    suspects = _filter_duplicates_by_key(packed, lambda number: shiftright(number, 32))
    repeats = _filter_duplicates_by_key(
        transform(suspects, spelled_out), lambda repeat: repeat.words
    )
    covered = transform(
        repeats.start, lambda start: sequence(start, start + REPEAT_NGRAM_SIZE - 1)
    )
    n_covered = size(array_distinct(flatten(covered)))
    return when(size(split) > REPEAT_NGRAM_SIZE, n_covered).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values that share their key, the part by which they sort first, with another value."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, n: (key(value) == key(get(ordered, n - 1)))
            | (key(value) == key(get(ordered, n + 1))),
        )

    return bind_once(sort_array(values), with_equal_neighbour)
