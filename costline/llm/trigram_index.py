"""A trigram inverted index that finds candidate documents for a regular expression search."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.llm.corpus import row_key

_MAX_ALTERNATIVES = 32


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR query over terms, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["str | TrigramQuery"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds(self, has_trigram: Mapping[str, Column | bool]) -> Column | bool:
        """Evaluate the query, given a presence flag for each trigram."""
        values = (
            has_trigram[t] if isinstance(t, str) else t.holds(has_trigram)
            for t in self.terms
        )
        return reduce(and_ if self.needs_all else or_, values, self.needs_all)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that the lowercased text must satisfy for the pattern to match.

    Only ASCII characters are used. The pattern must have the same semantics in Python and Java.
    Returns :data:`MATCH_ALL` if the pattern requires no trigrams or Python cannot parse it.
    """
    try:
        return _query_for_sequence(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Build the index for the given trigrams, with a ``trigram`` ID and ``row_key`` per posting."""
    lower_text = F.col("folded")
    trigram_ids = [
        F.when(lower_text.contains(trigram), index)
        for index, trigram in enumerate(trigrams)
    ]
    return (
        documents.select(row_key(), F.lower("text").alias("folded"))
        .select(F.explode(F.array(*trigram_ids)).alias("trigram"), "row_key")
        .dropna(subset="trigram")
    )


def candidates(documents: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return the ``row_key`` of documents matching any query, with per-query flags in ``passes``.

    Postings are grouped by document, so frequent trigrams do not cause skew.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    bitmaps = [
        F.expr(
            f"bit_or(if(trigram div 64 = {word}, shiftleft(1L, trigram), 0L)) AS word{word}"
        )
        for word in range(len(trigrams) // 64 + 1)
    ]
    has_trigram = {
        trigram: F.getbit(f"word{index // 64}", F.lit(index % 64)) == 1
        for index, trigram in enumerate(trigrams)
    }
    flags = {name: query.holds(has_trigram) for name, query in queries.items()}
    return (
        build_postings(documents, trigrams)
        .groupBy("row_key")
        .agg(*bitmaps)
        .filter(reduce(or_, flags.values()))
        .select(
            "row_key",
            F.struct(*[f.alias(name) for name, f in flags.items()]).alias("passes"),
        )
    )


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _query_for_literals(literals: set[str]) -> TrigramQuery:
    return _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in literals)


def _query_for_sequence(sequence: Iterable[tuple]) -> TrigramQuery:
    """Expand adjacent nodes into literal sets up to ``_MAX_ALTERNATIVES`` and AND their queries."""
    required, prefixes = [], {""}
    for opcode, argument in sequence:
        literals = _expand_literals(opcode, argument)
        if literals is not None and len(prefixes) * len(literals) <= _MAX_ALTERNATIVES:
            prefixes = {left + right for left in prefixes for right in literals}
            continue
        required.append(_query_for_literals(prefixes))
        prefixes = literals or {""}
        if literals is None:
            required.append(_query_for_subpattern(opcode, argument))
    return _all_of([*required, _query_for_literals(prefixes)])


def _query_for_subpattern(opcode: object, argument: tuple) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN:
        return _query_for_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_query_for_sequence, argument[1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and argument[0] > 0:
        return _query_for_sequence([*argument[2]] * min(argument[0], 3))
    return MATCH_ALL


def _expand_literals(opcode: object, argument: tuple | int) -> set[str] | None:
    """Return all lowercased strings a regex node can match, or None if it cannot be expanded."""
    if opcode is syntax.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_alternation([argument[-1]])
    if opcode is syntax.BRANCH:
        return _expand_alternation(argument[1])
    if opcode is syntax.IN:
        return _expand_alternation([member] for member in argument)
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and argument[1] <= 3:
        min_count, max_count, subpattern = argument
        return _expand_alternation(
            [*subpattern] * count for count in range(min_count, max_count + 1)
        )
    return None


def _expand_alternation(sequences: Iterable[Iterable[tuple]]) -> set[str] | None:
    alternatives: set[str] = set()
    for sequence in sequences:
        prefixes = {""}
        for node in sequence:
            literals = _expand_literals(*node)
            if literals is None or len(prefixes) * len(literals) > _MAX_ALTERNATIVES:
                return None
            prefixes = {left + right for left in prefixes for right in literals}
        alternatives |= prefixes
    return alternatives
