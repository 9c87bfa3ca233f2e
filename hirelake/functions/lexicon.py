"""Dictionary matching that avoids running a regex per term.

Each text is normalized once to space-padded, lowercase ASCII words (the `outline` field). Each
term has a prefilter key, a substring that the normalized text must contain for the term to match.
Prefiltering leaves a few candidate terms, and only those are fully checked. Matching uses only
built-in expressions, so no text leaves the JVM.
"""

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    concat,
    contains,
    expr,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hirelake.functions.text import evaluate_once, collection_literal, map_lookup

# Defined explicitly because the behavior of \b differs between Java versions.
_WORD_CHARACTER = r"[\p{javaLetterOrDigit}_]"
# A sequence of words separated only by spaces.
_PHRASE_PATTERN = rf"{_WORD_CHARACTER}[\p{{javaLetterOrDigit}}_ ]*"
# Placeholders in normalized text for punctuation or newlines, and for non-ASCII letters or digits.
_BREAK, _FOREIGN_LETTER = "  ", "_"
# Terms that match the normalized text if and only if they match the original text.
_PLAIN_TERM_PATTERN = re.compile(r"[A-Za-z0-9]+(?: [A-Za-z0-9]+)*")

# Terms that share a prefix of this length are grouped into one search.
_PREFIX_LENGTH = 6

_CHECKS_TYPE = "array<struct<entry: int, outline: string, pattern: string>>"


def _normalize_text(text: Column) -> Column:
    """Normalize text for matching: 'Café, SQL Server' becomes ' caf_  sql server '."""

    def replace_non_ascii(words: Column) -> Column:
        replaced = regexp_replace(words, r"\P{ASCII}", _FOREIGN_LETTER)
        return when(length(words) == octet_length(words), words).otherwise(replaced)

    words = array_join(regexp_extract_all(text, lit(_PHRASE_PATTERN), 0), _BREAK)
    return concat(lit(" "), lower(evaluate_once(words, replace_non_ascii)), lit(" "))


@dataclass(frozen=True)
class Term:
    """A literal search term, matched case-insensitively for ASCII letters.

    `context` is a regex matching the term in its required context. It determines the final match
    and is evaluated only on texts that pass the prefilter.
    """

    text: str
    whole_word: bool = True
    context: str | None = None

    def __post_init__(self) -> None:
        if not self.text.strip(" "):
            raise ValueError("a term cannot be blank")

    @property
    def outline(self) -> str:
        """The normalized substring required for a match. Empty if the term has no words."""
        masked = "".join(
            c if c.isalpha() or c.isdecimal() or c in "_ " else "|" for c in self.text
        )
        words = _BREAK.join(re.findall(r"[^| ][^|]*", masked)).rstrip(" ")
        normalized = re.sub(r"[^ -~]", _FOREIGN_LETTER, words).lower()
        return f" {normalized} " if normalized and self.whole_word else normalized

    @property
    def pattern(self) -> str | None:
        """The regex the original text must match, or None if the normalized match is sufficient."""
        if self.context:
            return f"(?i){self.context}"
        if _PLAIN_TERM_PATTERN.fullmatch(self.text):
            return None
        return f"(?i){_whole_word_pattern(self.text) if self.whole_word else re.escape(self.text)}"


def _whole_word_pattern(text: str) -> str:
    # The lookbehind is slow, so it goes last. Java measures its length in UTF-16 code units, and
    # a letter outside the Basic Multilingual Plane takes two.
    literal = re.escape(text)
    return f"{literal}(?!{_WORD_CHARACTER})(?<!{_WORD_CHARACTER}{{1,2}}{literal})"


def substring_term(text: str, context: str | None = None) -> Term:
    """Create a term that also matches inside a longer word."""
    return Term(text, whole_word=False, context=context)


def word_followed_by(word: str, *following: str) -> Term:
    """Create a whole-word term that requires one of `following` later on the same line."""
    # Stop scanning at the next occurrence of the word to keep matching linear on long lines.
    gap = f"(?:(?!{_whole_word_pattern(word)}).)*?"
    return Term(
        word,
        context=f"{_whole_word_pattern(word)}{gap}(?:{'|'.join(map(re.escape, following))})",
    )


def _select_keywords(terms: list[Term]) -> dict[Term, str]:
    """Map each whole-word term to its normalized word that is least frequent across all terms."""
    counts = Counter(word for term in terms for word in term.outline.split())
    return {
        term: min(term.outline.split(), key=lambda word: (counts[word], -len(word)))
        for term in terms
    }


def _find_shared_prefixes(terms: list[Term]) -> dict[Term, str]:
    """Group terms by normalized prefix and map each term to its group's longest common prefix."""
    groups = defaultdict(list)
    for term in terms:
        groups[term.outline[:_PREFIX_LENGTH]].append(term.outline)
    common_prefixes = {
        prefix: os.path.commonprefix(group) for prefix, group in groups.items()
    }
    return {term: common_prefixes[term.outline[:_PREFIX_LENGTH]] for term in terms}


class Lexicon:
    """An ordered list of entries, each pairing a label with its search terms.

    Plain strings are treated as whole-word terms. Multiple entries may share a label.
    """

    def __init__(self, entries: Iterable[tuple[str, Iterable[Term | str]]]):
        self.entries = [
            (label, [term if isinstance(term, Term) else Term(term) for term in terms])
            for label, terms in entries
        ]
        self.labels = [label for label, _ in self.entries]

        terms = [term for _, terms in self.entries for term in terms]
        keywords = _select_keywords(
            [term for term in terms if term.whole_word and term.outline]
        )
        self.key_words = set(keywords.values())
        self._by_word = self._checks(keywords, padding=" ")
        self._by_stem = self._checks(
            _find_shared_prefixes([term for term in terms if term not in keywords])
        )

    def _checks(
        self, key_by_term: Mapping[Term, str], padding: str = ""
    ) -> dict[str, list[dict]]:
        """Map each prefilter key to the remaining checks needed to confirm its terms."""
        checks = defaultdict(list)
        for index, (_, terms) in enumerate(self.entries):
            for term in terms:
                if term in key_by_term:
                    key = key_by_term[term]
                    substring = (
                        "" if term.outline == padding + key + padding else term.outline
                    )
                    checks[key].append(
                        dict(entry=index, outline=substring, pattern=term.pattern)
                    )
        return checks

    def labels_in(self, text: Column, prepared: Column | None = None) -> Column:
        """Return the labels of all matching entries in entry order, or an empty array for null text.

        To search one text with several lexicons, call `prepare_search_text` once for all of them.
        """
        prepared = prepare_search_text(text, self) if prepared is None else prepared
        indices = evaluate_once(
            prepared, lambda prepared: self._entries_in(text, prepared)
        )
        labels = collection_literal(self.labels, "array<string>")
        sorted_indices = sort_array(array_distinct(indices))
        return coalesce(transform(sorted_indices, lambda index: labels[index]), array())

    def _entries_in(self, text: Column, prepared: Column) -> Column:
        def contains_substring(substring: Column) -> Column:
            # Substring search is faster on binary values than on strings.
            return contains(
                prepared["outline"].cast("binary"), substring.cast("binary")
            )

        def lookup_checks(keys: Column, checks_by_key: dict[str, list[dict]]) -> Column:
            return transform(
                keys, lambda key: map_lookup(key, checks_by_key, _CHECKS_TYPE)
            )

        def is_match(check: Column) -> Column:
            matches_pattern = check["pattern"].isNull() | rlike(text, check["pattern"])
            return contains_substring(check["outline"]) & matches_pattern

        prefixes = collection_literal(list(self._by_stem), "array<string>")
        candidates = concat(
            lookup_checks(prepared["words"], self._by_word),
            lookup_checks(F.filter(prefixes, contains_substring), self._by_stem),
        )
        return F.filter(flatten(array_compact(candidates)), is_match)["entry"]


def prepare_search_text(text: Column, *lexicons: Lexicon) -> Column:
    """Return a struct of the normalized text (`outline`) and its lexicon keywords (`words`)."""
    # Keywords never contain quotes, and a long list is much faster to pass to the JVM as SQL.
    keywords_sql = ", ".join(
        sorted({repr(word) for lexicon in lexicons for word in lexicon.key_words})
    )
    is_keyword = expr(f"word -> word IN ({keywords_sql or 'NULL'})")

    def build_search_struct(normalized: Column) -> Column:
        keywords = array_distinct(
            call_function("filter", split(normalized, " "), is_keyword)
        )
        return struct(normalized.alias("outline"), keywords.alias("words"))

    return evaluate_once(_normalize_text(text), build_search_struct)
