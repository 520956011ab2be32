"""Single-pass weighted term matching with an Aho-Corasick automaton, after normalizing obfuscated spellings."""

import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from itertools import product

import ahocorasick

# Latin letters mapped to their homoglyphs in Cyrillic, Greek and other scripts.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВЬьΒβ",
    "c": "СсϹϲ",
    "d": "ԁđ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏł",
    "m": "МмΜ",
    "n": "Νηп",
    "o": "ОоΟοø",
    "p": "РрΡρ",
    "r": "г",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
# Leetspeak substitutions. "1" and "!" can mean either i or l, so both normalize to 1, which matches either letter.
SUBSTITUTIONS = str.maketrans("0345789@$!", "oeastbgas1")

_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
# Combining accents, soft hyphens and zero-width characters are stripped.
_INVISIBLE_CHARS = "\u0300-\u036f\u00ad\u200b-\u200f\u2060\ufeff"
_OBFUSCATION_PATTERN = re.compile(f"[{''.join(_HOMOGLYPH_TO_LATIN)}{_INVISIBLE_CHARS}]")
_WORD_PATTERN = re.compile(r"\$?\w+(?:[@$!]{1,2}\w+)*")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]")
_MAX_AMBIGUOUS_CHARS = 4


def normalize_words(text: str) -> list[str]:
    """Tokenize text into lowercase words, normalizing accents, homoglyphs and leetspeak. Numbers are unchanged."""
    normalized = _OBFUSCATION_PATTERN.sub(
        lambda match: _HOMOGLYPH_TO_LATIN.get(match[0], ""),
        unicodedata.normalize("NFKD", text),
    ).lower()
    words = _WORD_PATTERN.findall(normalized.replace("_", " "))
    if not _LEETSPEAK_PATTERN.search(normalized):
        return words
    return [
        word if word.isalpha() or word.isdigit() else word.translate(SUBSTITUTIONS)
        for word in words
    ]


class Lexicon:
    """A matcher for weighted whole words and phrases. A term ending in ``*`` is matched as a prefix.

    If several terms start at the same word, only the longest counts. Matches inside an exception phrase are ignored.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self.automaton = ahocorasick.Automaton()
        for term, weight in (dict(weights) | dict.fromkeys(exceptions)).items():
            for variant in _spelling_variants(term):
                self.automaton.add_word(variant, (len(variant), weight))
        self.automaton.make_automaton()

    def weigh(self, words: list[str]) -> float:
        """Return the total weight of the terms matched in a list of normalized words."""
        if not len(self.automaton):
            return 0.0
        matches_by_start = {}
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
            # Matches are ordered by end offset, so a longer match overwrites a shorter one with the same start.
            matches_by_start[end - length] = (end, weight)
        total, exception_end = 0.0, -1
        for _, (end, weight) in sorted(matches_by_start.items()):
            if weight is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                total += weight
        return total


def _spelling_variants(term: str) -> Iterator[str]:
    """Yield the normalized, space-padded term and its variants with 1 substituted for i or l."""
    words = normalize_words(term)
    if not words:
        return
    padded = f" {' '.join(words)}{'' if term.endswith('*') else ' '}"
    if padded.count("i") + padded.count("l") <= _MAX_AMBIGUOUS_CHARS:
        yield from map(
            "".join,
            product(*(f"{letter}1" if letter in "il" else letter for letter in padded)),
        )
    else:
        yield from (
            padded.replace("i", i_variant).replace("l", l_variant)
            for i_variant, l_variant in product("i1", "l1")
        )
