"""Porter stemmer, in the widely used extended variant.

The rules follow M.F. Porter, "An algorithm for suffix stripping" (Program,
1980), with the departures that the common Python text tools make in their
default ("extended") mode:

- words of one or two letters are left alone;
- a small table of irregular forms is looked up first;
- a four-letter word ending in ``ies`` / ``ied`` keeps ``ie``;
- final ``y`` becomes ``i`` only after a consonant that is not the first letter;
- step 2 tries ``alli`` first (and repeats), uses ``bli`` -> ``ble`` and adds
  ``fulli`` -> ``ful`` and ``logi`` -> ``log``;
- the ``*o`` condition also accepts a two-letter vowel-consonant stem.

This is a per-token helper; Spark calls it through an Arrow-batched UDF with
a per-worker cache (see ``text.stem_tokens``).
"""

from __future__ import annotations

VOWELS = frozenset("aeiou")

# Irregular forms and the stem each one gets.
IRREGULAR_FORMS = {
    "sky": "sky", "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "news": "news",
    "innings": "inning", "inning": "inning",
    "outings": "outing", "outing": "outing",
    "cannings": "canning", "canning": "canning",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in VOWELS:
        return False
    if ch != "y":
        return True
    first = i   # a run of y alternates, beginning as a consonant after a vowel or at the start
    while first > 0 and word[first - 1] == "y":
        first -= 1
    return (first == 0 or word[first - 1] in VOWELS) == ((i - first) % 2 == 0)


def _consonants(word: str):
    """Whether each letter is a consonant, in order."""
    before = False
    for ch in word:
        before = ch not in VOWELS and (ch != "y" or not before)
        yield before


def _measure(stem: str) -> int:
    """Number of vowel-consonant sequences, Porter's m."""
    m = 0
    prev_vowel = False
    for cons in _consonants(stem):
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _ends_double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _ends_cvc(word: str) -> bool:
    n = len(word)
    if n >= 3 and _is_consonant(word, n - 3) and not _is_consonant(word, n - 2) \
            and _is_consonant(word, n - 1) and word[-1] not in "wxy":
        return True
    return n == 2 and not _is_consonant(word, 0) and _is_consonant(word, 1)


def _positive(stem: str) -> bool:
    return _measure(stem) > 0


def _apply(word: str, rules) -> str:
    """Apply the first rule whose suffix matches; its condition decides."""
    for suffix, replacement, condition in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            if condition is None or condition(stem):
                return stem + replacement
            return word
    return word


def _step1a(word: str) -> str:
    if len(word) == 4 and word.endswith("ies"):
        return word[:-3] + "ie"
    return _apply(word, [("sses", "ss", None), ("ies", "i", None),
                         ("ss", "ss", None), ("s", "", None)])


def _step1b(word: str) -> str:
    if word.endswith("ied"):
        return word[:-3] + ("ie" if len(word) == 4 else "i")
    if word.endswith("eed"):
        stem = word[:-3]
        return stem + "ee" if _measure(stem) > 0 else word
    stem = None
    for suffix in ("ed", "ing"):
        if word.endswith(suffix) and _has_vowel(word[: len(word) - len(suffix)]):
            stem = word[: len(word) - len(suffix)]
            break
    if stem is None:
        return word
    for suffix, replacement in (("at", "ate"), ("bl", "ble"), ("iz", "ize")):
        if stem.endswith(suffix):
            return stem[: len(stem) - len(suffix)] + replacement
    if _ends_double_consonant(stem):
        return stem[:-1] if stem[-1] not in "lsz" else stem
    if _measure(stem) == 1 and _ends_cvc(stem):
        return stem + "e"
    return stem


def _step1c(word: str) -> str:
    if word.endswith("y") and len(word) > 2 and _is_consonant(word, len(word) - 2):
        return word[:-1] + "i"
    return word


_STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("fulli", "ful"),
]


def _step2(word: str) -> str:
    if word.endswith("alli") and _positive(word[:-4]):
        return _step2(word[:-4] + "al")
    rules = [(s, r, _positive) for s, r in _STEP2_RULES]
    # The "l" of "logi" stays with the stem when measuring.
    rules.append(("logi", "log", lambda stem: _positive(word[:-3])))
    return _apply(word, rules)


_STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]


def _step3(word: str) -> str:
    return _apply(word, [(s, r, _positive) for s, r in _STEP3_RULES])


_STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _step4(word: str) -> str:
    rules = []
    for suffix in _STEP4_SUFFIXES:
        if suffix == "ion":
            rules.append((suffix, "", lambda stem: _measure(stem) > 1 and stem[-1:] in ("s", "t")))
        else:
            rules.append((suffix, "", lambda stem: _measure(stem) > 1))
    return _apply(word, rules)


def _step5a(word: str) -> str:
    if word.endswith("e"):
        stem = word[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            return stem
    return word


def _step5b(word: str) -> str:
    if word.endswith("ll") and _measure(word[:-1]) > 1:
        return word[:-1]
    return word


def stem(word: str) -> str:
    """Stem one lower-case token."""
    word = word.lower()
    if word in IRREGULAR_FORMS:
        return IRREGULAR_FORMS[word]
    if len(word) <= 2:
        return word
    for step in (_step1a, _step1b, _step1c, _step2, _step3, _step4, _step5a, _step5b):
        word = step(word)
    return word
