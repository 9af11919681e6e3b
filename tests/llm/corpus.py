"""Test corpus. All texts are synthetic, including the junk text and the languages."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "ka ri mo tu sen lai ve ko nen ja".split(),
    "south": "bra gli zo ndo que lla ci sta pe ño".split(),
    "east": "да ни ко ст ра ве мо ль же ти".split(),
}


def prose(seed: int, n_words: int = 80, lang: str = "north") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def junk(seed: int) -> str:
    words = prose(seed, 40).split()
    variants = [" ".join(words[:2] * 30), "!! ".join(words).upper(), "### ".join(words)]
    return variants[seed % len(variants)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 34 - 56",
    "no\xa0break space\x1cand\x00nul",
    "line a\nline a\n\n \n \nline a\r\nline b\nline a",
    "it's <|endoftext|> 日本語 🙂🙂  é  \n\n Élan's",
    "x" * 20_000,
    prose(1, 40_000),
]
EDGE_CASE_DOCUMENTS = [
    *[(n, text, "north", "a", None) for n, text in enumerate(EDGE_CASE_TEXTS)],
    (20, prose(2), None, None, None),
    (21, prose(3, lang="south"), "south", "b", 0),
    (21, prose(3, lang="south"), "south", "b", 0),
    (None, prose(4), "north", "b", -1),
    (-(2**63), prose(5), "north", "é", 2**62),
]
