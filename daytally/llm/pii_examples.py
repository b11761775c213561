"""Weak supervision for training the PII tagger on unannotated corpora.

Background texts serve as negative examples, and synthetic names and numbers are inserted into copies of them.
Some values appear after a cue phrase and again without it, which trains the skip edges. Others appear with no
cue, as hard negatives, so that capitalization or digits alone do not count as evidence. Card and phone numbers
are also placed next to other digits, where the regex patterns overmatch and fail validation.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random
from string import digits

from daytally.llm.pii_patterns import Span, is_card_number

# Cue phrases in English, German, French and Spanish that introduce each kind of PII.
_CUES = {
    "name": (
        "Mr | Mr. | Mrs | Mrs. | Ms | Ms. | Miss | Dr | Dr. | Prof. | Professor | my name is | Name: | signed by | "
        "Herr | Herrn | Frau | Name ist | Monsieur | Madame | Mme | je m'appelle | Sr. | Sra. | Señor | Señora | "
        "me llamo"
    ).split(" | "),
    "contact": (
        "phone | phone: | phone number | telephone | tel. | tel: | mobile | fax | fax: | call | call me at | "
        "call me on | Telefon | Telefon: | téléphone | teléfono"
    ).split(" | "),
    "account": (
        "account | account number | account no. | IBAN | IBAN: | passport | passport number | SSN | SSN: | "
        "card number | Konto | Kontonummer | compte | passeport | cuenta | pasaporte"
    ).split(" | "),
}
# Number formats, where # is a digit placeholder.
_NUMBER_FORMATS = {
    "contact": (
        "###-####",
        "###-###-####",
        "(###) ###-####",
        "### ### ####",
        "#### ######",
        "### #######",
    ),
    "account": (
        "########",
        "#########",
        "##########",
        "###-##-####",
        "DE####################",
        "X########",
    ),
}
_INTERNATIONAL_PHONE_FORMATS = (
    "+# (###) ###-####",
    "+## ### ### ####",
    "+## ## ########",
)
_SYLLABLES = [
    consonant + vowel for consonant in "bdfghjklmnprstvz" for vowel in "aeiou"
]

Phrase = list[tuple[str, str | None]]


def generate_weakly_labelled_examples(
    background_texts: Sequence[str], num_synthetic: int = 800
) -> list[tuple[str, list[Span]]]:
    """Generate one example per background text plus `num_synthetic` short ones, shuffled with a fixed seed."""
    rng = Random(0)
    texts = [
        *background_texts,
        *(_generate_filler_text(rng) for _ in range(num_synthetic)),
    ]
    rng.shuffle(texts)
    return [_generate_example(background_text, rng) for background_text in texts]


def _generate_example(background_text: str, rng: Random) -> tuple[str, list[Span]]:
    phrases: list[Phrase] = [[(word, None)] for word in background_text.split(" ")]
    for kind in ("name", rng.choice(list(_CUES))):
        for phrase in (
            *_generate_mentions(kind, rng),
            *_generate_hard_negatives(kind, rng),
            *_generate_numeric_context(kind, rng),
        ):
            phrases.insert(
                rng.randint(0, len(phrases)),
                [*phrase, (rng.choice(("", "", ",", ".")), None)],
            )

    text, spans = "", []
    for phrase in phrases:
        for segment, kind in phrase:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(segment)))
            text += segment
        text += " "
    return text, spans


def _generate_mentions(kind: str, rng: Random) -> list[Phrase]:
    value = _generate_value(kind, rng)
    short_form = value.split()[-1] if kind == "name" else value
    repeats = rng.choices(
        (value, short_form, short_form.upper()), (2, 6, 1), k=rng.randint(0, 3)
    )
    nearby_mention = (
        [(f" {_word(rng)} ", None), (short_form, kind)]
        if kind != "name" and rng.random() < 0.3
        else []
    )
    cued_mention = [
        (rng.choice(_CUES[kind]) + " ", None),
        (value, kind),
        *nearby_mention,
    ]
    return [cued_mention, *([(mention, kind)] for mention in repeats)]


def _generate_hard_negatives(kind: str, rng: Random) -> list[Phrase]:
    """Generate non-PII phrases: a cue with no value, a name after a partial cue, and a value with no cue."""
    cue = rng.choice(_CUES[kind])
    ends_sentence = len(cue) > 3 and cue[-1].isalpha() and rng.random() < 0.5
    cue_without_value = (
        f"{cue}. {_word(rng).title()}" if ends_sentence else f"{cue} {_word(rng)}"
    )
    partial_cues = [
        [(f"{word} {_generate_value('name', rng)}", None)]
        for word in cue.split()[1:][-1:]
    ]
    return [
        [(cue_without_value, None)],
        *partial_cues,
        *[[(_generate_value(kind, rng), None)]] * rng.randint(1, 4),
    ]


def _generate_numeric_context(kind: str, rng: Random) -> list[Phrase]:
    if kind == "name":
        return []
    value = (
        _number(rng.choice(_INTERNATIONAL_PHONE_FORMATS), rng)
        if kind == "contact"
        else _generate_card_like_number(rng, True)
    )
    parts = [(value, kind), (" ", None), (_generate_card_like_number(rng, False), None)]
    return [parts[::-1] if kind == "account" and rng.random() < 0.5 else parts]


def _generate_value(kind: str, rng: Random) -> str:
    if kind == "name":
        return " ".join(_word(rng).title() for _ in range(rng.choice((1, 2, 2))))
    return _number(rng.choice(_NUMBER_FORMATS[kind]), rng)


def _number(number_format: str, rng: Random) -> str:
    return "".join(
        rng.choice(digits) if char == "#" else char for char in number_format
    )


def _generate_card_like_number(rng: Random, luhn_valid: bool) -> str:
    while is_card_number(number := _number("#" * 16, rng)) != luhn_valid:
        pass
    return number


def _word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))


def _generate_filler_text(rng: Random) -> str:
    """Generate two sentences followed by a title-case or uppercase headline, which is sometimes repeated."""
    sentences = [
        " ".join(_word(rng) for _ in range(rng.randint(2, 12))).capitalize() + "."
        for _ in range(2)
    ]
    apply_case = rng.choice((str.title, str.upper))
    punctuation = rng.choice(("", "", ",", ".", "!"))
    words = [_word(rng) + punctuation for _ in range(rng.randint(1, 3))] * rng.choice(
        (1, 1, 1, 2, 3, 12)
    )
    return " ".join([*sentences, *map(apply_case, words)])
