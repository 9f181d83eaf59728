"""Synthetic texts with labeled names and secrets, used to train the tagger when no labeled data is available.

Apart from the cue words, all words, names and secrets are generated from random characters.
"""

from __future__ import annotations

import string
from random import Random

from pipeworks.llm.pii_graph import CUE_WORDS, Cue
from pipeworks.llm.pii_patterns import Span

# Templates for introducing a name or secret, for repeat mentions, and for hard negatives that resemble either.
_INTRODUCTION_TEMPLATES = {
    "name": (
        "{Title}. {last}",
        "{Title} {first} {last}",
        "{Title}. {initial}. {last}",
        "{Greeting} {last},",
        "{Greeting} {first} {last},",
        "{Greeting},\n{first} {last}",
        "{Role}: {first} {last}",
        "{Role}: {last}",
        "{Naming}: {first} {last}",
        "my {naming} is {first} {last}",
        "{naming} {last}",
        "{given} {last}",
        "{given} {last} {speech}",
    ),
    "secret": (
        "{key}={secret}",
        '{key} = "{secret}"',
        "{key}: {secret}",
        '"{key}": "{secret}",',
        "{key} is {secret}",
        "{key}={simple}",
        "{access_key}",
    ),
}
_MENTION_TEMPLATES = {
    "name": ("{last}", "{last}", "{last},", "{last}'s", "{LAST}", "{last} {speech}"),
    "secret": ("{secret}",),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{Word}",
    "{Word} {Other}",
    "{WORD} {OTHER}!",
    "{Word} {speech}",
    "{Letter}",
    "{Given}",
    "{code}",
    "{key} {word} {other}",
    "{key} is {word}",
    "{key} {Word} {Other}",
    "{key} {number}",
    "{Role} {Word} {Other}",
)
_ENTITY_KINDS = {
    **dict.fromkeys(("first", "last", "LAST", "given", "initial"), "name"),
    **dict.fromkeys(("secret", "simple", "access_key"), "secret"),
}


def generate_examples(count: int = 500, seed: int = 0) -> list[tuple[str, list[Span]]]:
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    templates = rng.choices(_HARD_NEGATIVE_TEMPLATES, k=6)
    for kind, introductions in _INTRODUCTION_TEMPLATES.items():
        introduction = rng.choice(introductions)
        num_mentions = (
            rng.choice((0, 1, 2, 4))
            if "{last}" in introduction or "{secret}" in introduction
            else 0
        )
        templates += [
            introduction,
            *rng.choices(_MENTION_TEMPLATES[kind], k=num_mentions),
        ]
    rng.shuffle(templates)

    text = ""
    spans = []
    values = _generate_template_values(rng)
    for template in templates:
        for literal, field, _, _ in string.Formatter().parse(
            f"{template} {_generate_word(rng)} {_generate_word(rng)} "
        ):
            text += literal
            if field in _ENTITY_KINDS:
                spans.append(
                    Span(
                        _ENTITY_KINDS[field], len(text), len(text) + len(values[field])
                    )
                )
            text += values[field] if field else ""
    return text, spans


def _generate_template_values(rng: Random) -> dict[str, str]:
    """Generate one text's placeholder values, with lowercase, capitalised and uppercase variants keyed by field name."""

    def sample_cue_word(kind: int) -> str:
        return rng.choice(CUE_WORDS[kind].split())

    def generate_hex_token() -> str:
        return (
            "".join(rng.choices(string.hexdigits, k=rng.choice((6, 10, 18, 38)))) + "a1"
        )

    cues = {
        "title": Cue.TITLE,
        "greeting": Cue.GREETING,
        "role": Cue.ROLE,
        "naming": Cue.NAMING,
        "speech": Cue.SPEECH,
    }
    base_values = {
        name: sample_cue_word(kind)
        for name, kind in (cues | {"key": Cue.SECRET, "given": Cue.GIVEN_NAME}).items()
    }
    base_values |= {
        name: _generate_word(rng) for name in ("word", "other", "first", "last")
    }
    base_values |= dict(
        zip(("letter", "initial"), rng.sample(string.ascii_lowercase, 2), strict=True)
    )
    values = {
        case(name): case(value)
        for name, value in base_values.items()
        for case in (str, str.capitalize, str.upper)
    }
    values |= {
        name: values[name.capitalize()]
        for name in ("first", "last", "given", "initial")
    }
    return values | {
        "code": generate_hex_token(),
        "secret": generate_hex_token(),
        "number": str(rng.randrange(1000)),
        "simple": rng.choice(
            (
                _generate_word(rng),
                _generate_word(rng).capitalize(),
                str(rng.randrange(10**4, 10**8)),
            )
        ),
        "access_key": "AKIA"
        + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16)),
    }


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
