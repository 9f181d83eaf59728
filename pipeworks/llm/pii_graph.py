"""Build the nodes, features and edges of the skip-chain graph for a batch of texts (Sutton and McCallum, 2004).

A plain lowercase word with no preceding cue cannot be an entity, so it is used only as context and gets no node. Chain
edges connect adjacent nodes. Skip edges connect mentions of the same word at any distance within a text: each mention
links to the previous one and to the first one that follows a cue.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from enum import IntEnum

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from pipeworks.llm.batches import get_bytes_and_offsets, mix_uint64
from pipeworks.llm.skip_chain import Graph
from pipeworks.llm.words import EncodedWords, decoded

Shape = IntEnum(
    "Shape",
    "OTHER LOWER NUMBER CAPITALISED UPPER INITIAL MIXED LONG_MIXED ACCESS_KEY",
    start=0,
)
Cue = IntEnum(
    "Cue",
    "NONE COMMON LINK SPEECH GIVEN_NAME TITLE GREETING ROLE NAMING SECRET",
    start=0,
)
# How a word follows its cue: "Dr Okafor", "password: x" or "password=x", "name is Okafor", "Dr Ngozi Okafor".
Manner = IntEnum("Manner", "DIRECT ASSIGNED LINKED SECOND", start=0)
Edge = IntEnum("Edge", "CHAIN SAME_WORD SIMILAR_WORD", start=0)

# Context words that help classify their neighbours, in English, German, French and Spanish.
CUE_WORDS = {
    Cue.COMMON: "after also and as at because before but by for from he however i if in it later meanwhile of on or "
    "she since so that the then they this to today we when while with yesterday you "
    "aber als dann das der die mit und avec et mais pour quand con cuando para pero",
    Cue.LINK: "is was ist est es",
    Cue.SPEECH: "said says wrote asked replied told sagte schrieb dijo",
    Cue.GIVEN_NAME: "ahmed alice barbara carlos carmen charles david elizabeth fatima francisco hans james jennifer "
    "jessica john jorge joseph juan julia klaus linda maria marie mary michael mohammed patricia pierre priya "
    "richard robert sarah sophie susan thomas william wolfgang",
    Cue.TITLE: "mr mrs ms mx dr prof herr frau monsieur madame mme mlle señor señora sra",
    Cue.GREETING: "dear hello regards sincerely hallo bonjour hola",
    Cue.ROLE: "author contact customer patient signed attn",
    Cue.NAMING: "name named surname nombre",
    Cue.SECRET: "password passwd passphrase pwd passwort contraseña secret token api_key apikey access_token",
}
# Well-known access key formats.
_ACCESS_KEY = re.compile(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{30,}|xox[abprs]-[\w-]{20,}|sk-[\w-]{32,}"
)
_CUES = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
_ASSIGNMENT = re.compile(r"\W{0,2}(\w{1,24})[\"']?[=:](?=.)")
_PUNCTUATION = "\"'`()[]{}<>.,;:!?«»„“”‘’¡¿"
_ACCENTS = re.compile("[\u0300-\u036f]")
_LONG_WORD_MIN_LENGTH = 16

# Context-independent word features. ``prefix`` is the cue before the ``=``; ``ending`` is the trailing punctuation.
_WORD_FEATURES_DTYPE = np.dtype(
    [
        ("shape", "u1"),
        ("cue", "u1"),
        ("prefix", "u1"),
        ("ending", "u1"),
        ("exact", "<u8"),
        ("folded", "<u8"),
    ]
)
_WORD_FEATURES_FORMAT = "<4B2Q"
_OPEN, _COLON, _PAUSE, _STOP = range(4)

# Dimensions of the feature templates: the word itself, its preceding cue, and its neighbours.
_FEATURE_TEMPLATES = (
    (len(Shape), len(Cue)),
    (len(Shape), len(Cue), len(Manner)),
    (len(Shape), 4),
)
_TEMPLATE_OFFSETS = np.cumsum([0, *map(np.prod, _FEATURE_TEMPLATES)])
FEATURE_COUNT = int(_TEMPLATE_OFFSETS[-1])


def find_core_span(word: str) -> tuple[int, int]:
    """Return a word's candidate entity span, excluding any ``password=`` prefix, outer punctuation or possessive."""
    start = _parse_assignment_prefix(word)[1]
    start = len(word) - len(word[start:].lstrip(_PUNCTUATION))
    return start, start + len(
        word[start:].rstrip(_PUNCTUATION).removesuffix("'s").removesuffix("’s")
    )


def word_traits(words: pa.Array) -> pa.Array:
    """Return each word's context-independent features, packed into bytes so they are cheap to cache."""
    return pa.array(map(_extract_word_features, decoded(words)), pa.binary())


def build_graph(
    words: EncodedWords, vocab_features: pa.Array
) -> tuple[Graph, np.ndarray]:
    """Return the skip-chain graph and the word position of each node."""
    # Append an all-zero padding entry for positions outside a text.
    table = np.append(
        get_bytes_and_offsets(vocab_features)[0],
        np.zeros(_WORD_FEATURES_DTYPE.itemsize, np.uint8),
    ).view(_WORD_FEATURES_DTYPE)
    is_secret_cue = (table["cue"] == Cue.SECRET)[words.codes]
    has_entity_form = (
        (table["shape"] >= Shape.CAPITALISED) | (table["prefix"] != Cue.NONE)
    )[words.codes]
    positions = np.flatnonzero(
        has_entity_form | np.roll(is_secret_cue, 1) | np.roll(is_secret_cue, 2)
    )
    doc_indices = np.searchsorted(words.bounds, positions, "right") - 1

    def get_features_at(offset: int) -> np.ndarray:
        in_bounds = (positions + offset >= words.bounds[doc_indices]) & (
            positions + offset < words.bounds[doc_indices + 1]
        )
        return table.take(
            np.where(in_bounds, words.codes.take(positions + offset, mode="clip"), -1)
        )

    prev2, prev, current, following = map(get_features_at, (-2, -1, 0, 1))
    leading_cue, manner = _find_leading_cue(prev2, prev, current)
    may_be_entity = np.isin(current["cue"], [Cue.NONE, Cue.GIVEN_NAME]) | (
        current["prefix"] != Cue.NONE
    )
    is_node = (
        may_be_entity
        & (current["shape"] != Shape.OTHER)
        & (has_entity_form[positions] | (leading_cue == Cue.SECRET))
    )
    context = _classify_name_context(prev, current, following)
    positions, doc_indices, current, leading_cue, manner, context = (
        array[is_node]
        for array in (positions, doc_indices, current, leading_cue, manner, context)
    )

    skip_src, skip_dst, mention_counts = _build_skip_edges(
        mix_uint64(current["folded"]) + doc_indices.astype(np.uint64),
        (leading_cue + context) > 0,
    )
    chain_src = np.flatnonzero(
        (np.diff(positions) == 1)
        & (np.diff(doc_indices) == 0)
        & (current["ending"][:-1] == _OPEN)
    )
    skip_kinds = np.where(
        current["exact"][skip_src] == current["exact"][skip_dst],
        Edge.SAME_WORD,
        Edge.SIMILAR_WORD,
    )
    edge_kinds = np.append(np.full(len(chain_src), Edge.CHAIN), skip_kinds)

    indices = (
        (current["shape"], current["cue"]),
        (current["shape"], leading_cue, manner),
        (current["shape"], context),
    )
    features = (
        np.array(list(map(np.ravel_multi_index, indices, _FEATURE_TEMPLATES)))
        + _TEMPLATE_OFFSETS[:-1, None]
    )
    # Normalise the word-shape feature by mention count. Otherwise many mentions without a cue would outweigh a cue.
    values = np.array([1 / mention_counts, leading_cue != Cue.NONE, context > 0])
    return (
        Graph(
            features,
            values,
            np.append(chain_src, skip_src),
            np.append(chain_src + 1, skip_dst),
            edge_kinds,
        ),
        positions,
    )


def _parse_assignment_prefix(word: str) -> tuple[int, int]:
    assignment = _ASSIGNMENT.match(word)
    cue = _CUES.get(assignment[1].lower(), Cue.NONE) if assignment else Cue.NONE
    return (cue, assignment.end()) if cue >= Cue.ROLE else (Cue.NONE, 0)


def _extract_word_features(word: str) -> bytes:
    start, end = (0, len(word)) if word.isalpha() else find_core_span(word)
    core, suffix = word[start:end], word[end:]
    folded = core.casefold()
    cue = Cue.LINK if word in ("=", ":", ":=", "=>") else _CUES.get(folded, Cue.NONE)
    if not folded.isascii():
        folded = _ACCENTS.sub("", unicodedata.normalize("NFKD", folded))
    if ":" in suffix or (cue == Cue.LINK and not core.isalpha()):
        ending = _COLON
    elif not suffix or (cue == Cue.TITLE or len(core) == 1) and suffix == ".":
        ending = _OPEN
    else:
        ending = _PAUSE if suffix == "," else _STOP
    hashes = xxh3_64_intdigest(core.encode()), xxh3_64_intdigest(folded.encode())
    return struct.pack(
        _WORD_FEATURES_FORMAT,
        _get_word_shape(core),
        cue,
        _parse_assignment_prefix(word)[0] if start else Cue.NONE,
        ending,
        *hashes,
    )


def _get_word_shape(core: str) -> int:
    letters = core.replace("-", "").replace("'", "").replace("’", "")
    if len(core) >= _LONG_WORD_MIN_LENGTH and _ACCESS_KEY.fullmatch(core):
        return Shape.ACCESS_KEY
    if letters.isalpha():
        if not letters[0].isupper():
            return Shape.LOWER
        return (
            Shape.INITIAL
            if len(letters) == 1
            else Shape.UPPER if letters.isupper() else Shape.CAPITALISED
        )
    if letters.isdigit():
        return Shape.NUMBER
    if not any(map(str.isalpha, core)):
        return Shape.OTHER
    return Shape.LONG_MIXED if len(core) >= _LONG_WORD_MIN_LENGTH else Shape.MIXED


def _find_leading_cue(
    prev2: np.ndarray, prev: np.ndarray, current: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def is_leading_cue(word: np.ndarray) -> np.ndarray:
        continues_phrase = (word["ending"] <= _COLON) | (
            (word["cue"] == Cue.GREETING) & (word["ending"] == _PAUSE)
        )
        return (word["cue"] >= Cue.TITLE) & continues_phrase

    is_linked = is_leading_cue(prev2) & (prev["cue"] == Cue.LINK)
    after_first_name = np.isin(prev["shape"], [Shape.CAPITALISED, Shape.INITIAL]) & (
        prev["ending"] == _OPEN
    )
    cases = [
        (current["prefix"] != Cue.NONE, current["prefix"], Manner.ASSIGNED),
        (
            is_leading_cue(prev),
            prev["cue"],
            np.where(prev["ending"] == _COLON, Manner.ASSIGNED, Manner.DIRECT),
        ),
        (
            is_linked,
            prev2["cue"],
            np.where(prev["ending"] == _COLON, Manner.ASSIGNED, Manner.LINKED),
        ),
        (is_leading_cue(prev2) & after_first_name, prev2["cue"], Manner.SECOND),
    ]
    conditions, cues, manners = zip(*cases, strict=True)
    return np.select(conditions, cues), np.select(conditions, manners)


def _classify_name_context(
    prev: np.ndarray, current: np.ndarray, following: np.ndarray
) -> np.ndarray:
    """Return 1 for a given name before a capitalised word, 2 after a given name, 3 before a speech verb, else 0."""

    def is_given_name(word: np.ndarray) -> np.ndarray:
        return (
            (word["cue"] == Cue.GIVEN_NAME)
            & (word["shape"] == Shape.CAPITALISED)
            & (word["ending"] == _OPEN)
        )

    before_capital = is_given_name(current) & np.isin(
        following["shape"], [Shape.CAPITALISED, Shape.INITIAL]
    )
    before_speech_verb = (following["cue"] == Cue.SPEECH) & (current["ending"] == _OPEN)
    return np.select(
        [before_capital, is_given_name(prev), before_speech_verb], [1, 2, 3]
    )


def _build_skip_edges(
    keys: np.ndarray, has_cue: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the endpoints of the edges between nodes with equal keys, and the count of each node's key."""
    order = np.argsort(keys, kind="stable")
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = keys[order[1:]] != keys[order[:-1]]
    group_ids = np.cumsum(is_group_start) - 1
    positions = np.arange(len(keys))
    hubs = positions[is_group_start]
    cued_positions = positions[has_cue[order]]
    cued_groups, first_cued = np.unique(group_ids[cued_positions], return_index=True)
    hubs[cued_groups] = cued_positions[first_cued]
    spokes = positions[np.abs(positions - hubs[group_ids]) > 1]
    mention_counts = np.empty(len(keys))
    mention_counts[order] = np.bincount(group_ids)[group_ids]
    repeat_positions = positions[~is_group_start]
    return (
        order[np.append(repeat_positions - 1, hubs[group_ids[spokes]])],
        order[np.append(repeat_positions, spokes)],
        mention_counts,
    )
