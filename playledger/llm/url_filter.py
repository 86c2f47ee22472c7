"""Allow or block pages using glob rules, matched simultaneously by a bit-parallel automaton.

Rules must match the full canonical URL: a dot, the lowercase host and the path, as in
``.www.example.org/en/1``. In a glob, ``?`` matches one character and ``*`` any sequence of characters,
both excluding ``/``. ``**`` matches any sequence, and a backslash escapes the next character.

Each glob uses one bit per character, and all globs are packed into one array of 64-bit words. A Shift-And
step advances every rule by one byte for every URL in a batch, so no rule can cause backtracking.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract

from playledger.llm.arrays import join_texts
from playledger.llm.batches import annotate
from playledger.llm.text import lower_ascii

ALLOW, BLOCK = "allow", "block"
# The masks take 64 bytes per state, so this caps the broadcast automaton at 64 MB.
MAX_STATES = 1 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GLOB_ELEMENT = re.compile(rb"\*+|\\.|.", re.DOTALL)
_ANY_BYTE = np.arange(256)
_NOT_SLASH = _ANY_BYTE[_ANY_BYTE != ord("/")]
_UTF8_CONTINUATION_BYTES = np.arange(0x80, 0xC0)
_UTF8_START_BYTES = np.setdiff1d(_NOT_SLASH, _UTF8_CONTINUATION_BYTES)
_STATE_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Rule:
    """A named glob over the canonical URL and the verdict for URLs that match it."""

    name: str
    glob: str
    verdict: str


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[Rule]:
    """Build rules from ``(verdict, host, path)`` tuples, sorted longest first.

    Each rule matches its host and all subdomains, and treats its path as a prefix. Hosts must be lowercase.
    """

    def escape_glob(text: str) -> str:
        return re.sub(r"[*?\\]", r"\\\g<0>", text)

    rules = [
        Rule(host + path, f"*.{escape_glob(host + (path or '/'))}**", verdict)
        for verdict, host, path in sites
    ]
    return sorted(rules, key=lambda rule: -len(rule.name))


# Hosts and paths that rarely contain useful training text.
BLOCKLIST_RULES = tuple(
    Rule(name, glob, BLOCK)
    for name, globs in {
        "gambling": ("*casino**", "*poker**", "*-bets.**", "*.betting**"),
        "adult": ("*porn**", "*.xxx/**", "*.adult-**", "*.adult.**"),
        "pharmacy": ("*viagra**", "*-pills.**"),
        "advertising": (
            "*.ads.**",
            "*.ads-**",
            "*.adserver*.**",
            "*.spam-**",
            "*.link?farm**",
        ),
        "account": (
            "**/wp-admin/**",
            "**/login",
            "**/login.*",
            "**/cart/**",
            "**/checkout/**",
        ),
        "download": ("**/*.exe", "**/*.apk", "**/*.zip", "**/*.torrent"),
    }.items()
    for glob in globs
)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = BLOCKLIST_RULES, otherwise: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the name of the first matching ``rule``, and its ``verdict``.

    The host extends from after the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. If no rule matches, the rule is null and the
    verdict is ``otherwise``. URLs are never truncated. All rows are preserved, including duplicates.
    Existing output columns are overwritten, and empty input returns no rows.
    """
    names = pa.array([*(rule.name for rule in rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in rules), otherwise])
    rules_bc = pages.sparkSession.sparkContext.broadcast(
        (GlobAutomaton([r.glob for r in rules]), names, verdicts)
    )

    def classify_batch(urls: list[bytes]) -> dict:
        automaton, rule_names, rule_verdicts = rules_bc.value
        rule_indices = automaton.first_matches(urls)
        return {
            "rule": rule_names.take(rule_indices),
            "verdict": rule_verdicts.take(rule_indices),
        }

    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": lower_ascii(host), "path": path})
    return annotate(
        parsed_df,
        classify_batch,
        "rule string, verdict string",
        concat(lit("."), "host", "path"),
    )


class GlobAutomaton:
    """A bit-parallel NFA over multiple globs. Each has a start state plus one state per literal byte or ``?``.

    ``_enter[byte]`` masks the states that a byte can enter from the preceding state, and ``_stay[byte]``
    masks those with a self-loop on it. Start states cannot be entered, so matches never cross between globs.
    """

    def __init__(self, globs: Sequence[str]):
        patterns = [_GLOB_ELEMENT.findall(glob.encode()) for glob in globs]
        sizes = [
            1 + sum(not element.startswith(b"*") for element in pattern)
            for pattern in patterns
        ]
        if sum(sizes) > MAX_STATES:
            raise ValueError(
                f"The rules need {sum(sizes)} states; apply them in lists of at most {MAX_STATES}"
            )
        num_words = sum(sizes) // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        self._final_states = np.cumsum(sizes, dtype=np.int64) - 1
        for pattern, size, final_state in zip(
            patterns, sizes, self._final_states.tolist()
        ):
            self._add(pattern, final_state - size + 1)

    def _add(self, pattern: list[bytes], state: int) -> None:
        _set_bit(self._initial, ..., state)
        for element in pattern:
            if element.startswith(b"*"):
                _set_bit(
                    self._stay, _NOT_SLASH if element == b"*" else _ANY_BYTE, state
                )
                continue
            state += 1
            _set_bit(
                self._enter,
                _UTF8_START_BYTES if element == b"?" else element[-1],
                state,
            )
            if element == b"?":
                _set_bit(self._stay, _UTF8_CONTINUATION_BYTES, state)
        _set_bit(self._final, ..., state)

    def first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._initial))
        accepted = (
            self._accepted(texts[start : start + batch_size])
            for start in range(0, len(texts), batch_size)
        )
        return np.searchsorted(
            self._final_states,
            np.concatenate([_lowest_set_bits(states) for states in accepted]),
        )

    def _accepted(self, texts: Sequence[bytes]) -> np.ndarray:
        data, offsets = join_texts(texts)
        raw = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max())
        )
        states = np.tile(self._initial, (len(texts), 1))
        for position, count in enumerate(active_counts.tolist()):
            byte = raw[starts[:count] + position]
            current = states[:count]
            shifted = current << np.uint64(1)
            shifted[:, 1:] |= current[:, :-1] >> np.uint64(63)
            current &= self._stay[byte]
            current |= shifted & self._enter[byte]
        return (states & self._final)[np.argsort(longest_first)]


def _set_bit(masks: np.ndarray, rows: object, state: int) -> None:
    masks[rows, state // 64] |= np.uint64(1 << state % 64)


def _lowest_set_bits(states: np.ndarray) -> np.ndarray:
    """Return the index of the lowest set bit in each row, or the row's bit width if no bit is set."""
    word_idx = (states != 0).argmax(axis=1)
    bits = states[np.arange(len(states)), word_idx]
    return np.where(
        bits != 0,
        64 * word_idx + np.bitwise_count(~bits & (bits - np.uint64(1))),
        64 * states.shape[1],
    )
