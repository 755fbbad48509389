"""Regex helpers for Spark SQL expressions."""

import re
from collections.abc import Iterable

_SEPARATOR = "\x01"


def pattern_literal(pattern: str) -> str:
    """Quote the pattern as a raw SQL string literal, so backslashes need no escaping."""
    if "'" in pattern:
        raise ValueError("a raw SQL string cannot hold a single quote")
    return f"r'{pattern}'"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {pattern_literal(anchored)})"


def consists_of(text: str, characters: str) -> str:
    """Check whether the text is non-empty and contains only `characters`. Cheaper than a regex."""
    return f"({text} != '' AND trim(LEADING '{characters}' FROM {text}) = '')"


def extract_groups(text: str, pattern: str, templates: Iterable[str]) -> str:
    """Extract an array with one string per template, such as `{hour}{minute}`, in a single match.

    `regexp_extract` would run the pattern once per group. If the pattern does not match the
    entire text, every group is empty. All groups must be named, and none may capture U+0001.
    """
    group_names = re.findall(r"\(\?<(\w+)>", pattern)
    backreferences = {
        name: f"${index}" for index, name in enumerate(group_names, start=1)
    }
    replacement = _SEPARATOR.join(templates).format(**backreferences)
    pattern_with_fallback = pattern_literal(rf"\A(?:{pattern}\z|(?s:.*+))")
    return f"split(regexp_replace({text}, {pattern_with_fallback}, '{replacement}'), '{_SEPARATOR}', -1)"
