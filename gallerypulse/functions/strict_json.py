"""Strict JSON parsing using only built-in Spark functions.

Spark's JSON functions are too lenient for validation: they ignore trailing text and conflate
`3`, `3.0` and `"3"`. These expressions return *tokens* instead, which preserve the JSON type.
A scalar's token is its raw text, except that strings are unescaped (and keep their quotes).
The token of an array or object is its opening bracket, and the token of a missing member is
the empty string.

Nearly all messages are flat objects without escapes, which a single regex validates and parses.
The rest fall back to a general parser with no limit on length or nesting depth.
"""

from collections.abc import Sequence

from gallerypulse.functions.expressions import first_matching_label, let
from gallerypulse.functions.patterns import (
    extract_groups,
    consists_of,
    matches,
    pattern_literal,
)

# The lexical grammar of RFC 8259, plus NaN and the infinities, which kiosks may send.
# Repeated groups are possessive, so long texts neither backtrack nor overflow the stack.
_WHITESPACE = r"[ \t\r\n]*"
_COLON = f"{_WHITESPACE}:{_WHITESPACE}"
_BRACKETS = r"\[\]{}"
_PUNCTUATION = r"[\[\]{}:, \t\r\n]++"
_CHARACTERS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'"{_CHARACTERS}"'
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_UNQUOTED = f"(?>{_NUMBER}|true|false|null|NaN|-?Infinity)"
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*"'
_PLAIN_SCALAR = f"{_PLAIN_STRING}|{_UNQUOTED}"
_PLAIN_MEMBER = f"{_PLAIN_STRING}{_COLON}(?:{_PLAIN_SCALAR})"

_UNLIMITED_DEPTH = 2**31 - 1


def decode_utf8(payload: str) -> str:
    """Decode bytes to a string, or null if they are not valid UTF-8."""
    return f"try_validate_utf8(CAST({payload} AS STRING))"


def is_string(token: str) -> str:
    """Check whether the token is a quoted string."""
    return f"""startswith({token}, '"')"""


def is_integer(token: str) -> str:
    """Check whether the token is a number of any size with no fraction or exponent."""
    return consists_of(token, "-0123456789")


def is_finite_number(token: str) -> str:
    """Check whether the token is a numeric literal other than NaN, Infinity or -Infinity."""
    return consists_of(token, "+-.0123456789Ee")


def token_kind(token: str) -> str:
    """Return the name of the token's JSON type."""
    type_conditions = {
        "absent": f"{token} = ''",
        "string": is_string(token),
        "integer": is_integer(token),
        "array": f"startswith({token}, '[')",
        "object": f"startswith({token}, '{{')",
        "boolean": f"{token} IN ('true', 'false')",
        "null": f"{token} = 'null'",
    }
    return first_matching_label(type_conditions, otherwise="float")


def string_content(token: str) -> str:
    """Return a string token without its quotes, or null for any other type."""
    return f"IF({is_string(token)}, substr({token}, 2, length({token}) - 2), NULL)"


def _flat_object_pattern(member_pattern: str) -> str:
    """Build a regex for an object whose members all match `member_pattern`."""
    after_member = rf'{_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}}))'
    return rf"{_WHITESPACE}(?<brace>\{{){_WHITESPACE}(?:(?:{member_pattern}){after_member})*+\}}{_WHITESPACE}"


def _is_valid_json(text: str) -> str:
    """Check whether the text is exactly one JSON value.

    A regex validates the scalars, then `from_json` validates the structure with each scalar
    replaced by `""`. The structure is parsed both as a member value and as array contents; only a
    single value is valid in both positions. A trailing sentinel member confirms a complete parse.
    """
    has_valid_tokens = matches(
        text, f"(?:{_STRING}|{_PUNCTUATION}|{_UNQUOTED}(?!{_WHITESPACE}:))++"
    )
    scalar_pattern = pattern_literal(f"{_STRING}|{_UNQUOTED}")
    structure = f"""regexp_replace({text}, {scalar_pattern}, '""')"""
    wrapped = f"""replace('{{"a": ?, "b": [?], "read": true}}', '?', {structure})"""
    parsed = f"from_json({wrapped}, 'read BOOLEAN', map('maxNestingDepth', '{_UNLIMITED_DEPTH}'))"
    return f"({has_valid_tokens} AND {parsed}.read)"


def _is_object(document: str) -> str:
    opening_brace = pattern_literal(rf"\A{_WHITESPACE}\{{")
    return f"({document} RLIKE {opening_brace})"


def _split_after_delimiters(document: str, delimiters: str) -> str:
    """Split the document after each delimiter that is outside a string literal."""
    segment_pattern = pattern_literal(
        rf'\G(?:{_STRING}|[^"{delimiters}]++)*+[{delimiters}]'
    )
    return f"regexp_extract_all({document}, {segment_pattern}, 0)"


def _collapse_nested_values(document: str) -> str:
    """Replace each array or object nested in a JSON object with its opening bracket.

    A segment is top-level if and only if exactly one bracket before it is still unclosed.
    """
    indexed = "transform(pieces, (piece, place) -> named_struct('text', piece, 'place', place))"
    opening_segments = (
        f"filter({indexed}, piece -> right(piece.text, 1) IN ('[', '{{'))"
    )
    top_level = f"filter({opening_segments}, (piece, opened) -> 2 * opened - piece.place = 1).text"
    joined = f"concat(array_join({top_level}, ''), element_at(pieces, -1))"
    return let("pieces", _split_after_delimiters(document, _BRACKETS), joined)


def _unescape(scalar: str) -> str:
    unescaped = f"from_json(concat('[', {scalar}, ']'), 'ARRAY<STRING>')[0]"
    return rf"""IF(contains({scalar}, r'\'), concat('"', {unescaped}, '"'), {scalar})"""


def _parse_members(top_level: str) -> str:
    member_pattern = pattern_literal(rf"({_STRING}){_COLON}({_STRING}|[^ \t\r\n,}}]++)")
    keys, values = (
        f"regexp_extract_all(own, {member_pattern}, {group})" for group in (1, 2)
    )
    pair = (
        f"struct({string_content(_unescape('k'))} AS name, {_unescape('v')} AS token)"
    )
    return let("own", top_level, f"zip_with({keys}, {values}, (k, v) -> {pair})")


def extract_members(text: str) -> str:
    """Extract top-level (name, token) pairs, keeping duplicates; null unless text is one object."""
    return _parse_members(
        f"""CASE
        WHEN {matches(text, _flat_object_pattern(_PLAIN_MEMBER))} THEN {text}
        WHEN {_is_object(text)} AND {_is_valid_json(text)} THEN {_collapse_nested_values(text)} END"""
    )


def extract_raw_member(document: str, name: str) -> str:
    """Extract the raw value of the last top-level member with this name, or null if missing."""
    key_pattern = pattern_literal(rf"\A{_WHITESPACE}({_STRING}){_COLON}")
    member_name = string_content(_unescape(f"regexp_extract(piece, {key_pattern}, 1)"))
    is_member_start = f"seen.depth = 1 AND {member_name} = {name}"
    is_member_end = "seen.depth = 1 AND right(piece, 1) IN (',', '}')"
    next_state = f"""named_struct(
        'depth', seen.depth + int(right(piece, 1) IN ('[', '{{'))
                            - int(right(piece, 1) IN (']', '}}')),
        'place', seen.place + 1,
        'first', IF({is_member_start}, seen.place, seen.first),
        'last', coalesce(IF({is_member_start}, NULL, seen.last), IF({is_member_end}, seen.place, NULL)))"""
    initial_state = (
        "named_struct('depth', 0, 'place', 1, 'first', int(NULL), 'last', int(NULL))"
    )
    member = "array_join(slice(pieces, found.first, found.last - found.first + 1), '')"
    strip_pattern = pattern_literal(rf"\A{_WHITESPACE}{_STRING}{_COLON}|[,}}]\z")
    value = (
        rf"trim(TRAILING ' \t\r\n' FROM regexp_replace({member}, {strip_pattern}, ''))"
    )
    last_value = f"aggregate(pieces, {initial_state}, (seen, piece) -> {next_state}, found -> {value})"
    return let("pieces", _split_after_delimiters(document, f"{_BRACKETS},"), last_value)


def extract_tokens(text: str, names: Sequence[str]) -> str:
    """Parse a JSON object into an array of `{` followed by the last token for each name.

    Returns an array of empty strings for any other JSON value, and null for invalid JSON. The
    names must be valid regex group names.
    """
    member_patterns = [f'"{name}"{_COLON}(?<{name}>{_PLAIN_SCALAR})' for name in names]
    templates = [f"{{{name}}}" for name in ("brace", *names)]
    fast_path = extract_groups(
        text,
        _flat_object_pattern("|".join([*member_patterns, _PLAIN_MEMBER])),
        templates,
    )
    last_tokens = (
        f"aggregate(found, '', (t, m) -> IF(m.name = '{name}', m.token, t))"
        for name in names
    )
    fallback = let(
        "found",
        _parse_members(_collapse_nested_values(text)),
        f"array('{{', {', '.join(last_tokens)})",
    )
    return let(
        "flat",
        fast_path,
        f"""CASE
            WHEN flat[0] != '' THEN flat
            WHEN {_is_valid_json(text)} THEN IF({_is_object(text)}, {fallback}, flat) END""",
    )
