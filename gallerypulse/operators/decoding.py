"""Decode raw payloads and press timestamps into columns.

Each step is a separate projection, so Spark evaluates an expensive expression only once no matter
how often the next step references it.
"""

from pyspark.sql import DataFrame

from gallerypulse.functions import iso_time, strict_json
from gallerypulse.functions.expressions import first_matching_label, let, struct
from gallerypulse.functions.patterns import extract_groups, consists_of, pattern_literal

FIELDS = ("at", "site", "val", "type")
REQUIRED_FIELDS = ("at", "site", "val")

# Fast path: 90% of messages use this layout. Matching it with a regex is much cheaper than full
# JSON parsing and yields the same fields.
_EXTRA_FIELD_PATTERN = (
    rf'"(?!(?:{"|".join(FIELDS)})")\w+": ?(?:"[\w .-]*"|-?(?:0|[1-9]\d*)(?:\.\d+)?)'
)
_FAST_PATH_PATTERN = (
    rf'\{{(?:{_EXTRA_FIELD_PATTERN}, ?)*+"at": ?"(?<at>{iso_time.COMMON_FORMAT_PATTERN})"'
    r', ?"site": ?(?<quote>"?)(?<site>0|[1-9]\d*)\k<quote>'
    rf', ?"val": ?(?<val>-?\d)(?:, ?"type": ?(?<type>\d))?(?:, ?{_EXTRA_FIELD_PATTERN})*+\}}'
)
_FAST_PATH_TEMPLATES = (
    "{at}",
    "{quote}",
    "{site}",
    "{val}",
    "{type}",
    *iso_time.COMMON_FORMAT_TEMPLATES,
)


def with_pushdown_barrier(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns through a generator to block predicate pushdown on them.

    To push a filter down, Catalyst inlines the column's full expression into it, which would
    parse every message repeatedly. It does not do so across a generator.
    """
    return rows.selectExpr("*", f"inline(array({struct(**expressions)}))")


def _parse_fields_fast(groups: str) -> str:
    at, quote, site, val, type_, *time_parts = (
        f"{groups}[{index}]" for index in range(len(_FAST_PATH_TEMPLATES))
    )
    return struct(
        object_error="string(NULL)",
        at_kind="'string'",
        site_kind=f"IF({quote} = '', 'integer', 'string')",
        val_kind="'integer'",
        type_kind=f"IF({type_} = '', 'absent', 'integer')",
        at_text=at,
        reading=iso_time.build_timestamp_parts(*time_parts),
        site_digits=site,
        val_number=f"int({val})",
        type_number=f"IF({type_} = '', NULL, double(int({type_})))",
    )


def _parse_fields_fallback(payload: str) -> str:
    field_tokens = {
        field: f"tokens[{index}]" for index, field in enumerate(FIELDS, start=1)
    }
    error_conditions = {
        "null_message": f"{payload} IS NULL",
        "undecodable": "tokens IS NULL",
        "not_object": "tokens[0] = ''",
    }
    kinds = {
        f"{field}_kind": f"IF(tokens[0] != '', {strict_json.token_kind(field_tokens[field])}, NULL)"
        for field in FIELDS
    }
    at, site, val, type_ = field_tokens.values()
    at_text = strict_json.string_content(at)
    site_text = strict_json.string_content(site)
    fields = struct(
        object_error=first_matching_label(error_conditions),
        **kinds,
        at_text=at_text,
        reading=iso_time.parse_timestamp_parts(at_text),
        site_digits=f"""CASE
            WHEN {consists_of(site_text, "0123456789")} THEN {site_text}
            WHEN {strict_json.is_integer(site)} THEN {site} END""",
        val_number=f"IF({strict_json.is_integer(val)}, try_cast({val} AS INT), NULL)",
        type_number=f"IF({strict_json.is_finite_number(type_)}, double({type_}), NULL)",
    )
    return let(
        "tokens",
        strict_json.extract_tokens(strict_json.decode_utf8(payload), FIELDS),
        fields,
    )


def _time_at_column(time_parts: str) -> str:
    timestamp = iso_time.timestamp_from_parts(
        f"{time_parts}.day", f"{time_parts}.clock", f"{time_parts}.utc_offset"
    )
    return f"{timestamp} AS time_at"


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode each `payload` on a best-effort basis, without validating it.

    Adds `object_error` if it is not a JSON object, and otherwise each field's JSON type as
    `<field>_kind`. For fields of a compatible type, also adds `at_text` (parsed into `reading` and
    `time_at`), `site_digits`, `val_number` and `type_number`.
    """
    fast_path_groups = extract_groups(
        "string(payload)", _FAST_PATH_PATTERN, _FAST_PATH_TEMPLATES
    )
    fields = f"IF(usual[0] != '', {_parse_fields_fast('usual')}, {_parse_fields_fallback('payload')})"
    return (
        messages.selectExpr("*", f"{fast_path_groups} AS usual")
        .selectExpr("* EXCEPT (usual)", f"{fields} AS fields")
        .selectExpr("* EXCEPT (fields)", "fields.*", _time_at_column("fields.reading"))
    )


def decode_error() -> str:
    """Return a SQL expression for the error code of a `decode_payloads` row.

    It is null if the payload is a JSON object with all required fields.
    """
    has_missing_field = " OR ".join(
        f"{field}_kind = 'absent'" for field in REQUIRED_FIELDS
    )
    return f"coalesce(object_error, IF({has_missing_field}, 'missing_field', NULL))"


def payload_template(payload: str) -> str:
    """Return a SQL expression that masks the leading values of a payload in the common layout.

    The template has the same fields and JSON types as the payload, but low cardinality within a
    feed. It is null if the payload is not valid UTF-8.
    """
    prefix_pattern = rf'\A(\{{(?:{_EXTRA_FIELD_PATTERN}, ?)*+"at": ?")[\w:.+-]*(", ?"site": ?"?\d"?, ?"val": ?)\d\b'
    text = strict_json.decode_utf8(payload)
    return f"regexp_replace({text}, {pattern_literal(prefix_pattern)}, '$1$2 0')"


def with_press_time(rows: DataFrame) -> DataFrame:
    """Parse ISO 8601 `at_text` into its parts (`reading`) and `time_at` (null if unparseable)."""
    fast_path_groups = extract_groups(
        "at_text", iso_time.COMMON_FORMAT_PATTERN, iso_time.COMMON_FORMAT_TEMPLATES
    )
    fast_path_parts = iso_time.build_timestamp_parts("usual[0]", "usual[1]", "usual[2]")
    fallback_parts = iso_time.parse_timestamp_parts("at_text")
    return (
        rows.selectExpr("*", f"{fast_path_groups} AS usual")
        .selectExpr(
            "* EXCEPT (usual)",
            f"IF(usual[0] != '', {fast_path_parts}, {fallback_parts}) AS reading",
        )
        .selectExpr("*", _time_at_column("reading"))
    )
