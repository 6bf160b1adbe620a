"""Parse JSON feed documents, tolerating schema mismatches.

The same rules apply throughout. A field is null when it is missing or JSON null, when its parent has an
unexpected type, or when the input is not valid JSON. In a string field, an integer is read as its digits and any
other non-string value as its JSON text. A field declared ``variant`` keeps its JSON type, and is SQL null only
when its key is absent.
"""

import secrets

# A schema is "string", "variant", a dict of field schemas, or a list containing the array's element schema.
JsonSchema = str | dict | list

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'misfit')"
)
# Marks content this module injects into a document. Randomized to avoid collisions with input; never appears in results.
_NUMBER_MARKER = f"s{secrets.token_hex(8)}"
_BODY = f"{_NUMBER_MARKER}0"
_END = f"{_NUMBER_MARKER}1"

# Resumes at the end of the previous match, skips strings and short integers, and captures a number a parser may reformat.
_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,18}+(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"
)
_INTEGER_PATTERN = r"\A([+-]?\d+)\z"
_ISO_DATE_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d)"
_MILLIS_PER_DAY = 86_400_000
# 0001-01-01 and 9999-12-31, in days since the Unix epoch.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(expr: str) -> str:
    """Build a select expression that evaluates ``expr`` exactly once per row.

    Catalyst inlines a projected expression into every filter and join condition that it pushes below the
    projection. Predicates on a generator's output are not pushed down, so a one-element explode prevents an
    expensive parse from being repeated.
    """
    return f"explode(array({expr}))"


def shape(*texts: str, **field_schemas: JsonSchema | None) -> dict:
    """Build an object schema from string field names (``texts``) and ``field_schemas`` (``None`` omits a field)."""
    return dict.fromkeys(texts, "string") | {
        name: schema for name, schema in field_schemas.items() if schema is not None
    }


def array_schema(*texts: str, **field_schemas: JsonSchema | None) -> list:
    """Build the schema for an array of objects. With no fields, the elements can only be counted."""
    return [shape(*texts, **field_schemas)]


def parse_document(text: str, schema: JsonSchema) -> str:
    """Parse ``text`` with the given ``schema``, returning null unless the entire input is a single JSON value.

    ``from_json`` skips undeclared fields and is twice as fast as building a variant, but it cannot recover
    after a type mismatch. The few documents it flags as corrupt are reparsed as a variant, which nulls only
    the mismatched part. Both parsers ignore trailing content after the first value, so the input is wrapped
    in a JSON envelope that stays intact only if the input has no extra closing brackets or trailing content.
    """
    envelope = (
        f"""concat('{{"{_NUMBER_MARKER}":{{"{_BODY}":[', {text}, '],"{_END}":[]}}}}')"""
    )
    envelope_ddl = f"'struct<{_NUMBER_MARKER}: map<string, {_schema_to_ddl([schema])}>, misfit: string>'"
    is_valid = f"""read -> read.misfit IS NULL AND map_keys(read.{_NUMBER_MARKER}) = array('{_BODY}', '{_END}')
        AND size(read.{_NUMBER_MARKER}.{_BODY}) = 1"""
    fast_path, fallback = (
        f"get(filter(array({parsed}), {is_valid}), 0).{_NUMBER_MARKER}.{_BODY}"
        for parsed in (
            f"from_json({envelope}, {envelope_ddl}, {_STRICT_JSON_OPTIONS})",
            f"try_variant_get(try_parse_json({envelope}), '$', {envelope_ddl})",
        )
    )
    return f"coalesce({fast_path}, {_with_raw_strings(fallback, [schema], envelope, f'$.{_NUMBER_MARKER}.{_BODY}')})[0]"


def extract_subdocument(text: str, path: str, variant: str, schema: JsonSchema) -> str:
    """Cast ``variant``, the value at ``path`` in ``text``, to ``schema`` using the same rules as ``parse_document``."""
    return _with_raw_strings(
        field(variant, "$", _schema_to_ddl(schema)), schema, text, path
    )


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one JSON value, of any type."""
    return f"({parse_document(text, 'variant')} IS NOT NULL)"


def escape_numbers(text: str) -> str:
    """Escape decimals, exponents and large integers as marked strings so a JSON round trip cannot alter them.

    Apply this before splitting a document into fragments for storage, then pass each to ``unescape_numbers``.
    """
    return f"""regexp_replace({text}, r'{_LOSSY_NUMBER_PATTERN}', '$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"')"""


def unescape_numbers(text: str) -> str:
    """Reverse ``escape_numbers`` in a document fragment, or in a single field that was read as a string."""
    return f"""replace(replace(replace({text}, '"{_NUMBER_MARKER}'), '{_NUMBER_MARKER}"'), '{_NUMBER_MARKER}')"""


def field(variant: str, path: str, data_type: str = "string") -> str:
    """Return the value at ``path`` in a variant, or null if it is missing or cannot be cast to ``data_type``."""
    return f"try_variant_get({variant}, '{path}', '{data_type}')"


def size_or_zero(array_expr: str) -> str:
    """Return the size of an array, or 0 if it is null."""
    return f"coalesce(array_size({array_expr}), 0)"


def first_non_null(array_expr: str) -> str:
    """Return the first non-null element of an array."""
    return f"get(array_compact({array_expr}), 0)"


def parse_extended_int(variant: str, data_type: str = "int") -> str:
    """An integer written ``{"$numberInt": "3"}``, ``{"$numberLong": "3"}``, ``3`` or ``"3"``.

    Any other spelling, or a number too large for ``data_type``, is null.
    """
    wrapped_values = (
        _get_string(variant, f"$.$number{suffix}") for suffix in ("Int", "Long")
    )
    int_text = f"coalesce({', '.join(wrapped_values)}, {_get_text_if_type(variant, '$', 'BIGINT', 'STRING')})"
    return (
        f"try_cast({_extract_first_match(int_text, _INTEGER_PATTERN)} AS {data_type})"
    )


def parse_iso_date(text: str) -> str:
    """Parse the ISO date in the first ten characters of ``text``, ignoring any time and offset."""
    return f"try_cast({_extract_first_match(text, _ISO_DATE_PATTERN)} AS date)"


def parse_extended_date(variant: str) -> str:
    """Parse a date from epoch milliseconds or an ISO string, independent of the session time zone.

    ``{"$date": {"$numberLong": "ms"}}`` and ``{"$date": ms}`` yield the UTC date. ``{"$date": text}`` and plain
    strings yield their date prefix. Any other format, or an invalid date, yields null.
    """
    wrapped_millis = _extract_first_match(
        _get_string(variant, "$.$date.$numberLong"), _INTEGER_PATTERN
    )
    millis = f"try_cast(coalesce({wrapped_millis}, {_get_text_if_type(variant, '$.$date', 'BIGINT', 'DECIMAL', 'DOUBLE')}) AS double)"
    day = f"floor({millis} / {_MILLIS_PER_DAY})"
    text = f"coalesce({field(variant, '$.$date')}, {field(variant, '$')})"
    return f"IF({day} BETWEEN {_FIRST_DAY} AND {_LAST_DAY}, date_from_unix_date(int({day})), {parse_iso_date(text)})"


def _schema_to_ddl(schema: JsonSchema) -> str:
    if isinstance(schema, dict):
        return f"struct<{', '.join(f'`{name}`: {_schema_to_ddl(field_schema)}' for name, field_schema in schema.items())}>"
    return f"array<{_schema_to_ddl(schema[0])}>" if isinstance(schema, list) else schema


def _with_raw_strings(value: str, schema: JsonSchema, source: str, path: str) -> str:
    """Replace the string fields of a variant-derived ``value`` with those at ``path`` in the ``source`` JSON.

    A variant serializes ``-3.0`` as ``-3`` and sorts keys, whereas the functions used here match ``from_json``.
    This keeps a field's value the same even if another part of the document does not match the schema.
    """
    fragment = source if path == "$" else f"get_json_object({source}, '{path}')"
    if isinstance(schema, list):
        element = _with_raw_strings("element", schema[0], "source", "$")
        return f"zip_with({value}, from_json({fragment}, 'array<string>'), (element, source) -> {element})"
    if schema and isinstance(schema, dict):
        fields = (
            f"'{name}', {_with_raw_strings(f'{value}.`{name}`', field_schema, source, f'{path}.{name}')}"
            for name, field_schema in schema.items()
        )
        return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return fragment if schema == "string" else value


def _get_string(variant: str, path: str) -> str:
    """Return the JSON string at ``path``, or null. Only strings cast to binary, so one lookup also checks the type."""
    return f"CAST({field(variant, path, 'binary')} AS string)"


def _get_text_if_type(variant: str, path: str, *types: str) -> str:
    """Return the value at ``path`` as a string if its type is one of ``types``, ignoring decimal precision."""
    actual_type = (
        f"substring_index(schema_of_variant({field(variant, path, 'variant')}), '(', 1)"
    )
    return f"IF({actual_type} IN ({', '.join(map(repr, types))}), {field(variant, path)}, NULL)"


def _extract_first_match(text: str, pattern: str) -> str:
    # Return null when nothing matches: casting an empty string would throw and catch an exception per row.
    return f"get(regexp_extract_all({text}, r'{pattern}', 1), 0)"
