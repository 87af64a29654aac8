"""Strict, type-preserving JSON parsing. Each function takes and returns a SQL expression string.

`from_json` is too lenient for validation: it ignores trailing text after the first value and does not distinguish
`"7"` from `7`. To avoid this, every JSON string is prefixed with a marker before parsing and all values are read as
strings. A *marked value* that starts with the marker was a JSON string; any other is the JSON representation of an
integer, boolean, array or object. Numbers that the parser would normalise, such as `3.70` and `-0`, are quoted with
a trailing marker.
"""

MARKER = "~"

_STRING_CONTENT = r'((?:[^"\\]++|\\.)*+)'
_FLOAT_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_LOSSY_NUMBER_PATTERN = rf"(?<![0-9])({_FLOAT_PATTERN}|-0)(?=\s*[,\]}}])"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def add_json_markers(raw_json: str) -> str:
    """Add markers to strings (including object keys) and numbers that parse lossily. Invalid JSON stays invalid."""
    return f"""regexp_replace({raw_json}, r'"{_STRING_CONTENT}"|{_LOSSY_NUMBER_PATTERN}', '"$2{MARKER}$1"')"""


def parse_json_strict(marked_json: str, data_type: str) -> str:
    """Parse marked JSON, returning null unless the entire input is a single value of `data_type`.

    The input is wrapped in an object with two unmarked sentinel keys. The parsed map has exactly those keys only if
    the input is one complete value with no trailing content.
    """
    parsed = f"""from_json('{{"value":' || {marked_json} || ',"end":null}}', 'map<string, {data_type}>', {_STRICT_JSON_OPTIONS})"""
    return f"get(filter(array({parsed}), wrapper -> map_keys(wrapper) = array('value', 'end')), 0)['value']"


def as_text(value: str) -> str:
    """Convert a marked value to text: the content of a string, or the JSON representation of any other type."""
    pattern = rf'("){MARKER}{_STRING_CONTENT}"|"([^"{MARKER}]++){MARKER}"|{MARKER}\z'
    return f"if(startswith({value}, '{MARKER}'), substr({value}, 2), regexp_replace({value}, r'{pattern}', '$1$2$1$3'))"


def as_integer(value: str) -> str:
    """Convert a marked value to a bigint, or null if it is not a 64-bit integer."""
    return f"if({value} = '-0{MARKER}', 0L, try_cast({value} AS bigint))"


def as_label(value: str) -> str:
    """Convert a marked value to a binary label, or null if it is not the integer 0 or 1."""
    return f"CASE {value} WHEN '0' THEN 0 WHEN '-0{MARKER}' THEN 0 WHEN '1' THEN 1 END"


def as_boolean(value: str) -> str:
    """Convert a marked value to a boolean, or null if it is not a JSON boolean."""
    return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_text_array(value: str) -> str:
    """Convert a marked value to an array of strings, or null if it is not a JSON array."""
    return f"if(startswith({value}, '['), transform(from_json({value}, 'array<string>'), x -> {as_text('x')}), NULL)"
