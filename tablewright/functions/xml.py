"""Parse and serialize individual XML records using only column expressions.

Spark's XML parser checks that a record is well-formed. Fields are then extracted from the raw text,
because that parser cannot enumerate them, matches names case-insensitively, and returns nested tags as text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    from_xml,
    get,
    is_valid_utf8,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

ATTRIBUTE_PREFIX = "_"
CORRUPT_RECORD_COLUMN = "_corrupt_record"
PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# The predefined XML entities, and the characters XML 1.0 forbids (as the body of a regex character class).
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;"}
_INVALID_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF"

_TOKEN = r"""(?s)[^<]++|<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_ATTRIBUTE = r"""(?s)\s([^\s=/>]++)\s*+=\s*+(["'])(.*?)\2"""

# Fast path: most records are plain (one attribute and flat children, all unescaped single-line text) and skip the parser.
# The ranges match faster than a negated class. They exclude control characters and <>&, plus quotes and = in attribute values.
_NAME = r"[a-zA-Z]\w*"
_PLAIN_VALUE = r"[?-\uD7FF(-; !#$%]*"
_PLAIN_CHILD = rf"<({_NAME})>[?-\uD7FF -%'-;=]*</\2>"
_PLAIN_START = rf"""<({_NAME}) {_NAME}=(?:"{_PLAIN_VALUE}"|'{_PLAIN_VALUE}')>"""
_PLAIN_RECORD = rf"\A{_PLAIN_START}(?:[ \t\r\n]*{_PLAIN_CHILD})*+[ \t\r\n]*</\1>\z"


def parse_record_fields(record: Column) -> Column:
    """Return a record's attributes and direct children in document order, or null if it is malformed.

    Each field is a struct of ``name`` (prefixed with an underscore for attributes), ``text``
    (decoded and untrimmed, with nested tags removed) and ``is_attribute``.
    """
    return when(record.rlike(_PLAIN_RECORD), _parse_plain_record(record)).otherwise(
        _parse_general_record(record)
    )


def is_well_formed(record: Column) -> Column:
    """Check whether ``parse_record_fields`` can parse a record. Plain records only need a regex match."""
    return (
        record.rlike(_PLAIN_RECORD).eqNullSafe(True)
        | _parse_general_record(record).isNotNull()
    )


def escape_xml(text: Column) -> Column:
    """Escape text so that it round-trips as element content or an attribute value."""
    for char, entity in {
        **_ENTITIES,
        "\t": "&#9;",
        "\n": "&#10;",
        "\r": "&#13;",
    }.items():
        text = replace(text, lit(char), lit(entity))
    return text


def is_valid_xml_text(text: Column) -> Column:
    """Check whether the text can be represented in XML. Nulls are valid because they are omitted."""
    return text.isNull() | (
        is_valid_utf8(text) & ~text.rlike(f"[{_INVALID_XML_CHARS}]")
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if lambdas reference it repeatedly."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def _parse_plain_record(record: Column) -> Column:
    """Parse the fields of a plain record, where every '<' starts a tag and every '>' ends one."""

    def parse_field(fragment: Column, index: Column) -> Column:
        tag = substring_index(fragment, ">", 1)
        text = substring_index(fragment, ">", -1)
        name = concat(
            lit(ATTRIBUTE_PREFIX),
            substring_index(substring_index(tag, "=", 1), " ", -1),
        )
        attribute = _field_struct(
            name, btrim(substring_index(tag, "=", -1), lit("'\"")), True
        )
        return when(index == 0, attribute).otherwise(_field_struct(tag, text, False))

    return transform(
        F.filter(split(record, "<"), lambda part: (part != "") & ~part.startswith("/")),
        parse_field,
    )


def _parse_general_record(record: Column) -> Column:
    """Parse the fields of an arbitrary record, returning null if it is malformed."""
    # The schema needs a dummy field, otherwise Spark skips parsing the record.
    is_parsable = from_xml(
        record, f"` ` string, {CORRUPT_RECORD_COLUMN} string", PERMISSIVE_OPTIONS
    )[CORRUPT_RECORD_COLUMN].isNull()
    # The parser accepts some invalid characters and ignores anything after the record's end tag.
    is_clean = ~record.rlike(f"[{_INVALID_XML_CHARS}]") & record.rlike(r">\s*\z")
    tokens_expr = regexp_extract_all(record, lit(_TOKEN), 0)
    fields = let(
        tokens_expr,
        lambda tokens: concat(
            _parse_attributes(get(tokens, 0)), _parse_children(tokens)
        ),
    )
    return when(is_clean & is_parsable, fields)


def _parse_attributes(start_tag: Column) -> Column:
    def parse_attribute(name: Column, value: Column) -> Column:
        text = _decode_entities(regexp_replace(value, r"\r\n|[\t\n\r]", " "))
        return _field_struct(concat(lit(ATTRIBUTE_PREFIX), name), text, True)

    return zip_with(
        *(regexp_extract_all(start_tag, lit(_ATTRIBUTE), group) for group in (1, 3)),
        parse_attribute,
    )


def _parse_children(tokens: Column) -> Column:
    """Parse the root element's direct children, returning null if there is more than one root.

    A direct child begins at a start tag where the root is the only element still open.
    """

    def find_token_indices(pattern: str) -> Column:
        return array_compact(
            transform(tokens, lambda token, index: when(token.rlike(pattern), index))
        )

    def parse_child(start: Column, end: Column) -> Column:
        text = array_join(
            transform(F.slice(tokens, start + 1, end - start), _token_text), ""
        )
        return _field_struct(
            regexp_extract(get(tokens, start), r"[^<\s/>]+", 0), text, False
        )

    def extract_children(tag_indices: Column) -> Column:
        opens, closes = tag_indices[0], tag_indices[1]
        starts = F.filter(
            opens, lambda pos, i: coalesce(get(closes, i - 2) < pos, i == 1)
        )
        ends = F.filter(
            closes,
            lambda pos, i: coalesce(get(opens, i + 2) > pos, i == size(closes) - 2),
        )
        early_root_closes = F.filter(closes, lambda pos, i: get(opens, i + 1) > pos)
        return when(
            (size(opens) == size(closes)) & (size(early_root_closes) == 0),
            zip_with(starts, ends, parse_child),
        )

    return let(
        array(
            find_token_indices(r"\A<[^/!?]"),
            find_token_indices(r"(?s)\A<(?:/|[^!?].*/>\z)"),
        ),
        extract_children,
    )


def _token_text(token: Column) -> Column:
    token = regexp_replace(token, r"\r\n?", "\n")
    cdata_text = regexp_extract(token, r"(?s)\A<!\[CDATA\[(.*)\]\]>", 1)
    return when(token.startswith("<"), cdata_text).otherwise(_decode_entities(token))


def _decode_entities(text: Column) -> Column:
    def decode_part(part: Column) -> Column:
        digits = regexp_extract(part, "&#x?0*([0-9A-Fa-f]+)", 1)
        code_point_hex = when(part.startswith("&#x"), digits).otherwise(
            conv(digits, 10, 16)
        )
        utf32_with_bom = unhex(concat(lit("0000FEFF"), lpad(code_point_hex, 8, "0")))
        decoded = when(part.startswith("&#"), decode(utf32_with_bom, "UTF-32"))
        for char, entity in _ENTITIES.items():
            decoded = decoded.when(part == entity, char)
        return decoded.otherwise(part)

    parts = regexp_extract_all(text, lit("&[^;]*+;|[^&]++"), 0)
    return when(
        text.contains("&"), array_join(transform(parts, decode_part), "")
    ).otherwise(text)


def _field_struct(name: Column, text: Column, is_attribute: bool) -> Column:
    return struct(
        name.alias("name"), text.alias("text"), lit(is_attribute).alias("is_attribute")
    )
