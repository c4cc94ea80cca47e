"""Column expressions for JSON text: strict validity, salvage of broken lines, map clean-up.

Everything here is a built-in Spark expression, so it runs inside the JVM and inside
whole-stage code generation; no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON reading: Jackson's lenient extensions (single quotes, NaN, leading zeros,
# raw control characters, unknown escapes, unquoted names) are all switched off.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}

# JSON allows only these four characters as insignificant white space.
_JSON_WS = "[ \\t\\n\\r]*"
# With a dot for any character, since a class such as [\s\S] takes many times as long on long texts.
_OBJECT_SHAPE = "(?s)^" + _JSON_WS + "\\{.*\\}" + _JSON_WS + "$"


def json_object_text(text: Column) -> Column:
    """Return the compact form of ``text`` when it is exactly one JSON object, else NULL.

    Spark's JSON reader stops after the first value and ignores what follows, so the text is read as
    the first of two array elements. The second is a hash of the text, which the text cannot contain: if
    anything closes the array early or adds elements, it is not found in second place.
    """
    mark = F.xxhash64(text).cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", STRICT_JSON_OPTIONS)
    # The elements are bound to a lambda variable, so the text is read once although they are used three times.
    first = F.transform(F.array(wrapped), lambda w: F.when((F.size(w) == 2) & (F.get(w, 1) == mark), F.get(w, 0)))
    return F.when(text.rlike(_OBJECT_SHAPE), F.get(first, 0))


# The five rewrites that rescue a line with stray quotes or backslashes, applied once, in
# order, as Java regular expressions with their replacement strings:
#   1. drop white space around every double quote
#   2. replace the first character with an opening brace
#   3. after each ":", turn each following quote that is not followed by , or } into U+2018
#   4. turn the closing quote into U+2018 as well when a letter or digit follows the , or }
#   5. double a lone backslash unless it starts \b \n \r \t \' \" or a \\ pair
SALVAGE_REWRITES = [
    ('\\s*"\\s*', '"'),
    ("(?s)\\A.", "{"),
    ('((?:":"|\\G(?!\\A))[^"]*+)"(?![,}])', "$1‘"),
    ('(":"[^"]*+)"(?=[,}][\\p{L}\\p{Nd}])', "$1‘"),
    ("(?<!\\\\)((?:\\\\\\\\)*+)\\\\(?![bnrt'\"])", "$1\\\\\\\\"),
]


def salvage_text(text: Column) -> Column:
    """Apply the salvage rewrites to ``text``. Lossy: use only on lines that failed to parse."""
    out = text
    for pattern, replacement in SALVAGE_REWRITES:
        out = F.regexp_replace(out, F.lit(pattern), F.lit(replacement))
    return out


def is_blank(text: Column) -> Column:
    """True when the text is empty or only white space (space, tab, line breaks, controls)."""
    return ~text.rlike("[^\\x00-\\x20]")


def last_key_wins(m: Column) -> Column:
    """Drop earlier duplicates of a key from a map parsed from JSON, keeping the last value.

    Spark keeps repeated JSON keys as repeated map entries; lookups would then see the first.
    The rewrite only runs for maps that really hold a repeated key.
    """
    keys = F.map_keys(m)
    entries = F.map_entries(m)
    kept = F.filter(
        entries,
        lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), e["key"]),
    )
    return F.when(F.size(keys) == F.size(F.array_distinct(keys)), m).otherwise(F.map_from_entries(kept))


def trim_controls(text: Column) -> Column:
    """Trim characters up to U+0020 (space, tab and other controls) from both ends."""
    return F.regexp_replace(text, "^[\\x00-\\x20]+|[\\x00-\\x20]+$", "")


def _quoted(text: Column) -> Column:
    array = F.to_json(F.array(text))
    return F.substring(array, F.lit(2), F.length(array) - 2)


def with_top_fields(json_text: Column, changes: dict[str, Column | None], objects: tuple[str, ...] = ()) -> Column:
    """JSON object text with some of its own fields replaced, added or, for ``None``, dropped.

    New values are given as JSON text, and a NULL one leaves the field as it is. Fields inside nested
    objects are not touched. All other fields keep their order; strings stay strings, and ``objects``
    names the fields that hold JSON objects.
    """
    entries = F.map_entries(F.from_json(json_text, "map<string,string>"))
    others = F.filter(entries, lambda e: ~e["key"].isin([k for k, v in changes.items() if v is None]))
    new = {k: v for k, v in changes.items() if v is not None}

    def field(e: Column) -> Column:
        value = F.when(e["value"].isNull(), F.lit("null"))
        for name, text in new.items():
            value = value.when((e["key"] == name) & text.isNotNull(), text)
        value = value.when(e["key"].isin(*objects) & e["value"].startswith("{"), e["value"]) if objects else value
        return F.concat(_quoted(e["key"]), F.lit(":"), value.otherwise(_quoted(e["value"])))

    keys = F.transform(entries, lambda e: e["key"])
    added = [F.when(~F.array_contains(keys, name) & text.isNotNull(), F.concat(_quoted(F.lit(name)), F.lit(":"), text)) for name, text in new.items()]
    fields = F.concat(F.transform(others, field), F.array_compact(F.array(*added))) if added else F.transform(others, field)
    return F.concat(F.lit("{"), F.array_join(fields, ","), F.lit("}"))


def fence(df, *columns: str):
    """Return ``df`` with ``columns`` (default: all) behind an optimisation fence; they become its last ones.

    Catalyst pushes filters below projections by substituting each column's defining
    expression; for columns built from JSON parsing, salvage and decryption that copies the
    whole expression into the filter for every reference. A one-element generator is opaque
    to that rewrite, so everything below it is evaluated once per row. Columns behind the fence are
    copied and can't be pruned, so name just the costly ones.
    """
    behind = columns or df.columns
    return df.select(*[F.col(c) for c in df.columns if c not in behind], F.inline(F.array(F.struct(*[F.col(c) for c in behind]))))
