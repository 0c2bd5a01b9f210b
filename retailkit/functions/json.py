"""Campaign extraction from the web event JSON payload.

All expressions are JVM-side (``from_json`` with a map schema), so they stay
inside whole-stage code generation and parse each payload once.

Semantics shared by every profile:

* the payload must be a well-formed JSON *object*; anything else (truncated
  text, ``key=value`` text, arrays, scalars) has no keys at all;
* a string value is taken unquoted and unchanged (case, blanks, Unicode and
  the empty string are kept);
* numbers are kept as they were sent (``1.50``, ``1e5``), booleans give their
  JSON text, arrays and objects their compact JSON text in the original key order.

Profiles differ on JSON null and on non-scalar values:

* ``postgres``: a JSON null counts as absent for the value, so the other key
  is tried; but the key still *exists* for first-touch candidate selection.
* ``mysql``: a JSON null is the four-letter text ``null`` and wins.
* ``sqlserver``: only strings, numbers and booleans count; null, arrays and
  objects are absent and the other key is tried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailkit.schemas import PROFILES, check_profile

CAMPAIGN_KEYS = ("utm_campaign", "campaign")  # payload keys, in order of preference
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _plain(col: Column) -> Column:
    """True for text that begins as an object and ends at its first closing brace.

    If such text parses, nothing can follow the object, so one parse is enough.
    """
    text = F.btrim(col, F.lit(" \t\r\n"))
    return text.startswith("{") & (F.instr(text, "}") == F.char_length(text))


def _object(col: Column, schema: str) -> Column:
    """The payload's map under strict parsing; NULL unless it is one well-formed object and nothing else."""
    is_object = F.ltrim(F.translate(col, "\t\r\n", "   ")).startswith("{")
    return F.when(_plain(col) | (is_object & _one_value(col)), F.from_json(col, schema, STRICT))


def _column(payload: Column | str) -> Column:
    return F.col(payload) if isinstance(payload, str) else payload


def payload_map(payload: Column | str = "payload") -> Column:
    """Top-level object as map<string,string>; NULL unless a well-formed object."""
    return _object(_column(payload), "map<string,string>")


def campaign_map(payload: Column | str = "payload") -> Column:
    """:func:`payload_map`, parsed only where the text can hold a campaign key, in plain letters or escaped ones; else NULL."""
    col = _column(payload)
    return F.when(col.contains("campaign") | col.contains("\\u"), payload_map(col))


def has_campaign_key(m: Column) -> Column:
    """True when the parsed object holds either campaign key, whatever its value."""
    return F.coalesce(
        F.map_contains_key(m, CAMPAIGN_KEYS[0]) | F.map_contains_key(m, CAMPAIGN_KEYS[1]),
        F.lit(False),
    )


def _values(m: Column, payload: Column) -> list[Column]:
    """Values of the campaign keys, in order of preference, with numbers as they stand in the payload."""
    found = []
    for key in CAMPAIGN_KEYS:
        value = F.element_at(m, F.lit(key))
        # The parser rewrites numbers.  An escaped quote cannot end a key, so matches are numbers after such a key.
        sent = F.regexp_extract_all(payload, F.lit(rf'"{key}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
        same = F.filter(sent, lambda n: n.try_cast("double") == value.try_cast("double"))
        found.append(F.when(value.rlike("^-?[0-9]"), F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value))
    return found


def _scalar(value: Column, key: str, payload: Column) -> Column:
    """A value that is a string, number or boolean.  Only text that looks like an array or object needs its type looked up."""
    typed = F.element_at(_object(payload, "map<string,variant>"), F.lit(key))
    is_text = F.coalesce(F.schema_of_variant(typed) == "STRING", F.lit(False))
    return F.when(F.coalesce(~value.rlike(r"^[\[{]"), F.lit(True)), value).when(is_text, value)


def campaign_from_map(m: Column, profile: str = "postgres", payload: Column | str = "payload") -> Column:
    """Campaign value from an already parsed payload (see module notes)."""
    check_profile(profile)
    payload = _column(payload)
    values = _values(m, payload)
    if profile == "mysql":
        (utm, campaign), (first, second) = CAMPAIGN_KEYS, (F.coalesce(v, F.lit("null")) for v in values)
        return F.when(F.map_contains_key(m, utm), first).when(F.map_contains_key(m, campaign), second)
    if profile == "sqlserver":
        values = [_scalar(v, key, payload) for v, key in zip(values, CAMPAIGN_KEYS)]
    return F.coalesce(*values)


def campaign_expr(payload: Column | str = "payload", profile: str = "postgres") -> Column:
    """Campaign of one payload under the given profile."""
    return campaign_from_map(campaign_map(payload), profile, payload)


def campaigns(payload: Column | str = "payload") -> Column:
    """All that attribution needs of a payload: whether it ``has_key``, and its campaign under each profile."""
    m = campaign_map(payload)
    return F.struct(has_campaign_key(m).alias("has_key"), *(campaign_from_map(m, p, payload).alias(p) for p in PROFILES))


def _one_value(col: Column) -> Column:
    """True when the text is one well-formed JSON value.

    The parser accepts trailing text after a complete value.  So the text is
    parsed as the only element of an array and as the only value of an object:
    whatever follows a value breaks one of them or adds an element.
    """
    element = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<string>", STRICT)
    member = F.from_json(F.concat(F.lit('{"v":'), col, F.lit("}")), "map<string,string>", STRICT)
    return F.coalesce((F.size(element) == 1) & (F.size(member) == 1), F.lit(False))


def is_json_value(payload: Column | str = "payload") -> Column:
    """True when the text is one well-formed JSON value of any kind; NULL for NULL."""
    col = _column(payload)
    return F.when(_plain(col), F.from_json(col, "map<string,string>", STRICT).isNotNull()).when(col.isNotNull(), _one_value(col))
