"""Reading change-event payloads: parse once, then coerce single fields.

Record values are JSON text kept verbatim.  They are parsed without a
declared schema into a ``VARIANT`` column (``try_parse_json``): text after
one complete JSON value is ignored, a repeated field keeps its last value
(see :func:`changestream.session.prepare`), and null, empty, invalid or
single-quoted text gives a null variant ("unreadable").

Field coercion follows the conversions of a JSON tree API (``asBoolean``,
``asText``), so a change event reads the same here as in a JVM consumer:

* as boolean: JSON ``true``; a string equal to ``true`` after trimming
  (case matters); a non-zero integer.  Everything else is false.
* as text: strings unchanged, booleans and numbers as written, JSON null as
  the text ``null``, objects and arrays as the empty string.
* as id: a string, number or boolean as text; anything else has no id.

Every function returns a Column, so the same expressions serve batch
tables and streams and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changestream.names import BOT, NON_BOT, PARSE_ERROR

# Type names printed by schema_of_variant for whole numbers.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Numbers written with a fraction of zeros, such as 1.0, lose it in a variant.
_ZERO_FRACTION = r"^DECIMAL\(([1-9]|1[0-8]),0\)$"
# Characters that Java's String.trim() removes from both ends (U+0000..U+0020).
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(value="value") -> Column:
    """Parse JSON text into a variant; null when unreadable."""
    return F.try_parse_json(_col(value))


def field(v: Column, path: str) -> Column:
    """A variant path such as ``$.meta.id``; SQL null when absent or not reachable."""
    return F.try_variant_get(v, path, "variant")


def variant_type(x: Column) -> Column:
    """The type name of a variant, e.g. ``BOOLEAN``, ``OBJECT<...>``, ``VOID`` for JSON null."""
    return F.schema_of_variant(x)


def _is_integer(t: Column) -> Column:
    # Whole numbers beyond 64 bits parse as DECIMAL(p,0) with p >= 19; smaller
    # decimals with scale 0 (such as 1.0) are written with a point.
    big = t.rlike(r"^DECIMAL\((19|[2-3][0-9]),0\)$")
    return t.isin(*_INTEGER_TYPES) | big


def json_type(value="value") -> Column:
    """Kind of the top-level JSON value: object, array, string, number, boolean or null.

    Null when the text is unreadable.  The kind of valid JSON is fixed by its
    first non-blank character, which avoids describing a whole document.
    """
    v = parse(value)
    first = F.regexp_extract(_col(value), r"^[ \t\r\n]*(.)", 1)
    kind = (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )
    return F.when(v.isNotNull(), kind)


def is_object(value="value") -> Column:
    """True when the value is readable JSON whose top level is an object."""
    return json_type(value) == "object"


def as_boolean(x: Column) -> Column:
    """Coerce a present field (a non-null variant) to boolean; null stays null."""
    t = variant_type(x)
    text = F.try_variant_get(x, "$", "string")
    return (
        F.when(x.isNull(), F.lit(None).cast("boolean"))
        .when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        .when(t == "STRING", F.regexp_replace(text, _JAVA_TRIM, "") == "true")
        .when(_is_integer(t), F.try_variant_get(x, "$", "decimal(38,0)") != 0)
        .otherwise(F.lit(False))
    )


def _scalar_text(x: Column, t: Column) -> Column:
    text = F.try_variant_get(x, "$", "string")
    return F.when(t.rlike(_ZERO_FRACTION), F.concat(text, F.lit(".0"))).otherwise(text)


def as_text(x: Column) -> Column:
    """Coerce a present field to text; null stays null."""
    t = variant_type(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(""))
        .otherwise(_scalar_text(x, t))
    )


def as_id(x: Column) -> Column:
    """A scalar (string, number, boolean) as text; null for JSON null, objects and arrays."""
    t = variant_type(x)
    scalar = ~(t.isin("VOID") | t.startswith("OBJECT") | t.startswith("ARRAY"))
    return F.when(x.isNotNull() & scalar, _scalar_text(x, t))


def bot_flag(v: Column, name: str = "bot") -> Column:
    """The ``bot`` field as boolean; null when unreadable, not an object or absent."""
    return as_boolean(field(v, f"$.{name}"))


def server_name(v: Column, name: str = "server_name") -> Column:
    """The ``server_name`` field as text; null when unreadable, not an object or absent."""
    return as_text(field(v, f"$.{name}"))


def document_id(v: Column, path: str = "$.meta.id") -> Column:
    """The nested ``meta.id`` as text; null when there is no usable id."""
    return as_id(field(v, path))


def _fail(message: str) -> Column:
    return F.raise_error(F.lit(message))


def _missing(v: Column, name: str, strict: bool) -> Column:
    if not strict:
        return F.lit(PARSE_ERROR)
    return F.when(v.isNull(), F.lit(PARSE_ERROR)).otherwise(
        _fail(f"change event without field {name}").cast("string"))


def label_of(x: Column, v: Column, name: str = "bot", strict: bool = False) -> Column:
    """The label from an extracted field ``x`` of the parsed payload ``v``."""
    return F.when(x.isNull(), _missing(v, name, strict)).when(as_boolean(x), F.lit(BOT)).otherwise(F.lit(NON_BOT))


def website_of(x: Column, v: Column, name: str = "server_name", strict: bool = False) -> Column:
    """The website key from an extracted field ``x`` of the parsed payload ``v``."""
    return F.when(x.isNull(), _missing(v, name, strict)).otherwise(as_text(x))


def bot_label(v: Column, name: str = "bot", strict: bool = False) -> Column:
    """``bot``, ``non-bot`` or ``parse-error``.

    Unreadable text is always ``parse-error``.  A readable value that is not an
    object or lacks the field is ``parse-error`` too, unless ``strict`` is set,
    in which case the job fails instead.
    """
    return label_of(field(v, f"$.{name}"), v, name, strict)


def website(v: Column, name: str = "server_name", strict: bool = False) -> Column:
    """The website key: ``server_name`` as text, or ``parse-error``."""
    return website_of(field(v, f"$.{name}"), v, name, strict)


def flag_of(x: Column, v: Column, name: str = "bot", strict: bool = False) -> Column:
    """:func:`as_boolean` in the signature :func:`with_field` expects."""
    return as_boolean(x)


def text_of(x: Column, v: Column, name: str = "server_name", strict: bool = False) -> Column:
    """:func:`as_text` in the signature :func:`with_field` expects."""
    return as_text(x)


def id_of(x: Column, v: Column, name: str = "meta.id", strict: bool = False) -> Column:
    """:func:`as_id` in the signature :func:`with_field` expects."""
    return as_id(x)


def string_of(x: Column, v: Column, name: str, strict: bool = False) -> Column:
    """The text of a JSON string; null for any other type."""
    return F.when(variant_type(x) == "STRING", F.try_variant_get(x, "$", "string"))


def whole_number_of(x: Column, v: Column, name: str, strict: bool = False) -> Column:
    """A JSON integer of up to 64 bits; null for anything else."""
    return F.when(_is_integer(variant_type(x)), F.try_variant_get(x, "$", "bigint"))


def truth_of(x: Column, v: Column, name: str, strict: bool = False) -> Column:
    """JSON true or false; null for anything else."""
    return F.when(variant_type(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def keep_where(df, flag: str):
    """Rows of ``df`` whose boolean column ``flag`` is true; ``flag`` is dropped.

    A ``filter`` on a column derived from the payload would be pushed below the
    projection that derives it, inlining the whole JSON parse into the filter
    and parsing every value again.  Exploding a zero-or-one element array over
    the already computed column selects the same rows while each value is
    parsed once.
    """
    one = F.explode(F.array_compact(F.array(F.when(F.col(flag), F.lit(True)))))
    return df.select("*", one.alias("_kept")).drop("_kept", flag)


def with_field(df, out: str, derive, name: str, value: str = "value", strict: bool = False,
               readable: bool = False):
    """Add column ``out`` derived from one payload field, parsing each value once.

    See :func:`with_fields`.
    """
    return with_fields(df, {out: (derive, name)}, value, strict, readable)


# JSON reader options matching try_parse_json: strict JSON only.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "allowUnquotedFieldNames": "false", "allowComments": "false"}


def with_fields(df, outputs: dict, value: str = "value", strict: bool = False, readable: bool = False):
    """Several derived columns from one read of each value.

    ``outputs`` maps each new column to ``(derive, field path)``; ``derive(x, v,
    name, strict)`` gets the field as a variant ``x`` (null when absent) and the
    parsed payload ``v``.  Intermediate values are staged as their own columns,
    so the optimizer evaluates them once rather than inlining them into every
    branch of the coercion.

    Unless ``strict`` or ``readable`` asks whether the whole value is readable
    JSON, only the requested fields are read (``from_json`` into variants),
    which skips building a variant of the whole document.  A value that is not
    valid JSON, or not an object, then gives null fields, just as with a full
    parse.  A nested path reads its top-level field whole and looks inside that,
    so the last of several fields of one name counts, whatever its type.
    """
    names = [name for _, name in outputs.values()]
    staged = df
    temp = []
    if strict or readable:
        staged = staged.withColumn("_payload", parse(value))
        temp.append("_payload")
        for i, name in enumerate(names):
            staged = staged.withColumn(f"_field{i}", field(F.col("_payload"), f"$.{name}"))
        payload_col = F.col("_payload")
    else:
        tops = sorted({name.split(".")[0] for name in names})
        schema = ", ".join(f"`{top}` variant" for top in tops)
        staged = staged.withColumn("_read", F.from_json(_col(value), schema, _STRICT_JSON))
        temp.append("_read")
        for i, name in enumerate(names):
            top, _, rest = name.partition(".")
            found = F.col("_read").getField(top)
            staged = staged.withColumn(f"_field{i}", field(found, f"$.{rest}") if rest else found)
        payload_col = F.lit(None)
    temp += [f"_field{i}" for i in range(len(names))]
    for i, (out, (derive, name)) in enumerate(outputs.items()):
        staged = staged.withColumn(out, derive(F.col(f"_field{i}"), payload_col, name, strict))
    return staged.drop(*temp)


def status_of(x: Column, v: Column, raw: Column) -> Column:
    """``ok`` / ``malformed`` / ``missing`` from the raw text, its parse and the field."""
    empty = raw.isNull() | (raw == "")
    return (F.when(empty, F.lit("missing")).when(v.isNull(), F.lit("malformed"))
            .when(x.isNull(), F.lit("missing")).otherwise(F.lit("ok")))


def status(value="value", name: str = "bot") -> Column:
    """``ok``, ``malformed`` or ``missing`` for one payload field.

    ``malformed``: non-empty text that is not valid JSON.  ``missing``: null or
    empty text, JSON that is not an object, or an object without the field.
    ``ok`` otherwise, even when the field holds JSON null.
    """
    raw = _col(value)
    v = parse(raw)
    return status_of(field(v, f"$.{name}"), v, raw)


def quarantine_reason(value="value", kind: Column | None = None) -> Column:
    """Why no statistic can read a value: ``empty``, ``malformed``, ``not_object``; null if readable.

    ``kind`` may pass an already computed :func:`json_type` column.
    """
    raw = _col(value)
    kind = json_type(raw) if kind is None else kind
    return (
        F.when(raw.isNull() | (raw == ""), F.lit("empty"))
        .when(kind.isNull(), F.lit("malformed"))
        .when(kind != "object", F.lit("not_object"))
    )
