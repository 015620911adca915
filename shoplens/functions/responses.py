"""Reading product-search responses.

A response body is expected to be a JSON object
`{"count": n, "products": [{"nutriscore_grade": ..., "ecoscore_grade": ...}, ...]}`.
Bodies are parsed once, with a declared schema, inside the JVM.

Rules: an attempt succeeds when its HTTP status is 2xx and its body is a JSON
object.  A failed attempt has no grades and a match count of 0.  On success
the count is the top-level "count" when it is an integer, else 0; the grades
are the first product's two grade strings, null when absent.  Later products
are ignored.  If a body repeats a member name, the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARK = "end of body"
JSON_OBJECT_START = r"^[ \t\n\r]*\{"
# Products are kept as JSON text, so that an odd one does not spoil the others.
_BODY = "count bigint, products array<string>"
# Grades are read as VARIANT, which tells a text from other values.
_PRODUCT = "nutriscore_grade variant, ecoscore_grade variant"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_body(body: Column | str = "body") -> Column:
    """The body's one JSON value; null for broken JSON or anything but white space after the value.

    The parser ignores text after the first value.  As a member of an object that
    ends with a known mark, the body must be complete for the mark to follow.
    """
    col = F.col(body) if isinstance(body, str) else body
    marked = F.from_json(
        F.concat(F.lit('{"body": '), col, F.lit(f', "end": "{END_MARK}"}}')),
        f"body struct<{_BODY}>, end string",
        _STRICT,
    )
    return F.when(marked["end"] == END_MARK, marked["body"])


def is_success(http_status: Column, body: Column, parsed: Column) -> Column:
    """2xx status and a body that is a JSON object."""
    is_object = body.rlike(JSON_OBJECT_START) & parsed.isNotNull()
    return F.coalesce(http_status.between(200, 299) & is_object, F.lit(False))


def match_count(parsed: Column, success: Column) -> Column:
    return F.coalesce(F.when(success, parsed["count"]), F.lit(0)).cast("long")


def first_product_grade(parsed: Column, success: Column, field: str) -> Column:
    grade = F.from_json(F.get(parsed["products"], F.lit(0)), _PRODUCT, _STRICT)[field]
    is_text = F.schema_of_variant(grade) == "STRING"
    return F.when(success & is_text, F.try_variant_get(grade, "$", "string"))
